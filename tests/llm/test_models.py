"""Learned operators: exact parts against plain versions, the rest by accuracy
on rows that were not fitted."""

import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relevo.llm.chains import Chain, fit_chain
from relevo.llm.line_quality import fit_line_model, quality_score
from relevo.llm.labels import hash_bound
from relevo.llm.personal_data import KINDS, added_spans, marked, pattern_spans, private_spans, shape_chain
from relevo.llm.quality_rules import COUNTS, fit_rules, judge, keep_good
from relevo.llm.toxicity import MARKS, Grammar, fit_grammar, learn, toxicity_score
from tests.llm.texts import ODD, prose, table

WORD = r"[^\x20\x09-\x0D]+"


def shouted(text):
    return " ".join(w.upper() + "!!" for w in text.split())


def table_like(text):
    return " | ".join(text.split())


@pytest.fixture(scope="module")
def graded(spark):
    """Documents of which every fourth is shouted or cut into cells."""
    texts = [(shouted, table_like)[i % 8 // 4](prose(i, 60)) if i % 4 == 0 else prose(i, 60) for i in range(400)]
    labels = spark.createDataFrame([(i + 1, int(i % 4 != 0)) for i in range(0, 400, 2)] + [(None, 1)], "doc_id long, quality int")
    return texts, table(spark, [*texts, *ODD]), labels


def counts_of(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    times = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if times[tuple(words[i : i + 8])] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_rules_reject_bad_documents_and_keep_good_ones(spark, graded):
    texts, docs, labels = graded
    rules = fit_rules(docs, labels)
    rows = {r.doc_id: r for r in judge(docs, rules).collect()}
    for i, text in enumerate([*texts, *ODD], 1):
        assert tuple(rows[i][c] for c in COUNTS) == counts_of(text)
        n_words, *_, repeated = counts_of(text)
        assert rows[i].base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)
        assert not (rows[i].base_failed and rows[i].kept)
    right = [rows[i + 1].kept == (i % 4 != 0) for i in range(1, 400, 2)] + [rows[i + 1].kept == (i % 4 != 0) for i in range(0, 400, 4)]
    assert np.mean(right) > 0.97
    kept = keep_good(docs, rules)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}
    assert judge(docs.limit(0), fit_rules(docs, labels.limit(0))).count() == 0


def test_line_model_ranks_held_out_documents(spark, graded):
    texts, docs, labels = graded
    odd_ids = labels.where("doc_id % 5 != 0")
    model = fit_line_model(docs, odd_ids)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(400) if (i + 1) % 5 == 0 or i % 2]
    assert np.mean([(scores[i + 1] >= 0.3) == (i % 4 != 0) for i in held]) > 0.97


def test_chain_matches_enumeration():
    rng = np.random.default_rng(3)
    lengths = np.array([1, 4, 2, 5])
    features, chain = rng.normal(size=(12, 3)), Chain(rng.normal(size=(3, 3)), rng.normal(size=(3, 3)))
    marginals, states, begin = chain.marginals(features, lengths), chain.decode(features, lengths), 0
    for n in lengths:
        scores = features[begin : begin + n] @ chain.weights
        paths = list(itertools.product(range(3), repeat=int(n)))
        weight = np.array([sum(scores[i, s] for i, s in enumerate(p)) + sum(chain.moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        assert tuple(states[begin : begin + n]) == paths[weight.argmax()]
        chance = np.exp(weight) / np.exp(weight).sum()
        for i in range(n):
            for s in range(3):
                assert marginals[begin + i, s] == pytest.approx(sum(c for c, p in zip(chance, paths) if p[i] == s))
        begin += n
    hidden = chain.decode(features, lengths)
    fitted = fit_chain(features, hidden, lengths, 3, rounds=300, penalty=1e-6)
    assert (fitted.decode(features, lengths) == hidden).mean() > 0.9


def test_toxicity_learns_insults_and_their_context(spark):
    # "blorp" and "snark" stand for insults; they are made up for this test.
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        words = prose(i, 80).split()
        if i % 5 == 0:
            words.insert(rng.randrange(80), rng.choice(["blorp", "Blorping,", "snark.", "SNARK"]))
        texts.append(" ".join(words))
        labels.append((i + 1, int(i % 5 == 0)))
    docs = table(spark, [*texts, *ODD])
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_grammar(docs, marked.where("doc_id % 4 != 2"))
    assert model.insults == [b"blorp", b"snark"]
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, toxic in labels)
    assert all(scores[600 + i] < 0.3 for i in range(1, len(ODD) + 1))
    marks = model.marks([b"You blorp. They said you are not a snark", b"blorp", b""])
    named = [{MARKS[k]: n for k, n in enumerate(row) if n} for row in marks]
    assert named == [{("insult", 1, 0, 0): 1, ("insult", 1, 1, 1): 1}, {("insult", 0, 0, 0): 1}, {}]
    assert learn([], np.array([])).scores([b"a"]).shape == (1,)


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] * all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        found += [("card", *m.span())] * (12 <= len(digits) <= 19 and total % 10 == 0)
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] * (9 <= sum(c.isdigit() for c in m[0]) <= 15)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_personal_data_keeps_pattern_matches_and_adds_others(spark):
    # All addresses and numbers are made up for this test.
    samples = ["1.1.1." + "0" * 5000, "ann.lee@mail.example.com", "10.20.30.40", "4111 1111 1111 1111", "+1 (555) 010-2345", "+49 30 5550 1234", "999.1.1.1",
               "a@b", "x@y.z@w.v", "é@a.b", "1234567890123", "1.2.3.4.5", "4111-1111-1111-1111+12345678901", "@a.b", "000.001.0255.1"]
    texts = [f"{prose(i, 8)} {samples[i % len(samples)]} {prose(i + 500, 8)}" for i in range(140)]
    texts += [" ".join(samples), "call 1 (555) 010-9876 today", *ODD]
    docs = table(spark, texts)
    found = docs.select("doc_id", private_spans(F.col("text"), shape_chain()).alias("f")).select("doc_id", "f.*").collect()
    for r in found:
        base = plain_spans(texts[r.doc_id - 1] or "")
        assert r.base == ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in base) for k in KINDS]
        assert set(filter(None, r.base.split(","))) <= set(r.spans.split(","))
    assert {r.doc_id: r.spans for r in found}[len(texts) - len(ODD)].startswith("phone:5:")


def test_personal_data_is_seen_late_in_long_words():
    # All addresses and numbers are made up for this test.
    for lead in (10, 100, 50_000):
        text = "write to " + "é" * lead + "@mail.example.com today"
        assert added_spans([text], [[]], shape_chain()) == [[("email", 9, 9 + lead + 17)]]
    begin = time.monotonic()
    assert pattern_spans("0" * 200_000) == []
    assert time.monotonic() - begin < 5
    assert len(added_spans(["@" * 200_000 + " " + "1@" * 100_000], [[]], shape_chain())) == 1


#: Invented lines that the chain hasn't seen, with marked spans.
HELD_OUT = """
please write to [email max@server7] now
the old contact was [email info@example] in 2019
his mobile is [phone 555 010 2299] since May
call us at [phone (030) 5550-7711] on weekdays
telephone [phone 0044 20 5550 9911] for orders
dial [phone 555-010-3344] and ask
ping [ip fe80::a00:27ff:fe4e:66a1] again
card [card 4222.2222.2222.2222] expires soon
pay with [card 5105/1051/0510/5100] here
the parcel 884512 weighs 12.5 kg
on 2023-11-05 at 08:15 it rained
chapter 12 has 45 pages and 3 maps
release 4.18.2 is out since 2021
serial 9988776655443322 is engraved
digest 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 differs
the flat costs 1 250 euros for 3 rooms
between 1914 and 1918 about 20 000 000 died
"""


def test_shapes_find_spellings_that_patterns_miss():
    lines = [marked(line) for line in HELD_OUT.strip().split("\n")]
    texts, wanted = [t for t, _ in lines], {(i, s) for i, (_, spans) in enumerate(lines) for s in spans}
    base = [pattern_spans(t) for t in texts]
    found = {(i, s) for i, spans in enumerate(added_spans(texts, base, shape_chain())) for s in spans}
    assert not any(base) and len(wanted) == 9
    assert len(found & wanted) / len(found) >= 0.9 and len(found & wanted) / len(wanted) >= 0.7


def test_sums_over_long_sequences_equal_short_steps(monkeypatch):
    rng, lengths = np.random.default_rng(6), np.array([3, 1, 40, 17, 64])
    features, chain = rng.normal(size=(lengths.sum(), 4)), Chain(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    states = rng.integers(0, 3, len(features))
    plain, fitted = chain.marginals(features, lengths), fit_chain(features, states, lengths, 3, rounds=20)
    monkeypatch.setattr("relevo.llm.chains.LONG", 2)
    assert np.allclose(chain.marginals(features, lengths), plain)
    assert np.allclose(fit_chain(features, states, lengths, 3, rounds=20).weights, fitted.weights)


def test_models_without_labels_or_words(spark):
    docs, kind = table(spark, ["some text", None, "", "you blorp"]), "doc_id long, quality int, toxic int"
    for docs_, labels in ((docs, []), (docs, [(2, 1, 1), (3, 0, 0)]), (docs.limit(0), [(1, 1, 1)])):
        labels = spark.createDataFrame(labels, kind)
        line_model, words = fit_line_model(docs_, labels), fit_grammar(docs_, labels)
        scores = docs.select(quality_score(F.col("text"), line_model), toxicity_score(F.col("text"), words)).collect()
        assert all(0 <= q <= 1 and 0 <= t <= 1 for q, t in scores)
    assert all(t < 0.3 for _, t in docs.select(F.lit(1), toxicity_score(F.col("text"), learn([], np.array([])))).collect())


@pytest.mark.parametrize("rows,of", [(6000, 100), (6000, 10**5), (6000, 10**11), (3000, 10**15)])
def test_sample_keeps_its_size_for_any_number_of_rows(rows, of):
    share = (hash_bound(rows, of) + 2**63) / 2**64
    assert share * of == pytest.approx(min(rows, of), rel=1e-3)


def test_contexts_of_insults_and_threats():
    # "blorp" stands for an insult; all clauses are made up for this test.
    toxic = ["You are a blorp", "I will kill you", "he is a blorp", "we shall hurt him"]
    harmless = ["Never kill them, he said", "blorp was what they said", "no blorp", "he likes to beat the eggs"]
    model = Grammar([b"blorp"], np.zeros(0))
    kinds = lambda text: [MARKS[k] for k in np.flatnonzero(model.marks([text.encode()])[0])]
    assert [kinds(t) for t in toxic] == [[("insult", 1, 0, 0)], [("threat", 1, 0, 0)]] * 2
    assert [kinds(t) for t in harmless] == [[("threat", 1, 1, 1)], [("insult", 1, 0, 1)], [("insult", 0, 1, 0)], []]
    assert kinds("ich werde dich töten") == [("threat", 1, 0, 0)]
    texts = [f"{prose(i, 30)}. {(toxic + harmless)[i % 8]}.".encode() for i in range(400)]
    model.fit_weights(texts, np.array([int(i % 8 < 4) for i in range(400)]))
    assert min(model.scores([t.encode() for t in toxic])) > 0.7 > 0.3 > max(model.scores([t.encode() for t in harmless]))
