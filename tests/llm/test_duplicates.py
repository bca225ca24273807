"""Operators that find or remove repeated text, against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from pyspark.sql import functions as F
from relevo.llm.components import components
from relevo.llm.decontamination import CONTAINMENT, find_leaks, without_leaks
from relevo.llm.repeated_lines import drop_repeated_lines
from relevo.llm.repeated_spans import drop_repeated_spans
from relevo.llm.simhash import keep_one_of_each, link_prints, near_duplicates
from tests.llm.texts import ODD, prose, table

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def split(text):
    return [w for w in SPACE.split(text or "") if w]


def groups(pairs, nodes):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_repeated_spans_match_brute_force(spark):
    size, base = 6, [prose(i, 60) for i in range(12)]
    passage = " ".join(prose(99, 9).split())
    texts = [*base, base[3], base[4].replace(" ", "\n", 3), base[5] + " " + passage, passage + " " + base[6], *ODD, "a b " * 9]
    words = [split(t) for t in texts]
    times = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    expected = {}
    for doc, w in enumerate(words, 1):
        gone = {i + k for i in range(len(w) - size + 1) if times[tuple(w[i : i + size])] > 1 for k in range(size)}
        expected[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    found = drop_repeated_spans(table(spark, texts), size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert drop_repeated_spans(table(spark, []), size).count() == 0


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["\n".join(f"line {rng.randrange(6)}" for _ in range(rng.randrange(12))) for _ in range(60)] + ODD
    texts += ["one", "two\nlines", "two\nlines", "lines\ntwo", "two", "two\nlines\n", "twolines", "\n", "one\n", "\none", "one"]
    texts += ["\r\n\r\n \t\r\n\r\nsome text\r\n", "\r\n\r\n \t\r\n\r\nother text\r\n"]
    seen, expected = set(), {}
    for doc, text in enumerate(texts, 1):
        lines = (text or "").split("\n")
        windows = [tuple(lines[i : i + 3]) for i in range(max(1, len(lines) - 2))]
        gone = set()
        for i, window in enumerate(windows):
            if any(line.strip(" \t\n\x0b\x0c\r") for line in window):
                if window in seen:
                    gone |= {i, i + 1, i + 2}
                seen.add(window)
        expected[doc] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    docs = table(spark, texts)
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "line_counts"]
    rows = found.collect()
    assert {r.doc_id: r.text for r in rows} == expected
    assert [r.line_counts.n_removed for r in rows if r.doc_id == 73] == [2]
    assert drop_repeated_lines(table(spark, [])).count() == 0


def without_id(docs):
    return docs.withColumn("doc_id", F.lit(None).cast("long"))


def test_repeated_rows_keep_their_lines_once(spark):
    docs = table(spark, ["a\nb\nc\nd", "one", None])
    rows = drop_repeated_lines(docs.union(docs).union(docs)).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == {(1, "a\nb\nc\nd"): 1, (1, ""): 2, (2, "one"): 1, (2, ""): 2, (3, None): 3}
    rows = drop_repeated_lines(without_id(docs.union(docs))).collect()
    assert Counter(r.text for r in rows) == {"a\nb\nc\nd": 1, "one": 1, "": 2, None: 2}


def test_one_row_of_each_group_stays(spark):
    docs, unnamed = table(spark, [prose(i, 150) for i in range(6)]), without_id(table(spark, [prose(i, 150) for i in range(4, 9)]))
    kept = keep_one_of_each(docs.union(unnamed).union(docs).union(unnamed), 3, 2).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == {(i + 1 if i < 6 else None, prose(i, 150)): 1 for i in range(9)}


def majority_print(text, shingle):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_simhash_groups_match_all_pairs(spark, bits):
    base = [prose(i, 150) for i in range(15)]
    edited = [t.replace(t.split()[k], "other", 1) for t in base for k in (3, 40)]
    texts = [*base, *edited, base[0].upper(), *ODD, "", "Two Words"]
    prints = {doc: majority_print(t, 3) for doc, t in enumerate(texts, 1)}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= bits]
    expected = groups(close, prints)
    docs = table(spark, texts)
    found = {r.doc_id: r for r in near_duplicates(docs, 3, bits).collect()}
    assert {d: r.print % 2**64 for d, r in found.items()} == prints
    assert {d: r.component_id for d, r in found.items()} == expected
    if bits == 2:
        kept = keep_one_of_each(docs, 3, bits)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(expected.values())


@pytest.mark.parametrize("bits", [2, 3])
def test_crowded_fingerprints_are_linked_without_loss(spark, bits):
    rng = random.Random(bits)
    near = {rng.getrandbits(64) for _ in range(40)}
    centre = rng.getrandbits(64)
    near |= {centre ^ (1 << rng.randrange(12)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(400)}
    prints = dict(enumerate(sorted(near)))
    signed = [(n, p - 2**64 if p >> 63 else p) for n, p in prints.items()]
    links = link_prints(spark.createDataFrame(signed, "node long, print long"), bits)
    found = {r.node: r.component for r in components(links).collect()}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= bits]
    assert {n: found.get(n, n) for n in prints} == groups(close, prints)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(300, 299), (7, 7)]
    links = spark.createDataFrame(pairs, "node long, other long")
    expected = groups(pairs, {n for p in pairs for n in p})
    assert {r.node: r.component for r in components(links).collect()} == expected
    assert components(links.limit(0)).count() == 0


def shingles(text):
    words = re.sub(r"[!-/:-@\[-`{-~]", " ", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")).split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_leaks_match_exact_containment(spark):
    items = [prose(1000 + i, n) for i, n in enumerate([6, 9, 12, 20, 33, 50, 70, 120] * 3)] + [None, "", "too short here"]
    texts = [prose(i, 900 if i % 3 else 80) for i in range(60)] + ODD
    for i, item in enumerate(items[:24]):
        words = texts[i].split(" ")
        changed = item.upper().replace(".", " !") if i % 4 == 1 else item
        texts[i] = " ".join([*words[:40], changed, *words[40:]])
    texts[50] = items[3] + " " + items[9] + " " + " ".join(items[5].split()[: 30])
    expected = defaultdict(float)
    for doc, text in enumerate(texts, 1):
        inside = shingles(text)
        for item, known in enumerate(map(shingles, items)):
            if known and len(known & inside) >= CONTAINMENT * len(known):
                expected[doc, item] = len(known & inside) / len(known)
    assert len(expected) >= 26
    docs = table(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    assert {(r.doc_id, r.item_id): r.containment for r in find_leaks(docs, benchmark).collect()} == expected
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(1, len(texts) + 1)) - {doc for doc, _ in expected}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_a_whole(spark):
    texts = ["An oak, an elm.", "elm oak", "oaken elm", "oak\n\nELM!", "elm", None, "oak"]
    items = [(1, "oak elm"), (2, "Elm"), (3, "elm elm"), (4, "oak!"), (5, "oak elm"), (6, "..."), (7, "an oak an elm")]
    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id int, text string")
    rows = find_leaks(docs, benchmark).collect()
    found = [(1, 2), (1, 4), (1, 7), (2, 2), (2, 4), (3, 2), (4, 1), (4, 2), (4, 4), (4, 5), (5, 2), (7, 4)]
    assert sorted((r.doc_id, r.item_id) for r in rows) == found
    assert {(r.n_shingles, r.n_shared, r.containment) for r in rows} == {(1, 1, 1.0)}
    assert [r.doc_id for r in without_leaks(docs, benchmark).collect()] == [6]
