"""The jobs over a folder of tables, against plain versions of what they return,
and the whole pipeline."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from relevo.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {doc: tokenizer.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}


def test_token_counts(spark, sf0001, texts, token_ids):
    found = {tuple(r) for r in jobs.count_tokens(spark, sf0001).collect()}
    assert found == {(d, len(t.encode()), len(token_ids[d]), len(token_ids[d]) > 512) for d, t in texts.items()}


def test_every_token_lies_in_one_piece(spark, sf0001, token_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.pack_sequences(spark, sf0001).collect():
        ids = [*token_ids[r.doc_id], 0]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], dtype="<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, total in [(sorted(pieces[d]), len(ids) + 1) for d, ids in token_ids.items()] + [(sorted(s), None) for s in sequences.values()]:
        ends = np.cumsum([n for _, n in parts])
        assert [start for start, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] == total if total else ends[-1] <= 1024


def test_fingerprints_and_groups(spark, sf0001, texts):
    prints = {}
    for doc, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    for _ in prints:  # until nothing changes
        before = dict(root)
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
        if before == root:
            break
    found = jobs.group_near_duplicates(spark, sf0001).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(d, f"{p:016x}", root[d]) for d, p in prints.items()}


def test_digest_of_what_repeated_spans_leave(spark, sf0001, texts):
    words = {d: WORD.findall(t) for d, t in texts.items()}
    windows = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = set()
    for doc, w in words.items():
        gone = {i + k for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.add((doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert {tuple(r) for r in jobs.remove_repeated_spans(spark, sf0001).collect()} == expected


@pytest.mark.parametrize("job,folds,held", [(jobs.score_quality, 5, 0), (jobs.score_toxicity, 4, 2)])
def test_scores(spark, sf0001, texts, job, folds, held):
    rows = job(spark, sf0001).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {(d, zlib.crc32(str(d).encode()) % folds == held) for d in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_rules_spans_and_lines_have_a_row_for_each_document(spark, sf0001, texts):
    rules = jobs.judge_by_rules(spark, sf0001)
    assert {"doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"} <= set(rules.columns)
    private = jobs.find_personal_data(spark, sf0001)
    assert private.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    for found in (rules, private, jobs.remove_repeated_lines(spark, sf0001)):
        assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted(texts)


def test_pipeline_packs_what_its_stages_keep(spark, sf0001, texts):
    packed = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "start", "length", "token_ids", "sequence_id", "offset"} <= set(packed.columns)
    rows = packed.collect()
    good = {r.doc_id for r in jobs.judge_by_rules(spark, sf0001).where("kept").collect()}
    leaked = {r.doc_id for r in jobs.find_leaked_items(spark, sf0001).collect()}
    kept = {r.doc_id for r in rows}
    assert len(texts) / 3 < len(kept) and kept <= good - leaked
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
