"""Token counts and packed sequences against the tokenizer's own library."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from relevo.llm.jobs import vocabulary_path
from relevo.llm.packing import END_ID, cut_documents, pack, plan_packs
from relevo.llm.token_counts import token_count
from tests.llm.texts import ODD, prose, table

TEXTS = [
    *(prose(i, 40 * i + 3) for i in range(40)), *ODD, "a <|endoftext|> b", " lead", "trail  ", "two  spaces   three", "don't we'll 'S",
    "tab\tand \n newline\r\n\n x", "control \x1c and \x85 next", "日本語 text ß 😀😀 ½ ²", "  　 wide   spaces ", "12ab34 -- ... !?",
]


@pytest.fixture(scope="module")
def known():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_match_the_library(spark, known):
    docs = table(spark, TEXTS)
    counts = docs.select("doc_id", token_count(F.col("text"), vocabulary_path()).alias("n")).collect()
    assert {r.doc_id: r.n for r in counts} == {i: len(ids) for i, ids in enumerate(known, 1)}


def test_sequences_hold_every_token_once(spark, known):
    size = 128
    docs = table(spark, TEXTS)
    rows = pack(cut_documents(docs, vocabulary_path(), size), size).collect()
    by_document, by_sequence = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.token_ids, dtype="<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(known[r.doc_id - 1]) + 1
        by_document[r.doc_id][r.start] = ids
        by_sequence[r.sequence_id][r.offset] = r.length
    for doc, ids in enumerate(known, 1):
        assert [i for _, piece in sorted(by_document[doc].items()) for i in piece] == [*ids, END_ID]
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces.items()):
            assert offset == end
            end += length
        assert end <= size
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert pack(cut_documents(docs.limit(0), vocabulary_path(), size), size).count() == 0


def test_plan_places_every_length_with_little_padding():
    rng = np.random.default_rng(1)
    histogram = Counter(rng.integers(1, 257, 20_000).tolist())
    plan = plan_packs(dict(histogram), 256)
    placed = Counter()
    for count, pattern in plan:
        assert sum(pattern) <= 256
        for length in pattern:
            placed[length] += count
    assert placed == histogram
    used = sum(k * n for k, n in histogram.items())
    assert used / (256 * sum(count for count, _ in plan)) > 0.98
    assert plan_packs({}, 256) == []
    with pytest.raises(ValueError):
        plan_packs({300: 1}, 256)


@pytest.mark.parametrize("length", [1, 100, 300, 500, 513, 1024])
@pytest.mark.parametrize("others", [0, 20_000])
def test_plan_fills_sequences_with_pieces_of_one_length(length, others):
    size, rng = 1024, np.random.default_rng(2)
    histogram = Counter(np.minimum(rng.lognormal(5, 1, others).astype(int) + 1, size).tolist())
    histogram[length] += 10_000
    plan = plan_packs(dict(histogram), size)
    placed = Counter()
    for count, pattern in plan:
        assert sum(pattern) <= size
        for n in pattern:
            placed[n] += count
    assert placed == histogram
    sequences = sum(count for count, _ in plan)
    if others:
        unshared = sum(k for n, k in histogram.items() if 2 * n > size)  # no two of these fit together
        assert sequences <= 1.02 * max(unshared, sum(n * k for n, k in histogram.items()) / size)
    else:
        assert sequences == -(-10_000 // (size // length))
