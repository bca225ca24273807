"""Test items inside training documents, found by containment.

An item is found in a document if at least 0.8 of its five-word shingles occur
there, wherever they stand.  Words are compared without case and punctuation.

Items are partitioned by size.  For each partition, documents are seen through
sliding windows little longer than its items, so that MinHash works as well for
a short item in a long document as for two texts of one length.  The smallest
item of a partition sets how many hashes it needs for MISSED.  A window that
shares a minimum with an item makes a candidate, and each candidate is checked
on the exact shingles of item and whole document.

Items are the small side and travel to the documents, ITEMS at a time.  An item of
fewer than five words is a single shingle of its own length, looked up exactly.
Items without a word, and null ones, are never found.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.llm.words import chunks, encoded, find_words, run_hashes, sliding

SHINGLE = 5
CONTAINMENT = 0.8
#: Chance of missing an item that is there, at most.
MISSED = 1e-5
#: Items that are searched for in one pass.
ITEMS = 5000
#: Windows begin at every STRIDE-th shingle.
STRIDE = 8

#: Lower case for A-Z, a space for ASCII punctuation.
FOLD = bytes(
    32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_STEPS = np.random.default_rng(11).integers(0, 2**31, 1024, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each shingle, and the bounds of each text among them; shingles
    that would run over the end of a text are left out."""
    words = find_words(texts, FOLD)
    whole = words.whole_runs(SHINGLE)
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(np.maximum(words.counts - SHINGLE + 1, 0), out=bounds[1:])
    return run_hashes(words.hashes(), SHINGLE)[whole], bounds


@dataclass
class Partition:
    """Items of half to all of ``largest`` shingles and their signatures."""

    largest: int
    items: list[int] = field(default_factory=list)
    minima: list[np.ndarray] = field(default_factory=list)

    def blocks(self) -> int:
        """Length of its windows in strides; room for a quarter of added words."""
        return -(-(self.largest * 5 // 4 + STRIDE) // STRIDE)

    def hashes(self) -> int:
        least = CONTAINMENT * (self.largest // 2 + 1)
        similarity = least / (self.blocks() * STRIDE + self.largest // 2 + 1 - least)
        return min(len(_STEPS), int(np.ceil(np.log(MISSED) / np.log(1 - similarity))))


class Search:
    """Finds a fixed set of items in batches of documents."""

    def __init__(self, texts: list[bytes]):
        hashes, bounds = _shingles(texts)
        self.items = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        words = find_words(texts, FOLD)
        self.short: dict[int, dict[int, list[int]]] = {}  # items by their number of words and hash
        for i in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE)).tolist():
            size = int(words.counts[i])
            self.items[i] = run_hashes(words.hashes()[words.first[i] : words.first[i + 1]], size)
            self.short.setdefault(size, {}).setdefault(int(self.items[i][0]), []).append(i)
        parts: dict[int, Partition] = {}
        for i, item in enumerate(self.items):
            if words.counts[i] >= SHINGLE:
                largest = 1 << int(len(item) - 1).bit_length()
                parts.setdefault(largest, Partition(largest)).items.append(i)
        self.parts = [parts[k] for k in sorted(parts)]
        for part in self.parts:
            for step in _STEPS[: part.hashes()]:
                part.minima.append(
                    np.array([((self.items[i] >> np.uint64(32)).astype(np.uint32) * step).min() for i in part.items])
                )

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) for each item that shares a minimum with a window."""
        short = -len(hashes) % STRIDE
        values = (np.pad(hashes, (0, short), mode="edge") >> np.uint64(32)).astype(np.uint32)
        found = set()
        for k in range(max((len(p.minima) for p in self.parts), default=0)):
            block = values * _STEPS[k]
            for _ in range(STRIDE.bit_length() - 1):
                block = np.minimum(block[::2], block[1::2])
            for part in self.parts:
                if k < len(part.minima):
                    wide = min(part.blocks(), len(block))
                    window = sliding(np.minimum, block, wide)
                    seen = np.zeros(1 << 16, dtype=bool)
                    seen[part.minima[k] >> np.uint32(16)] = True
                    for at in np.flatnonzero(seen[window >> np.uint32(16)]):
                        for item in np.flatnonzero(part.minima[k] == window[at]):
                            first = np.searchsorted(bounds, at * STRIDE, side="right") - 1
                            last = np.searchsorted(bounds, (at + wide) * STRIDE, side="left")
                            found.update((doc, part.items[item]) for doc in range(first, min(last, len(bounds) - 1)))
        return found

    def short_matches(self, texts: list[bytes]) -> set[tuple[int, int]]:
        """(document, item) for each item of fewer than SHINGLE words in a document."""
        if not self.short:
            return set()
        words, found = find_words(texts, FOLD), set()
        hashes, owner = words.hashes(), words.owner
        for size, known in self.short.items():
            runs = run_hashes(hashes, size)
            for at in np.flatnonzero(np.isin(runs, np.array(list(known), dtype=np.uint64)) & words.whole_runs(size)):
                found.update((int(owner[at]), item) for item in known[int(runs[at])])
        return found

    def find(self, texts: list[bytes]) -> list[list[tuple[int, int]]]:
        """For each text, the items that it contains and how many of their shingles."""
        hashes, bounds = _shingles(texts)
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        whole, of = np.empty(0, dtype=np.uint64), -1
        for doc, item in sorted(self.candidates(hashes, bounds)) if len(hashes) else ():
            if doc != of:
                whole, of = np.unique(hashes[bounds[doc] : bounds[doc + 1]]), doc
            shared = int(np.isin(self.items[item], whole, assume_unique=True).sum())
            if shared >= CONTAINMENT * len(self.items[item]):
                found[doc].append((item, shared))
        for doc, item in sorted(self.short_matches(texts)):
            found[doc].append((item, 1))
        return found


def contained_items(text: Column, items: DataFrame) -> list[Column]:
    """For each block of items (item_id, text): those that a text contains, as
    an array of (item_id, n_shingles, n_shared)."""
    n_blocks = max(1, -(-items.count() // ITEMS))
    id_type = items.schema["item_id"].dataType.simpleString()
    columns = []
    for block in range(n_blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        rows = items.where(mine).select("item_id", "text").toArrow().combine_chunks()
        ids, search = rows.column(0).combine_chunks(), Search(encoded(rows.column(1).combine_chunks()))
        columns.append(_finder(search, ids, id_type)(text))
    return columns


def _finder(search: Search, ids: pa.Array, id_type: str):
    def find(column: pa.Array) -> pa.Array:
        found = [row for _, group in chunks(encoded(column)) for row in search.find(group)]
        flat = [pair for row in found for pair in row]
        items = pa.array([i for i, _ in flat], pa.int64())
        sizes = pa.array([len(search.items[i]) for i, _ in flat], pa.int64())
        matches = pa.StructArray.from_arrays(
            [ids.take(items), sizes, pa.array([n for _, n in flat], pa.int64())],
            names=["item_id", "n_shingles", "n_shared"],
        )
        ends = np.concatenate([[0], np.cumsum([len(row) for row in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), matches)

    kind = f"array<struct<item_id: {id_type}, n_shingles: long, n_shared: long>>"
    return F.arrow_udf(find, kind).asNondeterministic()


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item that it contains: doc_id, item_id,
    n_shingles, n_shared and containment."""
    blocks = [
        docs.select("doc_id", found.alias("found")).select("doc_id", F.inline("found"))
        for found in contained_items(F.col("text"), items)
    ]
    return reduce(DataFrame.unionByName, blocks).withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no item."""
    for found in contained_items(F.col("text"), items):
        docs = docs.select(F.struct("*").alias("doc"), found.alias("found")).where(F.size("found") == 0).select("doc.*")
    return docs
