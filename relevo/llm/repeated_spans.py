"""Removal of long passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document.  Every word
covered by a window whose words also start anywhere else is removed.

Comparing all windows would move many times the corpus.  A count-min sketch
decides first which windows can repeat at all.  It counts anchors: the smallest
of the short runs inside a window, which equal windows share and neighbouring
windows mostly have in common, so that an anchor is counted for many windows at
once.  Each partition counts its own anchors, the counts are merged cell by cell,
and a count is never too low, so no repeated window is lost.  The windows that
may repeat are then grouped exactly, and those that turn out single are the
exceptions.

The sketch has a fixed size.  On a corpus that fills it, more windows take the
exact way; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.llm.rows import row_key
from relevo.llm.words import Words, chunks, encoded, find_words, mix, run_hashes, sliding

#: Cells of the sketch, as a power of two, in ROWS rows; it takes a bit for each.
CELLS = 28
ROWS = 2
#: The sketch is merged in so many slices.
SLICES = 256

_IN_SLICE = CELLS - SLICES.bit_length() + 1


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The cell of each anchor in each row of the sketch: shape (ROWS, n)."""
    wide = np.uint64(CELLS - ROWS.bit_length() + 1)
    seeds = np.arange(1, ROWS + 1, dtype=np.uint64)[:, None]
    return (mix(anchors + seeds) >> (np.uint64(64) - wide)) + ((seeds - np.uint64(1)) << wide)


class Windows:
    """Windows of ``size`` words of a batch of texts and their anchors."""

    def __init__(self, texts: list[bytes], size: int):
        self.words: Words = find_words(texts)
        self.hashes = self.words.hashes()
        self.whole = self.words.whole_runs(size)
        short = size // 2
        self.runs = run_hashes(self.hashes, short)
        self.spread = size - short + 1  # short runs in a window
        self.anchors = sliding(np.minimum, self.runs, self.spread)[: len(self.whole)]

    def chosen(self) -> np.ndarray:
        """Anchor of each place that is the anchor of some window."""
        if not self.whole.any():
            return self.runs[:0]
        nothing = np.zeros(self.spread - 1, dtype=np.uint64)
        of_windows = np.where(self.whole, self.anchors, np.uint64(0))
        largest = sliding(np.maximum, np.concatenate([nothing, of_windows, nothing]), self.spread)
        return self.runs[self.runs == largest]


def sketch_repeats(docs: DataFrame, size: int) -> np.ndarray:
    """One bit for each cell that was counted at least twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(encoded(batch.column(0))):
                anchors, times = np.unique(Windows(texts, size).chosen(), return_counts=True)
                cells = np.sort(_cells(np.repeat(anchors, np.minimum(times, 2))).ravel())
                slices = (cells >> np.uint64(_IN_SLICE)).astype(np.int64)
                parts, first = np.unique(slices, return_index=True)
                inside = (cells & np.uint64((1 << _IN_SLICE) - 1)).astype("<u4")
                data = [part.tobytes() for part in np.split(inside, first[1:])] if len(parts) else []
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(data, pa.binary())], names=["slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = counts.setdefault(part, np.zeros(1 << _IN_SLICE, dtype=np.uint8))
                cells, times = np.unique(np.frombuffer(data, dtype="<u4"), return_counts=True)
                seen[cells] = np.minimum(seen[cells] + np.minimum(times, 2), 2)
        bits = [np.packbits(seen == 2, bitorder="little").tobytes() for seen in counts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(bits, pa.binary())], names=["slice", "bits"])

    own = docs.select("text").mapInArrow(count, "slice int, cells binary")
    merged = own.repartition("slice").mapInArrow(merge, "slice int, bits binary").collect()
    sketch = np.zeros((SLICES, (1 << _IN_SLICE) // 8), dtype=np.uint8)
    for row in merged:
        sketch[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return sketch.ravel()


def _may_repeat(windows: Windows, sketch: np.ndarray) -> np.ndarray:
    """True for each window that the sketch counts at least twice."""
    may = windows.whole.copy()
    at = np.flatnonzero(may)
    fresh = np.ones(len(at), dtype=bool)  # neighbours mostly share an anchor
    anchors = windows.anchors[at]
    fresh[1:] = anchors[1:] != anchors[:-1]
    twice = np.ones(int(fresh.sum()), dtype=bool)
    for cells in _cells(anchors[fresh]):
        twice &= (sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    may[at] = twice[np.cumsum(fresh) - 1]
    return may


def _single_windows(docs: DataFrame, size: int, sketch) -> DataFrame:
    """(row, at): windows that the sketch counts twice but that occur once."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for begin, texts in chunks(encoded(batch.column(1))):
                windows = Windows(texts, size)
                at = np.flatnonzero(_may_repeat(windows, sketch.value))
                owner, keys = windows.words.owner[at], run_hashes(windows.hashes, size)[at]
                check = (mix(keys ^ run_hashes(windows.hashes, size, 0xA0761D6478BD642F)[at]) >> np.uint64(33)).astype(np.int32)
                place = (at - windows.words.first[owner]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(check), pa.array(rows[begin + owner]), pa.array(place)],
                    names=["key", "check", "row", "at"],
                )

    found = docs.select(row_key().alias("row"), "text").mapInArrow(candidates, "key long, check int, row long, at int")
    groups = found.groupBy("key", "check").agg(F.count("*").alias("n"), F.max("row").alias("row"), F.max("at").alias("at"))
    return groups.where("n = 1").select("row", "at")


def drop_repeated_spans(docs: DataFrame, size: int = 35) -> DataFrame:
    """doc_id, text (the words that are left, joined by one space), n_words and
    n_removed for each document; a null text counts as empty.

    Copies of a whole row are occurrences like any other.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(sketch_repeats(docs, size))
    single = _single_windows(docs, size, sketch).groupBy("row").agg(F.collect_list("at").alias("single"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in chunks(encoded(batch.column(1))):
                windows = Windows(texts, size)
                words, n = windows.words, len(texts)
                repeated = np.zeros(len(words.starts) + 1, dtype=np.int64)
                repeated[: len(windows.whole)] = _may_repeat(windows, sketch.value)
                exceptions = batch.column(2).slice(begin, n)
                lengths = exceptions.value_lengths().fill_null(0).to_numpy()
                repeated[np.repeat(words.first[:-1], lengths) + exceptions.flatten().to_numpy()] = 0
                before = np.concatenate([np.zeros(size, dtype=np.int64), np.cumsum(repeated[:-1])])
                covered = before[size:] - before[: len(words.starts)] > 0
                removed = np.concatenate([[0], np.cumsum(covered)])
                removed = removed[words.first[1:]] - removed[words.first[:-1]]
                left = []
                for text, gone, first, last in zip(texts, removed, words.first, words.first[1:]):
                    parts = text.split()
                    if gone:
                        parts = [w for w, out in zip(parts, covered[first:last].tolist()) if not out]
                    left.append(b" ".join(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, n), pa.array(left, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(removed)],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    rows = docs.select("doc_id", "text", row_key().alias("row")).join(single, "row", "left").select("doc_id", "text", "single")
    return rows.mapInArrow(cut, f"doc_id {id_type}, text string, n_words long, n_removed long")
