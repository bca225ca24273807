"""Packing documents into training sequences of one fixed length.

Documents are encoded and cut into pieces of at most the sequence length.
Which pieces share a sequence is decided on the histogram of lengths alone:
lengths are placed longest first, each into the open packs with the fewest
tokens, and packs with the same content are kept as one pattern with a count.
New packs are opened only as needed, so pieces of one length share them too.
The histogram has one entry for each length, so this step is small on any
corpus.  Pieces then find their place by rank: the r-th piece of a length
takes the r-th slot that the patterns have for that length.

Ranks come from counts by partition, never from one sorted list.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relevo.llm.vocabulary import Vocabulary
from relevo.session import shared_dir

END_ID = 0
#: Encoded words that are remembered, at most, and their length.
MEMORY, LONGEST = 200_000, 32
#: A space before a visible character always starts a new piece of the
#: pre-tokenizer, so texts can be encoded word by word.
WORD_BREAK = re.compile(r" (?=\S)")
SPACE_RUN = re.compile(r" \s")


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class WordEncoder(dict):
    """Little-endian 32-bit token ids by word with the space before it."""

    def __init__(self, path: str):
        super().__init__()
        self.vocabulary = Vocabulary(path)

    def __missing__(self, word: str) -> bytes:
        found = as_bytes(self.vocabulary.merge(" " + word))
        if len(self) < MEMORY and len(word) <= LONGEST:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if not self.vocabulary.plain(text):
            return as_bytes(self.vocabulary.ids(text))
        first, *rest = WORD_BREAK.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return as_bytes(self.vocabulary.merge(first)) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and vocabulary."""
    return WordEncoder(path)


def cut_documents(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, start, length, doc_tokens and
    token_ids (little-endian unsigned 32-bit).  Every document ends with
    END_ID; a null or empty text is that id alone."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary), as_bytes([END_ID])
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows, start, length, total, ids = [], [], [], [], []
                for i, text in enumerate(batch.column(1).slice(part, 256).to_pylist(), part):
                    data = words.encode(text or "") + end
                    for at in range(0, len(data), 4 * size):
                        piece = data[at : at + 4 * size]
                        rows.append(i), start.append(at // 4), length.append(len(piece) // 4)
                        total.append(len(data) // 4), ids.append(piece)
                longs = [pa.array(x, pa.int64()) for x in (start, length, total)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *longs, pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "token_ids"],
                )

    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, token_ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of sequences, lengths in each) for pieces counted by length."""
    open_packs: dict[int, Counter] = defaultdict(Counter)  # tokens used -> patterns
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        if length > size:
            raise ValueError(f"a piece of {length} tokens doesn't fit in {size}")
        while left:
            used = min((u for u in open_packs if u + length <= size), default=0)
            if not used:
                opened = -(-left // (size // length))  # the rest of this length fills them
                open_packs[length][(length,)] += opened
                left -= opened
                continue
            pattern, count = next(iter(open_packs[used].items()))
            placed = min(left, count)
            if placed == count:
                del open_packs[used][pattern]
                if not open_packs[used]:
                    del open_packs[used]
            else:
                open_packs[used][pattern] -= placed
            open_packs[used + length][(*pattern, length)] += placed
            left -= placed
    return [(count, pattern) for packs in open_packs.values() for pattern, count in packs.items()]


def _slots(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: first rank, first sequence and offset of each run of slots."""
    runs, taken, sequence = defaultdict(list), Counter(), 0
    for count, pattern in plan:
        offset = 0
        for length in pattern:
            runs[length].append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return {length: tuple(np.array(x, dtype=np.int64) for x in zip(*rows)) for length, rows in runs.items()}


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``size``.

    The rows are written once to the shared folder, because a rank must not
    change between the count and its use.  The names ``_part`` and ``_nth`` are
    taken for that time.
    """
    shared_dir(pieces.sparkSession)
    part, order = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_nth")
    numbered = pieces.select("*", part, order).checkpoint()
    counts = numbered.groupBy("length", "_part").agg(F.count("*").alias("_rows"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    slots = _slots(plan_packs(histogram, size))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
        for value in np.unique(lengths):
            first, begin, start = slots[int(value)]
            mine = lengths == value
            run = np.searchsorted(first, ranks[mine], side="right") - 1
            sequence[mine], offset[mine] = begin[run] + ranks[mine] - first[run], start[run]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    nth = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_nth")) - 1
    ranked = numbered.withColumn("_nth", nth).join(firsts, ["length", "_part"])
    placed = ranked.withColumn("_slot", place("length", F.col("_first") + F.col("_nth")))
    return placed.select(*pieces.columns, "_slot.*")
