"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes that are not separators.  All texts of a batch are
laid end to end in one buffer, so word positions, word hashes and hashes of
consecutive words come from a few array passes and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, newline, vertical tab, form feed and carriage return.
SPACES = b" \t\n\x0b\x0c\r"
#: Texts are handled in groups of about this many bytes, to bound memory.
CHUNK_BYTES = 1 << 20

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_STEP = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def powers(step: int, n: int) -> np.ndarray:
    """step**0 .. step**(n-1) modulo 2**64."""
    if step not in _powers or len(_powers[step]) < n:
        size = max(n, 1 << 16)
        table = np.full(size, step, dtype=np.uint64)
        table[0] = 1
        _powers[step] = np.multiply.accumulate(table)
    return _powers[step][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """A hash of values[start:end] for each span, equal for equal contents."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(step, len(values)), out=total[1:])
    back = powers(pow(step, -1, 1 << 64), len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, size: int, step: int = _WORD_STEP) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; empty if there are fewer."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, starts, starts + size, step)


def sliding(pick: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """pick (np.minimum or np.maximum) over each run of ``size`` values."""
    n, span = len(x) - size + 1, 1
    if n <= 0:
        return x[:0]
    while span * 2 <= size:
        x = pick(x[:-span], x[span:])
        span *= 2
    return pick(x[:n], x[size - span : size - span + n])


@dataclass
class Words:
    """Words of a list of texts; words of text i are first[i]:first[i+1]."""

    data: np.ndarray
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i+1]-1]; a newline follows it
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return self.hashes_between(self.starts, self.ends)

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of stretches of bytes."""
        return span_hashes(_BYTE_VALUES[self.data], starts, ends, _BYTE_STEP)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text of each line that has a word."""
        ends = np.flatnonzero(self.data == 10)  # each text ends with one
        begins = np.concatenate([[0], ends[:-1] + 1])
        filled = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, begins)
        begins, ends = begins[filled], ends[filled]
        return begins, ends, np.searchsorted(self.offsets, begins, side="right") - 1

    def whole_runs(self, size: int) -> np.ndarray:
        """True for each run of ``size`` words that lies within one text."""
        n = max(0, len(self.starts) - size + 1)
        return np.arange(n) + size <= np.repeat(self.first[1:], self.counts)[:n]


def find_words(texts: list[bytes], fold: bytes | None = None) -> Words:
    """Split texts at white space.  fold: a 256-byte table applied first, for
    example to lower-case letters or turn punctuation into spaces."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.translate(fold) if fold else joined, dtype=np.uint8)
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    gap = np.zeros(256, dtype=bool)
    gap[list(SPACES)] = True
    space = np.concatenate([[True], gap[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def encoded(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, null as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive groups of about ``size`` bytes with the index of their
    first text; a longer text makes a group of its own."""
    begin = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield begin, texts[begin:i]
            begin, total = i, 0
        total += len(text) + 1
    if begin < len(texts):
        yield begin, texts[begin:]
