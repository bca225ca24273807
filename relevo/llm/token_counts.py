"""Tokens per document for byte-level BPE vocabularies.

Most pieces that the pre-tokenizer cuts are themselves entries of the
vocabulary.  ``whole_tokens`` proves once, with the tokenizer itself, which
entries encode alone as exactly one token; those pieces count as one by a
dictionary look-up, and only the rest go through the merge rules.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from relevo.llm.vocabulary import PIECES, Vocabulary

CUT = regex.compile(PIECES)
#: Merged pieces that are remembered, at most, and their length.
MEMORY, LONGEST = 200_000, 32


def whole_tokens(vocabulary: Vocabulary) -> list[str]:
    """Entries that the tokenizer encodes as one token.  Entries that end
    inside a character are left out: no piece of a text is equal to them."""
    texts = []
    for entry in vocabulary.entries:
        try:
            texts.append(entry.decode())
        except UnicodeDecodeError:
            continue
    encodings = vocabulary.tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encodings) if len(e.ids) == 1]


class TokenCounter(dict):
    """Number of tokens by piece; unseen pieces are merged and remembered."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        super().__init__(dict.fromkeys(whole_tokens(self.vocabulary), 1))
        self.room = len(self) + MEMORY

    def __missing__(self, piece: str) -> int:
        n = len(self.vocabulary.merge(piece))
        if len(self) < self.room and len(piece) <= LONGEST:
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        if not self.vocabulary.plain(text):
            return len(self.vocabulary.ids(text))
        return sum(map(self.__getitem__, CUT.findall(text)))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter for each Python worker and vocabulary."""
    return TokenCounter(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each whole text; null counts as empty.  vocabulary: path of
    the tokenizer's .json file, the same on every executor."""

    def count(column: pa.Array) -> pa.Array:
        tokens = counter(vocabulary)
        return pa.array([tokens.count(t.as_py() or "") for t in column], pa.int64())

    return F.arrow_udf(count, "long").asNondeterministic()(text)
