"""Document quality from a model that labels every line good or bad.

A linear-chain conditional random field sees each line's shares of symbols,
capitals, digits and repeated words and those of the lines next to it.  It learns
from documents with a quality label, whose lines take the document's label.  The
lines' probabilities, weighted by length, make the document's share of good
text, and a logistic curve fitted on the same documents turns that into a score.

A null or empty text has no good line: its share is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.llm.chains import Chain, fit_chain, fit_logistic, logistic
from relevo.llm.labels import labelled_sample
from relevo.llm.words import chunks, encoded, find_words, mix

#: Bytes whose share of a line is a feature.
GROUPS = (b"#*$%&<>@^~=", b"|", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:")


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line with a word, its length in bytes, and how many
    such lines each text has."""
    parts = [_measure(group) for _, group in chunks(texts)] or [_measure([])]
    return tuple(np.concatenate(part) for part in zip(*parts))


def _measure(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = find_words(texts)
    begins, ends, owner = words.lines()
    first, last = np.searchsorted(words.starts, begins), np.searchsorted(words.starts, ends)
    size, n_words = np.maximum(ends - begins, 1), np.maximum(last - first, 1)
    own = []
    for group in GROUPS:
        table = np.zeros(256, dtype=np.int64)
        table[list(group)] = 1
        before = np.concatenate([[0], np.cumsum(table[words.data])])
        own.append(np.sqrt((before[ends] - before[begins]) / size))
    line = np.repeat(np.arange(len(begins)), last - first)
    fresh = np.unique(mix(words.hashes() + line.astype(np.uint64)), return_index=True)[1]
    own.append(1 - np.bincount(line[fresh], minlength=len(begins)) / n_words)
    own.append(np.minimum(size / n_words / 20, 2))
    own.append(np.log1p(n_words) / 5)
    table = np.column_stack(own) if len(begins) else np.zeros((0, len(GROUPS) + 3))
    inner = (owner[1:] == owner[:-1])[:, None]
    before, after = np.zeros_like(table), np.zeros_like(table)
    before[1:], after[:-1] = table[:-1] * inner, table[1:] * inner
    return np.column_stack([table, before, after, np.ones(len(table))]), size, np.bincount(owner, minlength=len(texts))


@dataclass
class LineModel:
    chain: Chain
    curve: np.ndarray

    def good_share(self, texts: list[bytes]) -> np.ndarray:
        features, size, lines = line_features(texts)
        good = self.chain.marginals(features, lines[lines > 0])[:, 1] if len(features) else np.zeros(0)
        owner = np.repeat(np.arange(len(texts)), lines)
        total = np.bincount(owner, size, minlength=len(texts))
        return np.bincount(owner, good * size, minlength=len(texts)) / np.maximum(total, 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return logistic(self.good_share(texts)[:, None], self.curve)


def fit_line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on a bounded sample of documents with a label ``quality`` of 0 or 1.
    Without any label, every line is as likely good as bad."""
    rows = labelled_sample(docs, labels, "quality").toArrow()
    texts, label = encoded(rows.column("text").combine_chunks()), rows.column("label").to_numpy()
    features, _, lines = line_features(texts)
    chain = fit_chain(features, np.repeat(label, lines), lines[lines > 0], 2)
    model = LineModel(chain, np.zeros(2))
    model.curve = fit_logistic(model.good_share(texts)[:, None], label)
    return model


def quality_score(text: Column, model: LineModel) -> Column:
    """0 to 1 for each whole text, higher for better ones."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(encoded(column)), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
