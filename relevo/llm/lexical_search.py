"""The best documents for each of many query texts, without an index.

All terms of the queries form one Aho-Corasick automaton.  Each pattern has a
space on both sides, and in a document every separator is read as a space, so
only whole terms match.  Two scans read the documents: the first counts how many
documents hold each term, the second scores every document for every query and
keeps the best of each task.  Only those meet in a shuffle.

A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower
case.  Queries travel to the documents in blocks of at most ITEMS.

Rows of ``items`` with one item_id are one query with the terms of all of them;
null texts have no term.  Each row of ``docs`` counts as a document, and one
without doc_id ranks behind its equals.  A query that no document matches has no
row, and empty tables give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relevo.llm.words import chunks, encoded, find_words

#: Queries in one pass over the documents.
ITEMS = 5000
#: (document, query) scores and their parts that a task holds at a time.
CELLS = 2_000_000
#: Groups in which the best of all tasks are compared before the last ranking.
GROUPS = 100

#: Lower case for A-Z, a space for all other ASCII characters but letters and digits.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
N_DOCS, N_TERMS = -1, -2


@dataclass
class Queries:
    """A block of queries: ``terms``, and the queries that hold each term."""

    ids: pa.Array
    terms: list[bytes]
    first: np.ndarray  # queries of term t are holders[first[t]:first[t+1]]
    holders: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: list[bytes]) -> Queries:
        coded = ids.dictionary_encode(null_encoding="encode")
        held = {(t, q) for q, text in zip(coded.indices.to_pylist(), texts) for t in text.translate(FOLD).split()}
        terms = sorted({t for t, _ in held})
        number = {t: i for i, t in enumerate(terms)}
        pairs = np.array(sorted((number[t], q) for t, q in held), dtype=np.int64).reshape(-1, 2)
        return cls(coded.dictionary, terms, np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1)), pairs[:, 1])

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Built once in each Python worker.  Bytes are read as Latin-1, one character each."""
        made = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            made.add_word(f" {term.decode('latin-1')} ", i)
        made.make_automaton()
        return made

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, list[Counter]]:
        """Terms of each text with repeats, and how often it holds each query term."""
        found = [
            Counter(map(itemgetter(1), self.automaton.iter(f" {t.translate(FOLD).decode('latin-1')} "))) for t in texts
        ]
        return find_words(texts, FOLD).counts, found


@dataclass
class Weights:
    """Counts over all documents, and the weight of each query term."""

    n_docs: int
    n_terms: int
    term: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int], terms: int) -> Weights:
        n = counts.get(N_DOCS, 0)
        weigh = lambda df: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        return cls(n, counts.get(N_TERMS, 0), np.array([weigh(counts.get(t, 0)) for t in range(terms)], dtype=np.int64))

    def parts(self, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document with ``sizes`` terms."""
        length = np.array([50 + 50 * n * self.n_docs // self.n_terms for n in sizes.tolist()], dtype=np.int64)
        return self.term[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length))


class Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.found, self.size = k, [], 0
        self.least = np.ones(queries, dtype=np.int64)  # a score below it can't be among the best

    def add(self, query: np.ndarray, doc_id: pa.Array, score: np.ndarray) -> None:
        self.found.append(pa.table({"query": query, "doc_id": doc_id, "score": score}))
        self.size += len(query)
        if self.size > 4 * self.k * len(self.least):
            self.prune()

    def prune(self) -> pa.Table:
        rows = pa.concat_tables(self.found).sort_by([("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
        query = rows["query"].to_numpy()
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.least[query[last]] = rows["score"].to_numpy()[last]
        rows = rows.filter(pa.array(place < self.k))
        self.found, self.size = [rows], len(rows)
        return rows


def _count_documents(queries: Broadcast):
    """For each query term the number of texts that hold it, and the totals of all texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in batches:
            for _, group in chunks(encoded(batch.column(0))):
                sizes, found = queries.value.count(group)
                totals.update({N_DOCS: int((sizes > 0).sum()), N_TERMS: int(sizes.sum())})
                for terms in found:
                    totals.update(terms.keys())
        columns = [pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "n"])

    return scan


def _score(shared: Broadcast, weights: Weights, k: int):
    """The ``k`` best documents of a task for each query."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = Best(len(queries.ids), k)
        for batch in batches:
            for begin, group in chunks(encoded(batch.column(1))):
                sizes, found = queries.count(group)
                doc = np.repeat(np.arange(len(group)), [len(f) for f in found])
                term = np.array([t for f in found for t in f], dtype=np.int64)
                tf = np.array([n for f in found for n in f.values()], dtype=np.int64)
                parts = weights.parts(sizes[doc], term, tf)
                for rows in _portions(doc, term, queries):
                    at, query, score = _sums(doc[rows], term[rows], parts[rows], queries)
                    good = score >= best.least[query]
                    best.add(query[good], batch.column(0).take(pa.array(begin + at[good])), score[good])
        if best.found:
            rows = best.prune().combine_chunks()
            for part in rows.set_column(0, "item_id", queries.ids.take(rows["query"].combine_chunks())).to_batches():
                yield part

    return scan


def _portions(doc: np.ndarray, term: np.ndarray, queries: Queries) -> Iterator[slice]:
    """Rows of whole documents that make about CELLS sums or parts of them."""
    if not len(doc):
        return
    cost = np.cumsum(np.diff(queries.first)[term]) + len(queries.ids) * (doc + 1)
    portion = (cost // CELLS)[np.searchsorted(doc, doc)]
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(doc)]
    for a, b in zip(cuts, cuts[1:]):
        yield slice(a, b)


def _sums(doc: np.ndarray, term: np.ndarray, parts: np.ndarray, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, query and score of each pair with a common term."""
    copies = np.diff(queries.first)[term]
    inner = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    query = queries.holders[np.repeat(queries.first[term], copies) + inner]
    cell = np.repeat((doc - doc[0]) * len(queries.ids), copies) + query
    sums = np.bincount(cell, weights=np.repeat(parts, copies))  # exact: far below 2**53
    cell = np.flatnonzero(sums)
    return doc[0] + cell // len(queries.ids), cell % len(queries.ids), sums[cell].astype(np.int64)


def _blocks(items: DataFrame) -> Iterator[Queries]:
    n_blocks = max(1, -(-items.select("item_id").distinct().count() // ITEMS))
    for block in range(n_blocks):
        mine = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block
        rows = items.where(mine).select("item_id", "text").toArrow().combine_chunks()
        if len(rows):
            yield Queries.of(rows.column(0).combine_chunks(), encoded(rows.column(1).combine_chunks()))


def _leading(found: DataFrame, k: int, *keys) -> DataFrame:
    """The ``k`` best rows of each item and key, numbered in ``rank``."""
    order = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents (doc_id, text)
    for each item (item_id, text); equal scores by doc_id."""
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    spark, found = docs.sparkSession, []
    found.append(spark.createDataFrame([], schema))
    for queries in _blocks(items):
        if queries.terms:
            shared = spark.sparkContext.broadcast(queries)
            counts = docs.select("text").mapInArrow(_count_documents(shared), "term long, n long").groupBy("term").agg(F.sum("n"))
            weights = Weights.of(dict(counts.collect()), len(queries.terms))
            if weights.n_terms:
                found.append(docs.select("doc_id", "text").mapInArrow(_score(shared, weights, k), schema))
    first = _leading(reduce(DataFrame.unionByName, found), k, F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
    return _leading(first, k).select("item_id", "rank", "doc_id", "score")
