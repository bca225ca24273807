"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

Two 64-bit fingerprints within ``bits`` differing bits must agree closely on
some part of the bits.  The parts are made of correlated bits, and each part
gets its own threshold: dynamic programming chooses the thresholds, and the
number of parts, with the fewest expected probes and candidates.  A pair is
then found in at least one part and verified on all 64 bits.

A part's bucket can be crowded when many fingerprints nearly agree.  Those
fingerprints are linked exactly without forming pairs: each names every
fingerprint within half of ``bits`` of its own, and all that name the same one
are within ``bits`` of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.llm.components import components
from relevo.llm.rows import numbered
from relevo.llm.words import encoded
from relevo.session import shared_dir

SEED = 42
WIDTH = 64
#: Fingerprints in one bucket that are compared pair by pair, at most.
CROWD = 64


def fingerprint_of(text: bytes, shingle: int) -> int:
    """Majority bit of the hashes of all word shingles, A-Z in lower case.
    Fewer words than a shingle count as one; no word gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), dtype="<u8")
    ones = np.zeros(WIDTH, dtype=np.int64)
    for part in range(0, len(hashes), 4096):
        octets = hashes[part : part + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of each whole text as a signed long; null counts as empty."""

    def compute(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle) for t in encoded(column)], pa.int64())

    return F.arrow_udf(compute, "long").asNondeterministic()(text)


def _bit_pairs(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, for all i and j."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WIDTH, WIDTH))
        for batch in batches:
            octets = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            ones = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += ones.T @ ones
        yield pa.RecordBatch.from_arrays([pa.array(range(WIDTH**2)), pa.array(total.ravel())], names=["at", "n"])

    sums = prints.select("print").mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n").alias("n"))
    out = np.zeros(WIDTH**2)
    for row in sums.collect():
        out[row["at"]] = row["n"]
    return out.reshape(WIDTH, WIDTH)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Parts of about equal size, each grown by the bit most correlated with it."""
    left, groups = list(range(WIDTH)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < WIDTH * (k + 1) // parts - WIDTH * k // parts:
            group.append(max(left, key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that 0, at most 1, .. at most ``most`` of independent bits differ."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for p in differ:
        exactly = exactly * (1 - p) + np.concatenate([[0], exactly[:-1]]) * p
    return np.cumsum(exactly)


def choose_thresholds(both: np.ndarray, n: int, bits: int) -> list[tuple[list[int], int]]:
    """(bits of a part, differing bits allowed there) with the least expected
    work.  Thresholds plus one add up to ``bits`` plus one, so that a pair within
    ``bits`` meets at least one of them; parts without a share are left out."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, bits + 3):
        groups = group_bits(correlation, parts)
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}  # by thresholds plus one so far
        for group in groups:
            close = _within(2 * share[group] * (1 - share[group]), bits)
            probes = np.cumsum([comb(len(group), t) for t in range(bits + 1)])
            cost = [0.0, *(n * probes + n * n * close / 2)]
            plans = {
                total: min(
                    ((plans[total - t][0] + cost[t], [*plans[total - t][1], (group, t - 1)]) for t in range(total + 1) if total - t in plans),
                    key=lambda plan: plan[0],
                )
                for total in range(bits + 2)
            }
        best = min(best, plans[bits + 1], key=lambda plan: plan[0])
    return [(group, t) for group, t in best[1] if t >= 0]


def _mask(bits) -> int:
    """Those bits set, as a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << WIDTH) if value >> (WIDTH - 1) else value


def _flips(bits, most: int) -> list[int]:
    return [_mask(c) for k in range(most + 1) for c in combinations(bits, k)]


def _keys(value: Column, masks: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, masks)), lambda m: value.bitwiseXOR(m))


def _crowd_links(crowded: DataFrame, bits: int) -> DataFrame:
    """Links between fingerprints within ``bits``, without forming pairs: all
    that share a key are linked to the first of them.  For an odd number, one
    more bit is left out of the comparison by the key."""
    bit = F.explode(F.array(*[F.lit(_mask([b])) for b in range(WIDTH)])) if bits % 2 else F.lit(0)
    named = (
        crowded.withColumn("open", bit)
        .withColumn("name", F.explode(_keys(F.col("print"), _flips(range(WIDTH), bits // 2))))
        .select("node", "open", F.col("name").bitwiseAND(F.bitwise_not("open")).alias("name"))
    )
    first = named.groupBy("open", "name").agg(F.min("node").alias("other"), F.max("node").alias("last"))
    return named.join(first.where("other < last"), ["open", "name"]).select("node", "other").distinct()


def link_prints(prints: DataFrame, bits: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints within ``bits``
    differing bits.  prints: node and print, each print once."""
    n = prints.count()
    plan = choose_thresholds(_bit_pairs(prints), n, bits)
    value = F.col("print")
    part = lambda k, keys: F.transform(keys, lambda key: F.struct(F.lit(k).alias("part"), key.alias("key")))
    own = F.concat(*[part(k, F.array(value.bitwiseAND(F.lit(_mask(group))))) for k, (group, _) in enumerate(plan)])
    near = F.concat(
        *[part(k, _keys(value.bitwiseAND(F.lit(_mask(group))), _flips(group, t))) for k, (group, t) in enumerate(plan)]
    )
    index = prints.select(F.inline(own), "node", "print")
    probes = prints.select(F.inline(near), F.col("node").alias("other"), F.col("print").alias("near"))
    sizes = index.groupBy("part", "key").agg(F.count("*").alias("size")).checkpoint()
    small, large = sizes.where(F.col("size") <= CROWD).drop("size"), sizes.where(F.col("size") > CROWD).drop("size")
    pairs = (
        index.join(small, ["part", "key"])
        .join(probes, ["part", "key"])
        .where((F.col("node") < F.col("other")) & (F.bit_count(value.bitwiseXOR(F.col("near"))) <= bits))
        .select("node", "other")
    )
    crowded = probes.join(large, ["part", "key"]).select(F.col("other").alias("node"), F.col("near").alias("print"))
    return pairs.union(_crowd_links(crowded.distinct(), bits)).distinct()


def near_duplicates(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """doc_id, print (signed long) and component_id, the smallest doc_id of the
    document's group, for each document.  A null id is a group of its own print."""
    if bits < 0:
        raise ValueError("bits must be 0 or more")
    shared_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")).checkpoint()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = components(link_prints(prints.where("node is not null"), bits))
    roots = prints.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return marked.join(roots, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest id,
    and one of those that repeat it.  Rows without an id belong to groups like
    others and stay only where no row of the group has one."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle, bits)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    kept = members.groupBy("component_id").agg(F.min(place).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
