"""Whitening of embeddings along their leading principal components.

Vectors are rounded down to whole 256ths, so equal ones can be told and sums are
exact.  The covariance of the distinct vectors is never built: the Jacobi-Davidson
iteration only multiplies it with a few columns at a time, each time in one pass
over the vectors.  Every round solves the projected correction equations by a few
MINRES steps, adds the solutions to the subspace and takes the best approximations
from it.  A component is locked when its residual is down at double precision.

The driver holds the subspace, a few columns as long as a vector; the vectors stay
in the cluster, as blocks of a table in the shared folder.

Rows whose vector is null, has a null or non-finite entry or another length than
most are left out.  Numbers beyond the range of a long take its nearest end.
Components without variance are left out, so a table with one distinct vector
gives no rows, like an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.session import shared_dir

SCALE = 256
#: Columns of the first subspace, components beyond those wanted that are corrected
#: with them to speed these up, and MINRES steps for each correction.
START, SPARE, STEPS = 16, 4, 3
#: Columns of the subspace before it is cut down to the best ones.
LARGEST = 96
#: Length of a residual that counts as zero, relative to the largest eigenvalue.
PRECISION = 64 * np.finfo(float).eps
#: Vectors in a block, and bytes of blocks for a task.
BLOCK, TASK_BYTES = 8192, 64 << 20
LONGS = -(2.0**63), 2.0**63 - 1024

Product = Callable[[np.ndarray], np.ndarray]


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are usable, and their vectors in whole 256ths."""
    usable = np.array(column.value_lengths().fill_null(-1)) == size
    entries = column.filter(pa.array(usable)).flatten().cast(pa.float64())
    values = entries.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    usable[usable] = finite
    return usable, np.clip(np.floor(SCALE * values[finite]), *LONGS).astype(np.int64)


def _packed(column: pa.Array, size: int) -> list[bytes]:
    """Each usable vector in the smallest of 2, 4 or 8 bytes an entry that holds it."""
    vectors = whole_vectors(column, size)[1]
    reach, out = np.maximum(vectors.max(axis=1, initial=0), -1 - vectors.min(axis=1, initial=0)), []
    narrow, wide = reach < 1 << 15, reach >= 1 << 31
    for rows, kind in ((narrow, "<i2"), (~narrow & ~wide, "<i4"), (wide, "<i8")):
        out += [v.tobytes() for v in vectors[rows].astype(kind)]
    return out


@dataclass
class Vectors:
    """The distinct vectors of a table, in blocks."""

    blocks: DataFrame  # data: vectors of one width end to end; width: bytes of an entry
    size: int
    count: int = 0
    sums: tuple[int, ...] = ()

    @classmethod
    def of(cls, column: Column, table: DataFrame) -> Vectors | None:
        """None if no row is usable."""
        shared_dir(table.sparkSession)
        vectors = table.select(column.alias("vector"))
        finite = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
        sizes = vectors.where(finite & (F.size("vector") > 0)).groupBy(F.size("vector").alias("size")).count()
        size = sizes.orderBy(F.desc("count"), F.desc("size")).select("size").first()
        if size is None:
            return None
        size = size[0]

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(_packed(batch.column(0), size), pa.binary())], names=["vector"])

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.column(0).to_pylist()
                for width in (2, 4, 8):
                    alike = [r for r in rows if len(r) == width * size]
                    parts = [b"".join(alike[i : i + BLOCK]) for i in range(0, len(alike), BLOCK)]
                    if parts:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(parts, pa.binary()), pa.array([width] * len(parts), pa.int32())], names=["data", "width"]
                        )

        blocks = vectors.mapInArrow(pack, "vector binary").distinct().mapInArrow(join, "data binary, width int").checkpoint()
        volume = blocks.agg(F.sum(F.octet_length("data").cast("long"))).first()[0]
        tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-volume // TASK_BYTES))
        found = cls(blocks.coalesce(tasks), size)
        # The upper and lower halves of all numbers are summed apart, so no sum can overflow.
        halves = found.total(lambda v: np.concatenate([[len(v)], (v >> 32).sum(0), (v & 0xFFFFFFFF).sum(0)]), "long")
        found.count = int(halves[0])
        found.sums = tuple((int(a) << 32) + int(b) for a, b in zip(halves[1 : size + 1], halves[size + 1 :]))
        return found

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    def total(self, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """Sum over all blocks of what ``measure`` makes of each, as one flat array."""
        size, out = self.size, pa.int64() if kind == "long" else pa.float64()

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for data, width in zip(batch.column(0), batch.column(1)):
                    block = np.frombuffer(data.as_buffer(), dtype=f"<i{width}").reshape(-1, size).astype(np.int64)
                    part = measure(block).ravel()
                    total = part if total is None else total + part
            if total is not None:
                cells = pa.array(np.arange(len(total), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([cells, pa.array(total, out)], names=["cell", "part"])

        rows = self.blocks.mapInArrow(add, f"cell int, part {kind}").groupBy("cell").agg(F.sum("part").alias("part"))
        return rows.toPandas().sort_values("cell")["part"].to_numpy()

    def covariance_times(self, columns: np.ndarray) -> np.ndarray:
        mean = self.mean

        def product(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            return centred.T @ (centred @ columns)

        return self.total(product).reshape(columns.shape) / self.count


def minres(product: Product, target: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``target`` an approximate solution x of product(x) = target,
    with the least residual that ``steps`` products allow.  product: symmetric."""
    safe = lambda x: np.where(x > 0, x, 1)
    length = np.linalg.norm(target, axis=0)
    left, cos, cos_old, sin, sin_old = length, 1.0, 1.0, 0.0, 0.0
    basis_old, way_old, way, found = (np.zeros_like(target) for _ in range(4))
    basis = target / safe(length)
    for _ in range(steps):
        image = product(basis)
        along = (basis * image).sum(axis=0)
        image = image - along * basis - length * basis_old
        after = np.linalg.norm(image, axis=0)
        turned = cos * along - cos_old * sin * length
        size = safe(np.hypot(turned, after))
        way_old, way = way, (basis - sin_old * length * way_old - (sin * along + cos_old * cos * length) * way) / size
        cos_old, cos, sin_old, sin = cos, turned / size, sin, after / size
        found = found + cos * left * way
        left, basis_old, basis, length = -sin * left, basis, image / safe(after), after
    return found


def _new_directions(columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the space of ``known``."""
    for _ in range(2):
        columns = columns - known @ (known.T @ columns)
        length = np.linalg.norm(columns, axis=0)
        columns = columns[:, length > 1e-10 * max(length.max(initial=0), 1e-290)]
        basis, scale = np.linalg.qr(columns / np.linalg.norm(columns, axis=0))
        columns = basis[:, np.abs(np.diag(scale)) > 1e-8]
    return columns


def leading_eigenpairs(product: Product, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix without negative ones, and
    their unit vectors as columns, by Jacobi-Davidson."""
    k, values, locked = min(k, size), np.empty(0), np.empty((size, 0))
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, max(START, k)))))[0]
    images, least = product(space), np.inf
    while True:
        ritz, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        keep = turn if len(ritz) <= LARGEST else turn[:, : max(LARGEST // 4, k + SPARE)]
        space, images = space @ keep, images @ keep
        wanted = k - len(values)
        near = min(wanted + SPARE, space.shape[1])
        residuals = images[:, :near] - space[:, :near] * ritz[:near]
        residuals -= locked @ (locked.T @ residuals)
        off = np.linalg.norm(residuals, axis=0)[:wanted] / max(*values, ritz[0], 1e-290)
        # Rounding in long sums can hold a residual a little above PRECISION.
        whole = space.shape[1] + len(values) == size
        good = (off <= PRECISION) | whole | ((off < 1e-12) & (off[0] > least / 2))
        done = wanted if good.all() else int(np.argmin(good))
        least = np.inf if done else off[0]
        locked, values = np.hstack([locked, space[:, :done]]), np.concatenate([values, ritz[:done]])
        if len(values) == k:
            return values, locked
        space, images, ritz, residuals = space[:, done:], images[:, done:], ritz[done:near], residuals[:, done:]
        known = np.hstack([locked, space[:, : len(ritz)]])
        outside = lambda x: x - known @ (known.T @ x)

        def corrected(x: np.ndarray) -> np.ndarray:
            x = outside(x)
            return outside(product(x) - x * ritz)

        added = _new_directions(minres(corrected, -residuals, STEPS), np.hstack([locked, space]))
        if not added.shape[1]:  # residuals at rounding level: any other direction will do
            added = _new_directions(np.random.default_rng(len(ritz)).standard_normal((size, 1)), np.hstack([locked, space]))
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])


@dataclass
class Whitening:
    """What turns a vector into uncorrelated numbers of variance one."""

    size: int
    count: int  # distinct vectors it was fitted on
    sums: tuple[int, ...]
    components: np.ndarray  # a column each, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest entry of the whitened covariance minus the identity

    def scores(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Exact sum over (count * x - sum)^2; null where a long can't hold it."""
        wrap = lambda x: x & (1 << 64) - 1
        gaps = vectors.astype(np.uint64) * np.uint64(wrap(self.count)) - np.array([wrap(s) for s in self.sums], dtype=np.uint64)
        rough = ((self.count * vectors.astype(float) - np.array(self.sums, dtype=float)) ** 2).sum(axis=1)
        return pa.array((gaps * gaps).sum(axis=1).astype(np.int64), mask=rough > LONGS[1])


def fit_whitening(vectors: Column, table: DataFrame, k: int = 4) -> Whitening | None:
    """Fit on each distinct vector once; None if there is no variance."""
    found = Vectors.of(vectors, table)
    if found is None:
        return None
    mean = found.mean
    variance = found.total(lambda v: ((v - mean) ** 2).sum(axis=0)).sum() / found.count
    if not variance > 0:
        return None
    values, components = leading_eigenpairs(found.covariance_times, found.size, k)
    some = values > PRECISION * values[0]
    values, components = values[some], components[:, some]
    model = Whitening(found.size, found.count, found.sums, components, values, values / variance, 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        scores = model.scores(block - mean)
        return scores.T @ scores

    covariance = found.total(product).reshape(len(values), -1) / found.count
    model.identity_error = float(np.abs(covariance - np.eye(len(values))).max())
    return model


def whitened(vector: Column, model: Whitening) -> Column:
    """A struct with the deviation of a vector from the mean and its whitened numbers;
    null for vectors that are left out."""
    mean = np.array([s / model.count for s in model.sums])

    def apply(column: pa.Array) -> pa.Array:
        usable, vectors = whole_vectors(column, model.size)
        scores = model.scores(vectors - mean)
        ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * scores.shape[1])
        rows = pa.StructArray.from_arrays(
            [model.deviations(vectors), pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))], names=["deviation", "whitened"]
        )
        return rows.take(pa.array(np.cumsum(usable) - 1, mask=~usable))

    return F.arrow_udf(apply, "struct<deviation: long, whitened: array<double>>").asNondeterministic()(vector)
