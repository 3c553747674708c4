"""Embedding whitening with covariances recovered from sums of squares.

Vectors are scaled to whole numbers, so every sum is exact. Two dimensions'
covariance follows from three variances by polarisation:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. One pass over the distinct
vectors therefore adds up squares alone, of every centred dimension and of
every sum of two, and only one row for each such pair leaves a task. The
matrix is as small as the vectors are long and is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from svcwatch.session import materialize
from svcwatch.sources.tables import read_table

SCALE = 256
ROWS = 4096  # vectors that a task squares at once
SUMS = "place int, total decimal(38,0)"
COMPONENT = "struct<component: int, whitened: double, explained: double>"


@dataclass(frozen=True)
class Whitening:
    """Principal directions of ``n`` distinct vectors of whole numbers with the sums ``totals``; ``directions`` has one column for each."""

    n: int
    totals: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    variance: float  # of all dimensions together


def whole_vectors(column: str, scale: int = SCALE) -> Column:
    """Entries times ``scale``, rounded down; null for a vector that is null or has an entry that is null or not finite."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(finite, F.transform(column, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def add_up(vectors: DataFrame, width: int, measure) -> dict[int, int]:
    """Exact totals of ``measure``, a function from a matrix of vectors to whole numbers that add up over rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch["x"], width)
            for a in range(0, len(x), ROWS):
                part = measure(x[a : a + ROWS])
                total = part if total is None else [p + q for p, q in zip(total, part)]
        if total is not None:
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "total": pa.array([Decimal(t) for t in total], pa.decimal128(38))})

    return {r.place: int(r.total) for r in vectors.mapInArrow(run, SUMS).groupBy("place").agg(F.sum("total").alias("total")).collect()}


def squares(x: np.ndarray, centre: np.ndarray) -> list[int]:
    """Sums over rows of the squares of each centred dimension, then of each sum of two, in the order of ``np.triu_indices``."""
    z = x - centre
    if 4.0 * float(np.abs(z).max(initial=0)) ** 2 * len(z) >= 2**62:  # beyond 64 bits: slower, but exact all the same
        z = z.astype(object)
    own = [int(s) for s in (z * z).sum(axis=0)]
    pairs = []
    for i in range(z.shape[1] - 1):
        both = z[:, i + 1 :] + z[:, i : i + 1]
        pairs += [int(s) for s in (both * both).sum(axis=0)]
    return own + pairs


def covariance(n: int, totals: list[int], sums: dict[int, int], centre: list[int]) -> np.ndarray:
    """The covariance matrix with divisor ``n``; every entry is the exact value's nearest double."""
    width = len(totals)
    rest = [t - n * c for t, c in zip(totals, centre)]  # sums of the centred dimensions
    own = [n * sums[i] - rest[i] ** 2 for i in range(width)]
    out = np.diag([v / n**2 for v in own])
    for place, (i, j) in enumerate(zip(*np.triu_indices(width, 1)), width):
        both = n * sums[place] - (rest[i] + rest[j]) ** 2
        out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return out


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on the distinct vectors ``x`` of whole numbers, all of one length."""
    first = vectors.select(F.size("x").alias("n")).first()
    width = first.n if first else 0
    totals = add_up(vectors, width, lambda x: [len(x), *(int(s) for s in x.sum(axis=0))]) if width else {}
    if not totals:
        return Whitening(0, (), np.zeros((width, 0)), np.zeros(0), 0.0)
    n, totals = totals[0], [totals[i + 1] for i in range(width)]
    centre = [(2 * t + n) // (2 * n) for t in totals]
    near = np.array(centre, np.int64)
    matrix = covariance(n, totals, add_up(vectors, width, lambda x: squares(x, near)), centre)
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values)[:components]
    directions = directions[:, order]
    directions = directions * np.where(directions[np.abs(directions).argmax(axis=0), np.arange(len(order))] < 0, -1.0, 1.0)
    return Whitening(n, tuple(totals), directions, np.maximum(values[order], 0.0), float(np.trace(matrix)))


def project(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened coordinates; NaN for a direction without variance."""
    mean = np.array([t / model.n for t in model.totals])
    has = model.variances > 1e-12 * max(model.variance, 1e-300)
    return (x - mean) @ model.directions / np.where(has, np.sqrt(model.variances), np.nan)


def deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """For each row the exact sum over dimensions of (n x - total)², or None where it exceeds 64 bits."""
    gap = np.abs(model.n * x.astype(np.float64) - np.array(model.totals, np.float64)).max(initial=0)
    if x.shape[1] * gap**2 < 2**62:
        return ((model.n * x - np.array(model.totals, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((model.n * x.astype(object) - np.array(model.totals, object)) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity, measured over all of them."""
    width, k = len(model.totals), int((model.variances > 0).sum())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = project(_matrix(batch["x"], width), model)[:, :k]
            moments = np.concatenate((w.sum(axis=0), (w.T @ w).ravel()))
            yield pa.record_batch({"place": pa.array(range(len(moments)), pa.int32()), "total": pa.array(moments)})

    rows = vectors.mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    moments = np.array([r.total for r in rows]) / max(model.n, 1)
    return float(np.nanmax(np.abs(moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k]) - np.eye(k)), initial=0.0)) if len(moments) else 0.0


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = 4, scale: int = SCALE) -> tuple[DataFrame, Whitening, float]:
    """Rows with their whitened ``components``, the fitted model, and its error against the identity.

    Rows whose vector is null, empty or has an entry that is null or not
    finite are dropped, as are those of another length than most. Repeated
    vectors count once in the fit and get the same result. Adds ``deviation``
    (the exact squared distance from the mean, times n²; null beyond 64 bits)
    and ``components``, an array with a direction's number, coordinate and
    share of the variance; the coordinate is null where there is no variance.
    Input columns of these names are replaced. An empty table gives none.
    """
    kept = embeddings.drop("x", "deviation", "components")
    usable = kept.withColumn("x", whole_vectors(column, scale)).where(F.size("x") > 0)
    usual = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    usable = usable.where(F.size("x") == (usual.n if usual else 0))
    distinct = materialize(usable.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], len(model.totals))
            w = project(x, model)
            rows, k = w.shape
            parts = pa.StructArray.from_arrays(
                [
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(w.ravel(), from_pandas=True),
                    pa.array(np.tile(model.variances / (model.variance or 1.0), rows)),
                ],
                ["component", "whitened", "explained"],
            )
            found = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * k), parts)
            yield batch.drop_columns(["x"]).append_column("deviation", pa.array(deviations(x, model), pa.int64())).append_column("components", found)

    added = embeddings.sparkSession.createDataFrame([], f"deviation long, components array<{COMPONENT}>").schema
    return usable.mapInArrow(run, StructType([*kept.schema, *added])), model, identity_error(distinct, model)


def whiten_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened coordinates of every usable embedding, one row each."""
    rows, model, error = whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return rows.select("vec_id", "deviation", F.inline("components")).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )
