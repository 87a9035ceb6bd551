"""Whitening of embeddings, with the covariance recovered from variances alone.

Entries become whole numbers, so that all sums are exact. For every dimension and
for the sum of every two dimensions the squared centred values are added up. By
polarisation, cov(i, j) = (var(i + j) - var(i) - var(j)) / 2 gives the whole covariance
matrix, whose eigenvectors are the components.

Each task adds up its own rows and passes on one number per pair of dimensions. Only the
matrix, whose size depends on the dimensions and not on the rows, reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.llm.texts import stage
from trapscore.sources.tables import read_table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
_ROWS = 4096
_EXACT = 2**62


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and whole entries ``x``: floor(1024 * entry) + 100000.

    Vectors that are null or empty, or hold null, infinite or undefined entries, are left
    out. Where lengths differ, shorter vectors end in zeros.
    """
    c = F.col("embedding")
    finite = F.forall(c, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    good = (vectors.select("vec_id", c.cast("array<double>").alias("embedding"))
                   .filter(c.isNotNull() & (F.size(c) > 0) & finite))
    longest = good.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("embedding")))
    return good.select("vec_id", F.transform(padded, lambda e: F.floor(e * SCALE) + SHIFT).alias("x"))


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(x: np.ndarray, terms: int):
    """Runs of rows of which ``terms`` products can be added up in 64 bits; Python's integers where none can."""
    largest = max(1, int(np.abs(x).max(initial=0)))
    rows = min(_ROWS, _EXACT // (terms * largest * largest))
    if rows == 0:
        x, rows = x.astype(object), _ROWS
    for at in range(0, len(x), rows):
        yield x[at:at + rows]


@dataclass
class Whitening:
    """What the rows have in common: their number, sums, main axes and variances along these."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float


def _column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    def run(batches):
        count, total = 0, 0
        for rows in batches:
            for x in _blocks(_matrix(rows.column("x")), 1):
                count, total = count + len(x), total + x.sum(0).astype(object)
        if count:
            yield pa.RecordBatch.from_pydict({"i": range(-1, len(total)), "value": [Decimal(int(v)) for v in (count, *total)]},
                                             pa.schema([("i", pa.int32()), ("value", pa.decimal128(38, 0))]))

    found = vectors.select("x").mapInArrow(run, "i int, value decimal(38,0)").groupBy("i").agg(F.sum("value")).collect()
    values = [int(value) for _, value in sorted(found)]
    return (values[0], values[1:]) if values else (0, [])


def _squared_sums(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums of (y_i + y_j)**2 for all i < j, and of y_i**2 on the diagonal, where y = x - centre."""
    width = len(centre)

    def run(batches):
        total = np.zeros((width, width), object)
        for rows in batches:
            for y in _blocks(_matrix(rows.column("x")) - centre, 4):
                for i in range(width):
                    total[i, i] += int((y[:, i] ** 2).sum())
                    total[i, i + 1:] += ((y[:, i + 1:] + y[:, i:i + 1]) ** 2).sum(0).astype(object)
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": [Decimal(int(v)) for v in total[i, j]]},
                                         pa.schema([("i", pa.int32()), ("j", pa.int32()), ("value", pa.decimal128(38, 0))]))

    found = (vectors.select("x").mapInArrow(run, "i int, j int, value decimal(38,0)")
                    .groupBy("i", "j").agg(F.sum("value").alias("value")).collect())
    out = np.zeros((width, width), object)
    for i, j, value in found:
        out[i, j] = int(value)
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The main axes of vectors made by ``whole_vectors``, largest variance first.

    Directions without any variance can't be scaled and are left out. Returns nothing
    for an empty table.
    """
    n, sums = _column_sums(vectors)
    if not n:
        return None
    centre = np.array([round(s / n) for s in sums])
    squares = _squared_sums(vectors, centre)
    # What rounding the means left over: n * x - S = n * (x - centre) - rest, and the rest sums to n * rest / n.
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    width = len(sums)
    variance = [n * squares[i, i] - rest[i]**2 for i in range(width)]  # times n * n
    cov = np.empty((width, width))
    for i in range(width):
        cov[i, i] = variance[i] / n**2
        for j in range(i + 1, width):
            both = n * squares[i, j] - (rest[i] + rest[j])**2
            cov[i, j] = cov[j, i] = (both - variance[i] - variance[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(cov)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max() * width * 1e-13] if values.max() > 0 else order[:0]
    return Whitening(n, sums, axes[:, order], values[order], sum(variance) / n**2)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector along the main axes, scaled to unit variance: one row per vector and component.

    ``deviation`` is the exact squared distance from the mean, times the squared number of
    rows; ``explained`` the component's share of all variance; ``identity_error`` how far the
    covariance of all whitened values lies from the identity matrix, at most. Every row
    counts, also those that repeat. The components of ``fit`` may be fewer than asked for.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    x = whole_vectors(vectors)
    model = fit(x, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    n, centre = model.rows, np.array([round(s / model.rows) for s in model.sums])
    rest = np.array([s - n * int(c) for s, c in zip(model.sums, centre)], object)
    scaled, offset = model.axes / np.sqrt(model.variances), (rest / n).astype(float)

    def project(batches):
        for rows in batches:
            y = _matrix(rows.column("x")) - centre
            # In 64 bits where these hold every sum, else in Python's integers.
            largest = n * (int(np.abs(y).max(initial=0)) + 1)
            kind = np.int64 if y.shape[1] * largest * largest < _EXACT else object
            deviation = ((n * y.astype(kind) - rest.astype(kind)) ** 2).sum(1)
            white = (y - offset) @ scaled
            yield pa.RecordBatch.from_arrays([
                rows.column("vec_id"), pa.array([Decimal(int(v)) for v in deviation], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), white.ravel())],
                ["vec_id", "deviation", "white"])

    white = stage(x.mapInArrow(project, "vec_id long, deviation decimal(38,0), white array<double>"), "white")
    k = len(model.variances)
    error = white.agg(F.greatest(F.lit(0.0), *[
        F.abs(F.covar_pop(F.col("white")[i], F.col("white")[j]) - float(i == j)) for i in range(k) for j in range(i, k)])).first()[0]
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
                 .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their eight main axes. Deviations that 64 bits can't hold are null."""
    return whiten(read_table(spark, sf_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
