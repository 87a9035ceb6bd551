"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

Vectors are grouped by their nearest pivot. A group's summary (its pivot, its
size and the largest distance from the pivot) bounds the best score that any of
its members can reach with a query. The pivots are vectors of the data, so the
k-th best pivot also bounds the final k-th score from below. A query is sent only
to groups that can still hold one of its k best, and each group is searched
locally.

Groups are cut into blocks of bounded size, and so are the queries sent to them,
so one common vector or a popular region never fills a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapscore.llm.texts import stage
from trapscore.sources.tables import read_table

PIVOTS = 128
BLOCK_ROWS = 8192
SCALE = 1024


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and integer components ``v``, all of one length (shorter vectors end in zeros).

    Vectors that are null, or hold null, infinite or undefined components, are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = vectors.select("vec_id", x.cast("array<double>").alias("embedding")).filter(x.isNotNull() & finite)
    longest = good.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("embedding"))
    return good.select("vec_id", F.concat(F.transform("embedding", lambda c: F.floor(c * scale)), zeros).alias("v"))


def _matrix(column) -> np.ndarray:
    """Rows of a list column as a float matrix; whole numbers below 2**53 stay exact."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers, in floating point only where that is exact."""
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * max(1, q.shape[1]) < 2**53:
        return (q @ x.T).astype(np.int64)
    return q.astype(np.int64) @ x.T.astype(np.int64)


def _best(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[list, list, list]:
    """The k best of the given vectors for each query, ties to the smaller id, never the query itself."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    out: tuple[list, list, list] = ([], [], [])
    for at in range(0, len(q), 256):
        scores = _products(q[at:at + 256], x)
        for query, row in zip(query_ids[at:at + 256], scores):
            usable = np.flatnonzero(ids != query)
            row = row[usable]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > least)
                pick = np.concatenate((above, np.flatnonzero(row == least)[:k - len(above)]))
            else:
                pick = np.arange(len(row))
            out[0].append(np.full(len(pick), query))
            out[1].append(ids[usable[pick]])
            out[2].append(row[pick])
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS,
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both sides have ``vec_id`` and ``v`` as made by ``whole_vectors``; ids are
    unique among the vectors. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    if not len(chosen):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivot_ids, centre = chosen["vec_id"].to_numpy(), np.stack(chosen["v"].to_numpy()).astype(np.float64)

    def assign(batches):
        for rows in batches:
            near = _distances(_matrix(rows.column("v")), centre)
            group = near.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(group), pa.array(near[np.arange(len(group)), group])],
                ["vec_id", "v", "cell", "distance"])

    members = stage(vectors.select("vec_id", "v").mapInArrow(
        assign, "vec_id long, v array<long>, cell long, distance double"), "cells")
    found = members.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()
    size, radius = np.zeros(len(centre), np.int64), np.full(len(centre), -np.inf)
    size[found["cell"]], radius[found["cell"]] = found["n"], found["radius"]
    blocks = -(-size // block_rows)
    slices = max(1, -(-queries.count() // block_rows))

    def send(batches):
        for rows in batches:
            q, ids = _matrix(rows.column("v")), rows.column("vec_id").to_numpy()
            to_pivots, norm = q @ centre.T, np.sqrt((q * q).sum(1))[:, None]
            bound = np.where(size > 0, to_pivots + norm * np.maximum(radius, 0), -np.inf)
            real = np.where(pivot_ids == ids[:, None], -np.inf, to_pivots)
            least = np.sort(real, 1)[:, -k][:, None] if real.shape[1] >= k else np.full((len(q), 1), -np.inf)
            slack = 1 + 1e-9 * norm * np.abs(centre).max(initial=0) * centre.shape[1]
            query, cell = np.nonzero((bound + slack >= least) & (size > 0))
            copies = blocks[cell]
            block = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            query, cell = np.repeat(query, copies), np.repeat(cell, copies)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id").take(pa.array(query)), rows.column("v").take(pa.array(query)),
                 pa.array(cell), pa.array(block)], ["vec_id", "v", "cell", "block"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = _best(left["vec_id"].to_numpy(), _matrix(left["v"]), right["vec_id"].to_numpy(),
                      _matrix(right["v"]), k) if len(left) and len(right) else ([], [], [])
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *part])
                         for name, part in zip(("query_id", "vec_id", "score"), parts)})

    key = ["cell", "block", "slice"]
    asked = queries.select("vec_id", "v").mapInArrow(send, "vec_id long, v array<long>, cell long, block long") \
                   .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
    n_blocks = F.element_at(F.array(*[F.lit(max(1, int(b))) for b in blocks]), (F.col("cell") + 1).cast("int"))
    searched = members.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block"),
                              F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))
    local = asked.groupBy(*key).cogroup(searched.groupBy(*key)).applyInArrow(
        solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all vectors."""
    vectors = whole_vectors(read_table(spark, sf_dir, "embeddings"))
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
