"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

An anchor's positives are the rows of its own label with the highest inner product.
Its hard negatives are rows of other labels that score nearly as high as a positive:
between 50 and 95 percent of that score.

Rows are dealt into blocks of bounded size. A block keeps one list per dimension, in
order of that dimension's values. For an anchor the lists are read from the end
that its sign in the dimension favours, all to the same depth. Every row that turns up is
scored in full. The values at that depth give a threshold that no unread row can
exceed. Reading stops when the threshold is strictly below the k-th best score of each
window, or below the window itself. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapscore.llm.texts import stage
from trapscore.sources.tables import read_table

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Lowest and highest percentage of the positive's score at which a negative counts as hard.
LOWEST, HIGHEST = 50, 95
#: Rows and anchors that meet in one task. A row is copied once for so many anchors, and an anchor for so many rows.
BLOCK_ROWS, SLICE_ANCHORS = 16384, 32768


def labelled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and whole components ``v``, one row per id.

    Rows without id or label, and vectors that are null or hold null, infinite or undefined
    components, are left out. Of several rows with one id the smallest stays. Where
    lengths differ, shorter vectors end in zeros.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = (vectors.select("vec_id", F.col("label").cast("long").alias("label"), x.cast("array<double>").alias("embedding"))
                   .filter(x.isNotNull() & finite).dropna(subset=["vec_id", "label"]))
    longest = good.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("embedding"))
    whole = good.select("vec_id", "label", F.concat(F.transform(x, lambda c: F.floor(c * SCALE)), zeros).alias("v"))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


class SortedLists:
    """The rows of a block, with one list per dimension in order of its values."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.v = ids[order], labels[order], np.ascontiguousarray(v[order])
        self.lists = np.argsort(self.v, axis=0, kind="stable").T
        self.values = np.take_along_axis(self.v.T, self.lists, 1)

    def read(self, anchor: np.ndarray):
        """Rows and their scores as they turn up, each once, with the threshold for all that are unread.

        The depth doubles from one access to the next.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen, at, depth = np.zeros(n, bool), 0, min(n, 16)
        while at < n:
            new = np.zeros(n, bool)
            new[self.lists[up, n - depth:n - at]] = True
            new[self.lists[down, at:depth]] = True
            if depth == n:
                new[:] = True  # also rows that no list holds, if the anchor is all zeros
            rows = np.flatnonzero(new & ~seen)
            seen |= new
            threshold = int(anchor[up] @ self.values[up, n - depth] + anchor[down] @ self.values[down, depth - 1])
            yield rows, self.v[rows] @ anchor, threshold
            at, depth = depth, min(n, depth * 2)


def best_in_windows(block: SortedLists, anchor: np.ndarray, usable, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ``k`` best usable rows in it and their scores, ties to the smaller id."""
    rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    floor = min(low for low, _ in windows)
    for new, found, threshold in block.read(anchor):
        keep = (found >= floor) & usable(new)
        rows, scores = np.concatenate((rows, new[keep])), np.concatenate((scores, found[keep]))
        done = True
        for low, high in windows:
            inside = scores[(scores >= low) & (scores <= high)]
            kth = np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else low
            done &= threshold < kth
        if done:
            break
    out = []
    order = np.lexsort((rows, -scores))
    rows, scores = rows[order], scores[order]
    for low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
        out.append((rows[inside], scores[inside]))
    return out


def _searched(anchors: DataFrame, rows: DataFrame, keys: list[str], search, schema: str) -> DataFrame:
    """What ``search(anchor row, block)`` yields for every anchor and every block with the same ``keys``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left) and len(right):
            block = SortedLists(right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["v"]))
            for part in left.to_batches(256):
                for anchor, v in zip(part.drop_columns(["v"]).to_pylist(), _matrix(part["v"])):
                    found += search(anchor, v, block)
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    # The anchors come from the rows themselves; new columns tell the two sides apart.
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(solve, schema)


def _copies(number) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), number - 1))


def positives(vectors: DataFrame, anchors: DataFrame, k: int = POSITIVES, block_rows: int = BLOCK_ROWS,
              slice_anchors: int = SLICE_ANCHORS) -> DataFrame:
    """``anchor_id``, ``positive_id`` and ``positive_score``: each anchor's ``k`` best other rows of its label."""
    sizes = (vectors.groupBy("label").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
                    .join(anchors.groupBy("label").agg(F.ceil(F.count("*") / slice_anchors).alias("slices")), "label"))
    spread = F.xxhash64("vec_id")
    asked = (anchors.join(sizes, "label").withColumn("slice", F.pmod(spread, "slices"))
                    .select("vec_id", "v", "label", "slice", _copies(F.col("blocks")).alias("block")))
    rows = (vectors.join(sizes, "label").withColumn("block", F.pmod(spread, "blocks"))
                   .select("vec_id", "v", "label", "block", _copies(F.col("slices")).alias("slice")))
    every = np.iinfo(np.int64)

    def search(anchor: dict, v: np.ndarray, block: SortedLists):
        own = anchor["vec_id"]
        [(found, scores)] = best_in_windows(block, v, lambda r: block.ids[r] != own, [(every.min, every.max)], k)
        return [(own, i, s) for i, s in zip(block.ids[found].tolist(), scores.tolist())]

    local = _searched(asked, rows, ["label", "block", "slice"], search, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return local.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).drop("rank")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, k: int = NEGATIVES, k_positives: int = POSITIVES,
                   block_rows: int = BLOCK_ROWS, slice_anchors: int = SLICE_ANCHORS) -> DataFrame:
    """For every anchor and positive, the ``k`` best rows of other labels in the window below the positive.

    Both tables are made by ``labelled_vectors``, with whole components whose products fit
    64 bits. Ties go to the smaller id. An anchor without positives, or a positive
    without rows in its window, gives no rows; nor does one with a negative score,
    whose window is empty.
    """
    paired = stage(positives(vectors, anchors, k_positives, block_rows, slice_anchors), "positives")
    windows = paired.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    blocks = F.lit(max(1, -(-vectors.count() // block_rows)))
    slices = F.lit(max(1, -(-anchors.count() // slice_anchors)))
    spread = F.xxhash64("vec_id")
    asked = (anchors.join(windows, "vec_id").withColumn("slice", F.pmod(spread, slices))
                    .select("vec_id", "v", "label", "positives", "slice", _copies(blocks).alias("block")))
    rows = vectors.withColumn("block", F.pmod(spread, blocks)).select("vec_id", "v", "label", "block", _copies(slices).alias("slice"))

    def search(anchor: dict, v: np.ndarray, block: SortedLists):
        asked = [(p["positive_id"], s, -(-LOWEST * s // 100), HIGHEST * s // 100)
                 for p in anchor["positives"] for s in [p["positive_score"]]]
        asked = [p for p in asked if p[2] <= p[3]]
        if not asked:
            return []
        best = best_in_windows(block, v, lambda r: block.labels[r] != anchor["label"], [p[2:] for p in asked], k)
        return [(anchor["vec_id"], p[0], i, p[1], s) for p, (found, scores) in zip(asked, best)
                for i, s in zip(block.ids[found].tolist(), scores.tolist())]

    local = _searched(asked, rows, ["block", "slice"], search,
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (local.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                 .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding.

    The labels are the stored ones, but those of every seventh embedding are moved on by one, so
    that some rows close to an anchor carry another label.
    """
    table = read_table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = stage(labelled_vectors(table.withColumn("label", label)), "labelled")
    return hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"))
