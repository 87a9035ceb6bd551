"""Near-duplicate removal: minhash candidates, judged batch by batch, confirmed on full sets.

Two documents are linked when their sets of two-word shingles have a Jaccard
similarity of at least ``threshold`` percent. Of each group connected by links the
document with the smallest id is kept.

1. Documents with equal sets are one class, so exact copies cost nothing further.
2. Bands of a minhash signature deal the classes into buckets. A pair at the threshold
   shares no bucket with a probability of about 5e-7.
3. A candidate pair is judged sequentially: the signatures are compared one batch of
   hashes at a time. With a uniform prior, the matches so far give the posterior of the
   pair's similarity; the pair is dropped as soon as the probability that it reaches the
   threshold falls below ``MISS``. What survives is confirmed on the full sets.
4. First each class is compared with the smallest class of its buckets, which ties
   large groups together with few comparisons. Then the buckets that still hold several
   groups are searched for links between these. A bucket's task passes on only
   links that join groups, so its output is never longer than its input.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.llm.graph import components
from trapscore.llm.texts import Words, grams, mix, stage, text_slices
from trapscore.sources.tables import read_table

SHINGLE_WORDS = 2
THRESHOLD = 80
BANDS, BAND_ROWS = 48, 6
#: Hashes compared between two looks at the posterior.
BATCH = 48
#: A pair is dropped when it reaches the threshold with a smaller probability than this.
MISS = 1e-6
#: A task compares classes with about this many shingles in all on either side.
BLOCK_SHINGLES = 1 << 22

_HASHES = BANDS * BAND_ROWS
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**31, _HASHES).astype(np.uint32) * 2 + 1


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a single word is one shingle, an empty text has none."""
    words = Words(texts, fold=True)
    hashes, bounds = grams(words.hashes, words.offsets, SHINGLE_WORDS)
    return [mix(words.hashes[at:at + 1]) if n == 1 else np.unique(hashes[x:y])
            for at, n, x, y in zip(words.offsets.tolist(), words.counts.tolist(), bounds.tolist(), bounds[1:].tolist())]


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each hash function: of the shingle that comes first in its order."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (_FACTORS[:, None] * short[at:at + 512]).min(1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def digest(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that name the set."""
    return (int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))


def least_matches(threshold: int, miss: float = MISS) -> list[int]:
    """Matches that a pair needs after each batch of hashes to stay a candidate.

    After m matches in n hashes and a uniform prior, a match probability of at least t has
    the posterior P(X <= m) for X binomial with n + 1 trials and probability t. Bytes of
    different shingles are equal in one of 256 cases, which t allows for.
    """
    t = threshold / 100
    t += (1 - t) / 256
    out = []
    for n in range(BATCH, _HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        out.append(m)
    return out


def plausible(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, need: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows ``a`` of ``left`` and ``b`` of ``right`` survive all batches, and their matches."""
    at, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, least in enumerate(need):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[a[at], part] == right[b[at], part]).sum(1)
        keep = matches >= least
        at, matches = at[keep], matches[keep]
    return at, matches


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _HASHES)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of shingles, digest of their set and signature of every document."""
    def run(batches):
        for rows, texts in text_slices(batches):
            sets = shingle_sets(texts)
            low, high = zip(*map(digest, sets))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_shingles": [len(s) for s in sets], "low": low, "high": high,
                "signature": [signature(s) if len(s) else None for s in sets]})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, low long, high long, signature binary")


def full_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The shingles of the given classes, from the document that stands for each."""
    def run(batches):
        for rows, texts in text_slices(batches):
            sets = shingle_sets(texts)
            want = zip(rows.column("low").to_pylist(), rows.column("high").to_pylist())
            # An id may repeat with another text, which is then not the one that was asked for.
            good = [i for i, (s, key) in enumerate(zip(sets, want)) if digest(s) == key]
            yield pa.RecordBatch.from_pydict({
                "node": rows.column("node").take(pa.array(good, pa.int64())),
                "shingles": pa.array([sets[i].view(np.int64) for i in good], pa.list_(pa.int64()))})

    asked = docs.select("doc_id", "text").join(classes.select("doc_id", "node", "low", "high"), "doc_id")
    return asked.mapInArrow(run, "node long, shingles array<long>")


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are linked: judged by signature, then by their full sets."""
    need = least_matches(threshold)

    def judge(batches):
        for rows in batches:
            index = np.arange(len(rows))
            at, _ = plausible(_signatures(rows.column("sign_a")), _signatures(rows.column("sign_b")), index, index, need)
            yield rows.select(["a", "b"]).take(pa.array(at))

    def side(name: str) -> DataFrame:
        return classes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                              F.col("signature").alias(f"sign_{name}"))

    near = (pairs.join(side("a"), "a").join(side("b"), "b")
                 .filter(100 * F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b"))
                 .select("a", "b", "sign_a", "sign_b").mapInArrow(judge, "a long, b long"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (near.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
                .filter(100 * shared >= threshold * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def _cross_pairs(groups: np.ndarray, parts: np.ndarray, first: bool, size: int = 1 << 16):
    """Pairs of rows from different groups, a run at a time; rows are sorted by group.

    Rows of one part meet here only if this is the ``first`` task that holds the part.
    """
    ends = np.searchsorted(groups, groups, "right")
    counts = len(groups) - ends
    total = np.concatenate(([0], np.cumsum(counts)))
    at = 0
    while at < len(groups):
        to = max(at + 1, int(np.searchsorted(total, total[at] + size, "right")) - 1)
        a = np.repeat(np.arange(at, to), counts[at:to])
        b = np.arange(len(a)) - np.repeat(total[at:to] - total[at], counts[at:to]) + ends[a]
        if not first:
            keep = parts[a] != parts[b]
            a, b = a[keep], b[keep]
        yield a, b
        at = to


def joining_links(table: pa.Table, threshold: int, need: list[int]) -> tuple[list[int], list[int]]:
    """Links between the groups of one task, without those that join nothing new."""
    table = table.sort_by([("root", "ascending"), ("node", "ascending")])
    signs, roots = _signatures(table["signature"]), table["root"].to_numpy()
    bands = signs.reshape(len(signs), BANDS, BAND_ROWS)
    band, first = table["band"][0].as_py(), table["x"][0].as_py() == -1
    sets, sizes = table["shingles"].combine_chunks(), table["n_shingles"].to_numpy()
    values, starts = sets.values.to_numpy(), sets.offsets.to_numpy()
    leader: dict[int, int] = {}

    def find(node: int) -> int:
        while node in leader:
            node = leader[node]
        return node

    out: tuple[list[int], list[int]] = ([], [])
    for a, b in _cross_pairs(roots, table["part"].to_numpy(), first):
        fits = 100 * np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(sizes[a], sizes[b])
        a, b = a[fits], b[fits]
        at, matches = plausible(signs, signs, a, b, need)
        a, b = a[at], b[at]
        # A pair that shares several buckets is examined in the first of them.
        here = (bands[a] == bands[b]).all(2).argmax(1) == band
        for i in np.flatnonzero(here)[np.argsort(-matches[here], kind="stable")].tolist():
            x, y = find(int(roots[a[i]])), find(int(roots[b[i]]))
            if x == y:
                continue
            both = np.concatenate((values[starts[a[i]]:starts[a[i] + 1]], values[starts[b[i]]:starts[b[i] + 1]]))
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= threshold * (len(both) - shared):
                leader[max(x, y)] = min(x, y)
                out[0].append(max(x, y))
                out[1].append(min(x, y))
    return out


def further_links(members: DataFrame, near: DataFrame, classes: DataFrame, sets: DataFrame, threshold: int,
                  block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links between groups that share a bucket, as pairs of their roots.

    The largest group of a bucket and the rest are cut into parts of bounded size. Each part
    of the rest meets every other part; parts of the largest group don't meet each other.
    """
    grouped = (members.join(near.withColumnRenamed("node", "id"), F.col("node") == F.col("id"), "left")
                      .select("bucket", "band", "node", "n_shingles", F.coalesce("root", "node").alias("root")))
    weights = grouped.groupBy("bucket", "root").agg(F.sum("n_shingles").alias("weight"))
    mixed = (weights.groupBy("bucket").agg(F.count("*").alias("groups"), F.sum("weight").alias("total"),
                                           F.max(F.struct("weight", "root")).alias("top")).filter("groups > 1")
                    .select("bucket", F.col("top.root").alias("largest"),
                            F.ceil(F.col("top.weight") / block_shingles).alias("of_top"),
                            F.ceil((F.col("total") - F.col("top.weight")) / block_shingles).alias("of_rest")))
    spread = F.xxhash64("node")
    in_top = F.col("root") == F.col("largest")
    blocks = (grouped.join(mixed, "bucket")
              .withColumn("part", F.when(in_top, -1 - F.pmod(spread, "of_top")).otherwise(F.pmod(spread, "of_rest")))
              .withColumn("other", F.explode(F.when(in_top, F.sequence(F.lit(0).cast("long"), F.col("of_rest") - 1))
                          .otherwise(F.filter(F.sequence(-F.col("of_top"), F.col("of_rest") - 1), lambda p: p != F.col("part")))))
              .select("bucket", "band", "node", "root", "part", F.least("part", "other").alias("x"),
                      F.greatest("part", "other").alias("y"))
              .join(classes.select("node", "n_shingles", "signature"), "node").join(sets, "node"))
    need = least_matches(threshold)

    def solve(table: pa.Table) -> pa.Table:
        a, b = joining_links(table, threshold, need)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.groupBy("bucket", "x", "y").applyInArrow(solve, "a long, b long")


def deduplicate(docs: DataFrame, threshold: int = THRESHOLD, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    A null or empty text has no shingles, is linked with nothing and is kept. Rows that
    repeat an id each get a row, and each of their texts is grouped on its own. Rows
    without an id are kept, with a null component.
    """
    found = stage(described(docs), "described")
    classes = stage(found.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("low", "high", "n_shingles")
                         .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                         .select("low", "high", "n_shingles", "first.*", F.monotonically_increasing_id().alias("node")), "classes")

    row = F.substr("signature", F.col("band") * BAND_ROWS + 1, F.lit(BAND_ROWS))
    banded = (classes.select("node", "n_shingles", "signature", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
                     .select("node", "n_shingles", "band", F.xxhash64("band", row).alias("bucket")))
    shared = (banded.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
                    .filter("centre < last").drop("last"))
    members = stage(banded.join(shared, "bucket"), "members")
    sets = stage(full_sets(docs, classes.join(members.select("node").distinct(), "node", "left_semi")), "sets")

    stars = members.filter("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    near = components(confirmed(stars, classes, sets, threshold))
    over = components(further_links(members, near, classes, sets, threshold, block_shingles))

    groups = (classes.select("low", "high", "doc_id", "node").join(near, "node", "left")
                     .withColumn("group", F.coalesce("root", "node")).drop("root", "node")
                     .join(over.withColumnRenamed("node", "group"), "group", "left")
                     .select("low", "high", "doc_id", F.coalesce("root", "group").alias("root")))
    first = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(first, "root").select("low", "high", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", "low", "high").join(named, ["low", "high"], "left")
                 .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
                 .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents stay when near copies are removed, and the group of each."""
    return deduplicate(read_table(spark, sf_dir, "documents"))
