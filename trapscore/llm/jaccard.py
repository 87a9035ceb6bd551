"""N-gram Jaccard join: documents that share most of their five-word shingles.

Two documents are linked when their shingle sets have a Jaccard similarity of at
least ``threshold`` percent. The result names, for each document, the smallest
document that it reaches over links.

1. Documents with equal shingle sets are one class from the start, so copies cost
   nothing further.
2. Minhash bands divide the classes into blocks. A pair at the threshold misses
   all blocks with a probability of 1e-8.
3. In every block each class is compared with the one of the smallest id. This ties large
   groups of near copies together with one comparison per member and band.
4. What is left are blocks with classes from different groups. Each of them is
   joined with itself through a signature tree: leaves hold a bitmap of a class's
   shingles and its size, inner nodes the OR of their children's bitmaps and the
   range of their sizes. The tree is traversed against itself, and a pair of nodes is
   dropped when even its largest possible overlap is too small.
5. All candidates of steps 3 and 4 are checked on the shingle sets. A block passes on
   only links that join two groups, so it never returns more rows than it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.llm.graph import components
from trapscore.llm.texts import Words, grams, mix, stage, text_slices
from trapscore.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 75
BANDS, BAND_ROWS = 48, 4
BITMAP_WORDS = 32  # 2048 bits
FANOUT = 4
#: A block with more rows or shingles is joined as pairs of parts of about this size.
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 1 << 22

_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(0, 2**31, BANDS * BAND_ROWS).astype(np.uint32) * 2 + 1


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle, an empty one none."""
    words = Words(texts, fold=True)
    hashes, bounds = grams(words.hashes, words.offsets, SHINGLE_WORDS)
    out = []
    for i, n in enumerate(words.counts.tolist()):
        if 0 < n < SHINGLE_WORDS:
            out.append(grams(words.hashes[words.offsets[i]:words.offsets[i + 1]], np.array([0, n]), n)[0])
        else:
            out.append(np.unique(hashes[bounds[i]:bounds[i + 1]]))
    return out


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band: a hash of the smallest shingles in four random orders."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (_FACTORS[:, None] * short[at:at + 1024]).min(1), out=least)
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key.view(np.int64)


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle; several may share one."""
    bits = np.zeros(64 * BITMAP_WORDS, bool)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: a hash of its text, number of shingles, a 128-bit digest of their set, and the band keys."""
    def run(batches):
        for rows, texts in text_slices(batches):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "text_hash": rows.column("text_hash"), "n_shingles": [len(s) for s in sets],
                "low": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "high": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "bands": pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"doc_id {kind}, text_hash long, n_shingles long, low long, high long, bands array<long>")


def stored_sets(docs: DataFrame) -> DataFrame:
    """Shingle sets and bitmaps of the texts that stand for each ``node``."""
    def run(batches):
        for rows, texts in text_slices(batches):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_pydict({
                "node": rows.column("node"), "size": [len(s) for s in sets], "bitmap": [bitmap(s) for s in sets],
                "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})

    return docs.select("node", "text").mapInArrow(run, "node long, size long, bitmap binary, shingles array<long>")


def linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
                 .filter(100 * shared >= threshold * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


class SignatureTree:
    """Bitmaps, sizes and groups of the classes in a block, level by level from the leaves up."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        spare = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)  # shingles beyond one per bit
        # Of each node: OR of the bitmaps, least and largest size, most spare shingles, first and last group.
        self.levels = [(bits, sizes, sizes, spare, groups, groups)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, spare, first, last = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at),
                                np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, threshold: int) -> np.ndarray:
        """Which node pairs may still hold a link between two groups."""
        bits, low, high, spare, first, last = self.levels[level]
        keep = ((first[a] != last[b]) | (first[b] != last[a]))
        keep &= (100 * high[a] >= threshold * low[b]) & (100 * high[b] >= threshold * low[a])
        at = np.flatnonzero(keep)
        for k in range(0, len(at), 1 << 15):
            part = at[k:k + (1 << 15)]
            x, y = a[part], b[part]
            overlap = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64) + np.minimum(spare[x], spare[y])
            overlap = np.minimum(overlap, np.minimum(high[x], high[y]))
            # Similar sets share at least threshold / (100 + threshold) of their sizes' sum.
            keep[part] = (100 + threshold) * overlap >= threshold * (low[x] + low[y])
        return keep

    def pairs(self, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Leaves of different groups that may be linked, by traversing the tree against itself."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            keep = self.possible(level, a, b, threshold)
            a, b = a[keep], b[keep]
            if level:
                step = np.arange(FANOUT)
                a = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(a))
                b = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(np.tile(step, FANOUT), len(b))
                inside = (a <= b) & (b < len(self.levels[level - 1][0]))
                a, b = a[inside], b[inside]
        return a, b


def similar(x: np.ndarray, y: np.ndarray, threshold: int) -> bool:
    """Whether two sets, given as arrays of distinct values, have the similarity of a link."""
    both = np.concatenate((x, y))
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= threshold * (len(both) - shared)


def joining_links(bits: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Links between the groups of a block that the signature tree finds, without those that join nothing new."""
    groups, out = groups.copy(), []
    a, b = SignatureTree(bits, np.array([len(s) for s in sets]), groups).pairs(threshold)
    for at in range(0, len(a), 4096):
        x, y = a[at:at + 4096], b[at:at + 4096]
        apart = groups[x] != groups[y]
        for i, j in zip(x[apart].tolist(), y[apart].tolist()):
            if groups[i] != groups[j] and similar(sets[i], sets[j], threshold):
                groups[groups == groups[j]] = groups[i]
                out.append((i, j))
    return out


def tree_links(blocks: DataFrame, threshold: int) -> DataFrame:
    """Links that join the groups of each block of ``node``, ``size``, ``bitmap``, ``shingles`` and ``root``."""
    def solve(table: pa.Table):
        table = table.sort_by([("root", "ascending"), ("size", "ascending"), ("node", "ascending")])
        bits = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint64).reshape(len(table), BITMAP_WORDS)
        sets = [s.values.to_numpy() for s in table["shingles"]]
        links = np.array(joining_links(bits, sets, table["root"].to_numpy(), threshold), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict(dict(zip("ab", table["node"].to_numpy()[links.T])))

    def run(batches):
        # Blocks follow each other in order; the last one of a batch may go on in the next.
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = [table[c].to_numpy() for c in ("band", "part", "other")]
            change = np.zeros(max(0, len(table) - 1), bool)
            for key in keys:
                change |= key[1:] != key[:-1]
            cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
            for x, y in zip(cuts, cuts[1:]):
                yield solve(table.slice(x, y - x))
            rest = table.slice(cuts[-1])
        if rest is not None and len(rest):
            yield solve(rest)

    return (blocks.repartition("band", "part", "other").sortWithinPartitions("band", "part", "other")
                  .mapInArrow(run, "a long, b long"))


def similar_documents(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A null or empty text has no shingles and is linked with nothing. Rows that
    repeat a ``doc_id`` each get a row. Documents without an id are left as they
    are, with a null component.
    """
    return _grouped(docs, threshold).drop("text_hash", "kept_hash")


def _grouped(docs: DataFrame, threshold: int) -> DataFrame:
    """The similar documents, with the hash of each row's text, and of the text that its group keeps.

    Groups are made of shingle sets, not of ids, so an id may repeat with texts of several groups.
    """
    found = stage(signatures(docs), "signatures")
    classes = stage(found.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("low", "high")
                         .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "bands")).alias("first"))
                         .select("low", "high", "first.*", F.monotonically_increasing_id().alias("node")), "classes")

    banded = classes.select("node", "doc_id", "n_shingles", F.explode("bands").alias("band"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES))
    centres = (banded.groupBy("band").agg(F.min_by("node", "doc_id").alias("centre"), F.count("*").alias("rows"),
                                          parts.alias("parts")).filter("rows > 1").drop("rows"))
    members = stage(banded.select("node", "band").join(centres, "band"), "members")
    asked = classes.join(members.select("node").distinct(), "node", "left_semi").select("doc_id", "text_hash", "node")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sets = stage(stored_sets(texts.join(asked, ["doc_id", "text_hash"])), "sets")

    stars = members.filter("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    near = components(linked(stars, sets, threshold))

    grouped = members.join(near, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = (grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                    .filter("low < high").select("band"))
    # A block of n parts is joined as all pairs of parts, each of bounded size.
    blocks = (grouped.join(mixed, "band").withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
                     .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                     .select("band", "node", "root", F.least("own", "with").alias("part"),
                             F.greatest("own", "with").alias("other"))
                     .join(sets, "node"))
    further = tree_links(blocks, threshold)

    rooted = (classes.select("low", "high", "doc_id", "text_hash", "node").join(_closed(near, further), "node", "left")
                     .withColumn("root", F.coalesce("root", "node")))
    kept = rooted.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
    named = rooted.join(kept, "root").select("low", "high", "kept")
    alone = F.struct("doc_id", "text_hash")
    return (found.join(named, ["low", "high"], "left")
                 .withColumn("kept", F.when(F.col("n_shingles") > 0, F.col("kept")).otherwise(alone))
                 .select("doc_id", "text_hash", "n_shingles", F.col("kept.text_hash").alias("kept_hash"),
                         F.when(F.col("doc_id").isNotNull(), F.col("kept.doc_id")).alias("component_id")))


def _closed(near: DataFrame, further: DataFrame) -> DataFrame:
    """Groups after adding links between them."""
    def group(column: str) -> DataFrame:
        return near.select(F.col("node").alias(column), F.col("root").alias(f"root_{column}"))

    between = (further.join(group("a"), "a", "left").join(group("b"), "b", "left")
                      .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    over = components(between)
    moved = near.join(over.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left") \
                .select("node", F.coalesce("new", "root").alias("root"))
    return moved.union(over)


def one_of_each(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Rows are told apart by id and text: equal ones count once, and an id with two texts is
    two documents. Empty texts and documents without an id all stay.
    """
    key = ["doc_id", "text_hash"]
    stays = (F.col("component_id") == F.col("doc_id")) & (F.col("kept_hash") == F.col("text_hash"))
    rows = stage(_grouped(docs, threshold).filter("doc_id IS NOT NULL").groupBy(*key)
                 .agg(F.bool_or(stays).alias("stays"), F.count("*").alias("rows"))
                 .filter("NOT stays OR rows > 1"), "copies")
    # Only rows that repeat are grouped with their texts; all others pass as they are.
    hashed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    single = hashed.join(rows, key, "left_anti").select("row")
    repeated = (hashed.join(rows.filter("stays"), key, "left_semi")
                      .groupBy(*key).agg(F.min("row").alias("row")).select("row"))
    return single.union(repeated).select("row.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
