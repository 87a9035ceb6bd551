"""Language-model scores from a backoff automaton over the corpus's own word pairs.

Smoothed n-grams are the states and arcs of an automaton. A state is the last
word read, however rare it is in training; behind a word that training never saw
the automaton is in the empty state, where every word has an arc. Each word pair
seen in training is an arc out of its first word's state; every other word is
reached over the state's failure arc, which costs the backoff weight and leads to
the empty state.
One pass over a text from left to right carries the state and adds up the arcs'
log-probabilities.

The automaton of a large corpus fits no single machine. Documents are therefore
scored in blocks of bounded size, and each block receives just the counts of the n-grams that
occur in it. A block sends its sorted n-grams, cut into hash ranges, as one packed array
per range. A range adds up the counts of all blocks and answers each with the
totals in the same order, so that the n-grams themselves move only once.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.llm.texts import Words, mix, remainder, runs, sums, text_slices
from trapscore.sources.tables import read_table

#: Bytes of text in an average block.
BLOCK_BYTES = 16 << 20
#: Bytes of text whose n-grams meet in an average hash range.
RANGE_BYTES = 32 << 20
#: A state seen n times in training has the failure weight m / (n + m), where m = FAILURE_SCALE * n ** FAILURE_POWER
#: stands for the number of different words that follow it.
FAILURE_SCALE = 3.0
FAILURE_POWER = 0.8
ADDED = 0.1
FOLDS = 10

_SLICE_BYTES = 8 << 20
_END = np.uint64(0x5851F42D4C957F2D)  # the token that closes every text, and the state before the first word


class Tokens:
    """Tokens of several texts: their keys, the keys of the pairs that they close, and the texts' bounds."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts, fold=True)
        self.offsets = words.offsets + np.arange(len(texts) + 1)
        self.keys = np.full(self.offsets[-1], _END, np.uint64)
        inside = np.ones(len(self.keys), bool)
        inside[self.offsets[1:] - 1] = False
        self.keys[inside] = words.hashes
        self.states = np.concatenate(([_END], self.keys[:-1]))[:len(self.keys)]
        self.pairs = mix(self.states * np.uint64(0x9E3779B97F4A7C15) + self.keys)


def _whole_blocks(batches):
    """The texts (as bytes) and training flags of each block; rows come in order of their blocks."""
    def rows():
        for batch in batches:
            yield from zip(batch.column("block").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(),
                           batch.column("train").to_pylist())

    for block, found in groupby(rows(), key=lambda row: row[0]):
        _, texts, train = zip(*found)
        yield block, [t or b"" for t in texts], np.array(train)


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of ``counts`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else first


def block_counts(texts: list[bytes], train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and pairs of a block, in order of their keys, with their counts in training texts."""
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for at, to in runs(texts):
        tokens = Tokens(texts[at:to])
        counted = np.repeat(train[at:to], np.diff(tokens.offsets))
        parts.append(_counted(np.concatenate((tokens.keys, tokens.pairs)), np.concatenate((counted, counted))))
    return _counted(*map(np.concatenate, zip(*parts)))


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, the equal places of all values side by side."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def word_totals(docs: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in the training documents."""
    def run(batches):
        for _, texts in text_slices(batches, size=_SLICE_BYTES):
            keys = Tokens(texts).keys
            keys, n = _counted(keys, np.ones(len(keys), np.int8))
            yield pa.RecordBatch.from_pydict({"ngram": keys.view(np.int64), "n": n})

    totals = (docs.filter("train").select("text").mapInArrow(run, "ngram long, n long")
                  .groupBy("ngram").agg(F.sum("n").alias("n")))
    n_tokens, n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return n_tokens, n_words


def block_totals(docs: DataFrame, ranges: int) -> DataFrame:
    """``block``, ``part`` and ``totals``: training counts over all blocks of the n-grams of a block, in order."""
    lowest = np.array([(r << 64) // ranges for r in range(ranges)], np.uint64)

    def send(batches):
        for block, texts, train in _whole_blocks(batches):
            keys, n = block_counts(texts, train)
            cuts = [*np.searchsorted(keys, lowest).tolist(), len(keys)]
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    steps = np.diff(keys[a:b], prepend=np.uint64(0))
                    yield pa.RecordBatch.from_pydict({"part": [part], "block": [block], "keys": [pack(steps)], "n": [pack(n[a:b])]})

    def add_up(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py()), dtype=np.uint64) for k in rows["keys"]]
        sizes = np.cumsum([0, *map(len, keys)])
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        n = np.concatenate([unpack(c.as_py()) for c in rows["n"]])[order]
        totals = np.empty_like(n)
        totals[order] = np.add.reduceat(n, np.flatnonzero(first))[np.cumsum(first) - 1]
        return pa.table({"block": rows["block"], "part": rows["part"],
                         "totals": [pack(totals[a:b]) for a, b in zip(sizes, sizes[1:])]})

    return (docs.mapInArrow(send, "part long, block long, keys binary, n binary").groupBy("part")
                .applyInArrow(add_up, "block long, part long, totals binary"))


class Automaton:
    """The arcs that one block of texts can take: its n-grams in order, and their training counts."""

    def __init__(self, ngrams: np.ndarray, totals: np.ndarray, mass: float):
        self.ngrams, self.totals, self.mass = ngrams, totals, mass

    def count(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.ngrams):
            return np.zeros(len(keys), np.int64)
        order = np.argsort(keys)  # neighbours in order lie close together in the table
        keys, out = keys[order], np.empty(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.ngrams, keys), len(self.ngrams) - 1)
        out[order] = np.where(self.ngrams[at] == keys, self.totals[at], 0)
        return out

    def walk(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count, base and smoothed log-probability of every token, in reading order.

        The state before a token is the token before it, so all steps of the
        traversal can be looked up together.
        """
        seen = self.count(tokens.keys)
        empty = (seen + ADDED) / self.mass
        known = np.concatenate((self.count(tokens.states[:1]), seen[:-1]))
        spread = FAILURE_SCALE * np.maximum(known, 1) ** FAILURE_POWER
        smoothed = np.where(known > 0, (self.count(tokens.pairs) + spread * empty) / (known + spread), empty)
        return seen, np.log10(empty), np.log10(smoothed)


def score(docs: DataFrame, train) -> DataFrame:
    """Log10 probability of every whole text under a model of the documents where ``train`` holds.

    A null or empty text is the end token alone. Repeated rows are scored alike,
    and each of them counts in training.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    flagged = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    size = flagged.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(64).cast("long"))).first()[0] or 0
    blocks, ranges = -(-size // BLOCK_BYTES), max(1, -(-size // RANGE_BYTES))
    # Counting and scoring read the same shuffled texts, so these move once.
    placed = (flagged.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, blocks))))
                     .repartition("block").sortWithinPartitions("block"))
    n_tokens, n_words = word_totals(flagged)
    mass = n_tokens + ADDED * (n_words + 1)

    def run(rows: pa.Table, arcs: pa.Table) -> pa.Table:
        texts = [t or b"" for t in rows["text"].cast(pa.binary()).to_pylist()]
        ngrams, _ = block_counts(texts, rows["train"].to_numpy())
        totals = [unpack(part.as_py()) for part in arcs.sort_by("part")["totals"]]
        automaton = Automaton(ngrams, np.concatenate(totals).astype(np.int64), mass)
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)]]
        for at, to in runs(texts):
            tokens = Tokens(texts[at:to])
            seen, base, smoothed = automaton.walk(tokens)
            for column, values in zip(found, (np.diff(tokens.offsets), sums((seen > 0).astype(np.int64), tokens.offsets),
                                              sums(base, tokens.offsets), sums(smoothed, tokens.offsets))):
                column.append(values)
        columns = zip(("n_tokens", "n_known", "base_score", "score"), map(np.concatenate, found))
        return pa.table({"doc_id": rows["doc_id"], "train": rows["train"], **dict(columns)})

    return (placed.groupBy("block").cogroup(block_totals(placed, ranges).groupBy("block"))
                  .applyInArrow(run, f"doc_id {kind}, train boolean, n_tokens long, n_known long, "
                                     "base_score double, score double")
                  .withColumn("train_tokens", F.lit(n_tokens).cast("long")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them is held out of training."""
    scored = score(read_table(spark, sf_dir, "documents"), remainder("doc_id", FOLDS) != 0)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
