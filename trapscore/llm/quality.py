"""Quality rules: how much a document reads like trusted text rather than the raw corpus.

Every document is a bag of hashed byte n-grams. Two multinomials over the hash
buckets are estimated, one from trusted documents and one from the whole corpus.
A document's score is the log-likelihood ratio of the two, divided by its number
of n-grams, and it is kept when the score reaches a fixed threshold. Nothing is
sampled or random, so equal texts always get equal verdicts.

Plain counts (symbols, repeated lines, repeated passages) reject documents first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.llm.texts import Words, grams, mix, sums, text_slices
from trapscore.sources.tables import read_table

BUCKET_BITS = 16
GRAM_BYTES = 4
#: Mean log ratio per n-gram below which a document is rejected. Clean text lies above -0.25.
THRESHOLD = -0.4
#: Labelled documents that the trusted side is estimated from, at most.
MAX_TRUSTED = 1_000_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every byte n-gram inside a text, and the texts' bounds among them."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    n = max(0, len(data) - GRAM_BYTES + 1)
    codes = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        codes |= data[k:k + n] << np.uint64(8 * k)
    buckets = (mix(codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    counts = np.maximum(lengths - GRAM_BYTES + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    starts = np.cumsum(lengths) - lengths
    return buckets[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)], bounds


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each hash bucket occurs in all texts: one bounded table whatever the corpus."""
    size = 1 << BUCKET_BITS

    def count(batches):
        total = np.zeros(size, np.int64)
        for _, texts in text_slices(batches):
            total += np.bincount(_buckets(texts)[0], minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    rows = (docs.select("text").mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(size)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return out


def log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of trusted over corpus probability per bucket.

    The trusted counts are smoothed towards the corpus, so that little trusted
    text moves the ratio little, and none leaves it at zero.
    """
    size = len(corpus)
    raw = (corpus + 1) / (corpus.sum() + size)
    trusted = (target + size * raw) / (target.sum() + size)
    return np.log(trusted) - np.log(raw)


def fit(corpus: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratios from the texts of a corpus and of trusted documents."""
    return log_ratios(bucket_counts(trusted), bucket_counts(corpus))


def _repeat_words(words: Words) -> np.ndarray:
    """Words that lie in a five-word window found more than once in their text."""
    windows, bounds = grams(words.hashes, words.offsets, 5)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    keys = windows ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    repeated = np.concatenate((order[same], order[same + 1]))
    first = repeated + (words.offsets[:-1] - bounds[:-1])[text[repeated]]
    covered = np.zeros(len(words.hashes), np.int64)
    for k in range(5):
        covered[first + k] = 1
    return sums(covered, words.offsets)


def measure(texts: list[bytes], ratios: np.ndarray, threshold: float = THRESHOLD) -> dict[str, np.ndarray]:
    """Counts, score and verdict of each text."""
    words = Words(texts)
    # Bytes that begin a character, and the running count of them up to each byte.
    chars = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    lines = [[x for x in text.split(b"\n") if x and not x.isspace()] for text in texts]
    buckets, bounds = _buckets(texts)
    out = {
        "n_words": words.counts.astype(np.int64),
        "word_chars": sums(chars[words.ends] - chars[words.starts], words.offsets),
        "n_symbols": sums(_SYMBOLS[words.data].astype(np.int64), words.text_starts),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": _repeat_words(words),
    }
    out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                          | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"]))
    out["score"] = sums(ratios[buckets], bounds) / np.maximum(np.diff(bounds), 1)
    out["kept"] = ~out["base_failed"] & (out["score"] >= threshold)
    return out


def judge(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its counts, its score per n-gram and whether it is kept.

    A null or empty text has no words, so the plain rules reject it. Repeated rows
    are judged alike.
    """
    def run(batches):
        for rows, texts in text_slices(batches):
            found = measure(texts, ratios, threshold)
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **found})

    counts = ", ".join(f"{c} long" for c in _MEASURES)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {counts}, "
             "base_failed boolean, score double, kept boolean").select(
        "doc_id", *_MEASURES, "base_failed", "kept", "score")


def keep_good(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that pass, with all their columns."""
    def run(batches):
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(measure(texts, ratios, threshold)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def trusted_documents(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRUSTED) -> DataFrame:
    """Documents that people labelled as good: all of them, or about ``max_rows`` chosen by a hash of the id.

    A list of at most that many ids is small enough for every task, so the texts stay
    where they are read.
    """
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    share = min(1, max_rows / max(1, good.count()))
    places = 1 << 30
    chosen = good.filter(F.pmod(F.xxhash64("doc_id"), F.lit(places)) < int(share * places))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, score and verdict of every document, measured against the labelled good ones."""
    docs = read_table(spark, sf_dir, "documents")
    ratios = fit(docs, trusted_documents(docs, read_table(spark, sf_dir, "labels")))
    return judge(docs, ratios)
