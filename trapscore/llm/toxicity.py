"""Toxicity: logistic regression over hashed words, word pairs and skip-grams.

The model is fitted with FTRL-proximal: every coordinate has its own learning
rate, and the L1 penalty leaves most weights at exactly zero. The remaining
weights are small enough to travel with each scoring task.

Training needs a sequence of updates, so it runs in one task over a sample of
labelled documents bounded by ``max_rows``. Scoring covers every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.llm.texts import Words, grams, remainder, sums, text_slices
from trapscore.sources.tables import read_table

FEATURE_BITS = 20
MAX_ROWS = 10_000
FOLDS = 5
#: Log-odds of a text before any evidence: just below even, so that a model without weights calls nothing toxic.
PRIOR = -1e-6

#: Everything in ASCII but letters separates words here, so "word," counts as "word".
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, grouped by text, and the texts' bounds. Feature 0 is in every text."""
    words = Words([t.translate(_LETTERS_ONLY) for t in texts], fold=True)
    sets = [(words.hashes, words.offsets), grams(words.hashes, words.offsets, 2),
            grams(words.hashes, words.offsets, 2, skip=1)]
    n = len(texts)
    text = np.concatenate([np.arange(n)] + [np.repeat(np.arange(n), np.diff(o)) for _, o in sets])
    index = np.concatenate([np.zeros(n, np.int64)]
                           + [(h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for h, _ in sets])
    order = np.argsort(text, kind="stable")
    return index[order], np.searchsorted(text[order], np.arange(n + 1))


def train(texts: list[bytes], toxic: list[int], epochs: int = 6, alpha: float = 3.0, beta: float = 1.0,
          l1: float | None = None, l2: float = 1.0, min_texts: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over the texts in the order given; the non-zero weights by feature.

    The L1 penalty grows with the number of texts unless it is given, as evidence
    for a weight does.
    """
    l1 = 1 + len(texts) / 1000 if l1 is None else l1
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(at):
        free = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -free / ((beta + np.sqrt(n[at])) / alpha + l2)

    found = [np.unique(features([text])[0]).astype(np.int32) for text in texts]
    spread = np.zeros(1 << FEATURE_BITS, np.int64)
    for at in found:
        spread[at] += 1
    # The penalty would leave features of a few texts at zero; they are left out from the start.
    examples = [(at[spread[at] >= min_texts], label) for at, label in zip(found, toxic)]
    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    every = weights(np.arange(len(z)))
    found = np.flatnonzero(every)
    return found, every[found]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most ``max_rows`` labelled documents, taken in the order of a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; a document labelled twice counts as
    toxic if either label says so. Without labels every weight is zero, and every score just below 0.5.
    """
    sample = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(max_rows))

    def run(batches):
        table = pa.Table.from_batches(batches)
        found, weights = [], []
        if table.num_rows:
            texts = [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]
            found, weights = train(texts, table.column("toxic").to_pylist())
        yield pa.RecordBatch.from_pydict({"feature": pa.array(found, pa.int64()),
                                          "weight": pa.array(weights, pa.float64())})

    # The sample has at most max_rows ids, so it is safe to send to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .select("place", "doc_id", "text", "toxic").repartition(1)
                .sortWithinPartitions("place", "doc_id", "text")
                .mapInArrow(run, "feature long, weight double").toPandas())
    return rows["feature"].to_numpy(np.int64), rows["weight"].to_numpy(np.float64)


def scores(texts: list[bytes], model: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic."""
    index, bounds = features(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    used = np.flatnonzero(model[index])
    pairs = np.unique((text[used] << FEATURE_BITS) | index[used])
    bounds = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(texts) + 1))
    total = sums(model[pairs & ((1 << FEATURE_BITS) - 1)], bounds)
    return 1 / (1 + np.exp(-np.clip(total + PRIOR, -35, 35)))


def _dense(model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    out = np.zeros(1 << FEATURE_BITS)
    out[model[0]] = model[1]
    return out


def score_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every document; a null or empty text gets the base rate."""
    def run(batches):
        dense = _dense(model)
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "score": scores(texts, dense)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_clean(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    def run(batches):
        dense = _dense(model)
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(scores(texts, dense) < limit))

    return docs.mapInArrow(run, docs.schema)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out of the fit."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(remainder("doc_id", FOLDS) != 0)
    return score_documents(docs, fit(docs, labels)).select(
        "doc_id", (remainder("doc_id", FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
