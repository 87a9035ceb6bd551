"""Per-model logistic (Platt) calibration of reported confidence.

For each model, a and b minimise the mean log loss of
P(correct) = 1 / (1 + exp(-(a * probability + b))) with no regularisation.
The fit is Newton's method where every iteration is one grouped aggregation
over the training examples (gradient and Hessian sums per model); only two
numbers per model travel to the driver per iteration. Models whose data are
separable (all right, all wrong, or right and wrong split by a threshold)
have no finite minimiser and get null coefficients.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_EXAMPLES = 50
MAX_ITERATIONS = 100
TOLERANCE = 1e-12


def training_examples(labelled: DataFrame) -> DataFrame:
    """(model, x, y) for labelled events with probability in [0, 1]."""
    return (labelled.filter((F.col("probability") >= 0) & (F.col("probability") <= 1))
                    .select("model", F.col("probability").alias("x"),
                            F.col("correct").cast("double").alias("y")))


def _softplus(z):
    return F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0))


def fit_platt(examples: DataFrame, min_examples: int = MIN_EXAMPLES,
              max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """One row per model with at least ``min_examples``: n, a, b, log_loss, base_rate."""
    spark = examples.sparkSession
    ex = examples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = (ex.groupBy("model")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("n1"),
                        F.max(F.when(F.col("y") == 0, F.col("x"))).alias("max_x0"),
                        F.min(F.when(F.col("y") == 1, F.col("x"))).alias("min_x1"),
                        F.max(F.when(F.col("y") == 1, F.col("x"))).alias("max_x1"),
                        F.min(F.when(F.col("y") == 0, F.col("x"))).alias("min_x0"))
                   .filter(F.col("n") >= min_examples))
        rows = stats.collect()
        params, separable, info = {}, set(), {}
        for r in rows:
            info[r["model"]] = (r["n"], r["n1"] / r["n"])
            sep = (r["n1"] == 0 or r["n1"] == r["n"] or r["max_x0"] <= r["min_x1"]
                   or r["max_x1"] <= r["min_x0"])
            if sep:
                separable.add(r["model"])
            else:
                base = r["n1"] / r["n"]
                params[r["model"]] = np.array([0.0, math.log(base / (1 - base))])
        schema = "fitted string, a double, b double"
        active = dict(params)
        # Per model: the best parameters so far, their loss, and the step that was taken from there.
        best: dict = {}
        for _ in range(max_iterations):
            if not active:
                break
            cur = spark.createDataFrame([(m, float(p[0]), float(p[1])) for m, p in active.items()], schema)
            z = F.col("a") * F.col("x") + F.col("b")
            s = 1 / (1 + F.exp(-z))
            w = s * (1 - s)
            sums = (ex.join(cur, F.col("model").eqNullSafe(F.col("fitted")))
                      .groupBy("model")
                      .agg(F.sum((s - F.col("y")) * F.col("x")).alias("ga"), F.sum(s - F.col("y")).alias("gb"),
                           F.sum(w * F.col("x") * F.col("x")).alias("haa"), F.sum(w * F.col("x")).alias("hab"),
                           F.sum(w).alias("hbb"), F.sum(_softplus(z) - F.col("y") * z).alias("loss"))).collect()
            done = []
            for r in sums:
                g = np.array([r["ga"], r["gb"]])
                h = np.array([[r["haa"], r["hab"]], [r["hab"], r["hbb"]]])
                start, loss, step = best.get(r["model"], (None, math.inf, None))
                if start is None or r["loss"] <= loss * (1 + 1e-12):
                    start, loss, step = params[r["model"]], r["loss"], np.linalg.lstsq(h, g, rcond=None)[0]
                else:  # The step went too far: take half of it.
                    step = step / 2
                best[r["model"]] = start, loss, step
                params[r["model"]] = start - step
                active[r["model"]] = params[r["model"]]
                if np.max(np.abs(step)) < TOLERANCE * max(1.0, np.max(np.abs(params[r["model"]]))):
                    done.append(r["model"])
            for m in done:
                active.pop(m, None)
        if active:
            warnings.warn(f"no convergence after {max_iterations} steps for models {sorted(map(str, active))}")
        coefficients = spark.createDataFrame(
            [(m, float(p[0]), float(p[1])) for m, p in params.items()], schema)
        z = F.col("a") * F.col("x") + F.col("b")
        losses = {r["model"]: r["log_loss"] for r in
                  ex.join(coefficients, F.col("model").eqNullSafe(F.col("fitted")))
                    .groupBy("model").agg(F.avg(_softplus(z) - F.col("y") * z).alias("log_loss")).collect()}
        # One row per model: small enough to build on the driver, and independent of the cache.
        rows = [(m, info[m][0], float(params[m][0]) if m in params else None,
                 float(params[m][1]) if m in params else None, losses.get(m), info[m][1]) for m in info]
        return spark.createDataFrame(
            rows, "model string, n bigint, a double, b double, log_loss double, base_rate double")
    finally:
        ex.unpersist()


def platt_calibration(labelled: DataFrame, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    return fit_platt(training_examples(labelled), min_examples)
