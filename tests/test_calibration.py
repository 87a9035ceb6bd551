"""Platt calibration against a direct numpy Newton fit, and separable data."""

from __future__ import annotations

import numpy as np

from trapscore.operators import annotations
from trapscore.operators.calibration import fit_platt, training_examples


def _numpy_fit(x, y):
    t = np.zeros(2)
    for _ in range(100):
        z = t[0] * x + t[1]
        s = 1 / (1 + np.exp(-z))
        w = s * (1 - s)
        g = np.array([np.sum((s - y) * x), np.sum(s - y)])
        h = np.array([[np.sum(w * x * x), np.sum(w * x)], [np.sum(w * x), np.sum(w)]])
        t = t - np.linalg.solve(h, g)
    z = t[0] * x + t[1]
    return t, np.mean(np.logaddexp(0, z) - y * z)


def test_matches_numpy(spark, sf001):
    labelled = annotations.labelled_events(spark.read.parquet(f"{sf001}/score_events.parquet"),
                                           spark.read.parquet(f"{sf001}/image_annotations.parquet"))
    examples = training_examples(labelled)
    got = {r["model"]: r for r in fit_platt(examples, min_examples=20).collect()}
    pdf = examples.toPandas()
    assert got
    for model, r in got.items():
        g = pdf[pdf["model"] == model]
        assert r["n"] == len(g)
        if r["a"] is None:
            continue
        (a, b), loss = _numpy_fit(g["x"].to_numpy(), g["y"].to_numpy())
        assert abs(r["a"] - a) < 1e-6 * max(1, abs(a))
        assert abs(r["b"] - b) < 1e-6 * max(1, abs(b))
        assert abs(r["log_loss"] - loss) < 1e-9


def test_separable_model_has_no_coefficients(spark):
    # Examples made up for the test: right above 0.5, wrong below, so no finite fit exists.
    rows = [("sep", i / 100, 1.0 if i > 50 else 0.0) for i in range(100)]
    rows += [("mixed", i / 100, float(i % 3 == 0)) for i in range(100)]
    out = {r["model"]: r for r in fit_platt(spark.createDataFrame(rows, "model string, x double, y double"),
                                            min_examples=50).collect()}
    assert out["sep"]["a"] is None and out["sep"]["log_loss"] is None
    assert out["mixed"]["a"] is not None


def test_steps_that_go_too_far_are_shortened(spark):
    # Examples made up for the test: full Newton steps run away from the minimum here.
    x = np.array([0.58, 0.6, 0.6, 0.67, 0.6, 0.64, 0.66, *np.round(np.linspace(0.7, 1, 98), 2)])
    y = np.array([1.0] * 4 + [0.0] * 101)
    rows = [("few", float(a), float(b)) for a, b in zip(x, y)]
    r = fit_platt(spark.createDataFrame(rows, "model string, x double, y double"), min_examples=50).first()
    slope = 1 / (1 + np.exp(-(r["a"] * x + r["b"]))) - y
    assert abs(slope.sum()) < 1e-6 and abs((slope * x).sum()) < 1e-6
    assert r["log_loss"] < 0.1
