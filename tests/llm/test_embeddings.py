"""Whitening and hard negatives against direct computation over small rows."""

from __future__ import annotations

import numpy as np
import pytest

from trapscore.llm.hard_negatives import hard_negatives, labelled_vectors
from trapscore.llm.whitening import whiten

ODD = [(900, None, 1), (901, [1.0, None, 0.5], 1), (902, [float("nan")] * 3, 1), (903, [float("inf")] * 3, 1)]


@pytest.mark.parametrize("size", [1.0, 3e6])
def test_whitened_values_have_unit_covariance(spark, size):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) * size).round(3)
    data[150:] = data[7]  # one common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(i, v, "x") for i, v, _ in ODD] + [(7, data[7].tolist(), "x")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, white string")
    found = whiten(table.repartition(5), components=4).toPandas()
    x = np.floor(1024 * np.vstack([data, data[7]])).astype(np.int64) + 100000
    n = len(x)
    assert len(found) == n * 4 and set(found["n"]) == {n}
    sums = x.astype(object).sum(0)
    deviation = ((n * x.astype(object) - sums) ** 2).sum(1)
    assert sorted(map(int, found[found.component == 1]["deviation"])) == sorted(deviation)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    for k in range(1, 5):
        part = found[found.component == k].sort_values("vec_id", kind="stable")
        want = (x[:200] - x.mean(0)) @ axes[:, -k] / np.sqrt(values[-k])
        got = part.drop_duplicates("vec_id")["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-8)
        assert np.allclose(part["explained"], values[-k] / values.sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert [(r.component, round(abs(r.whitened), 9), r.explained) for r in line] == [(1, 1.0, 1.0)] * 2


def _negatives(rows: dict[int, tuple[np.ndarray, int]], anchors: list[int]):
    """Hard negatives from all scores."""
    out = []
    for a in anchors:
        v, label = rows[a]
        scored = sorted((-int(x @ v), i, own) for i, (x, own) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_scores(spark):
    rng = np.random.default_rng(3)
    data = {i: (rng.normal(size=8).round(2).tolist(), int(rng.integers(4))) for i in range(300)}
    data |= {i: (data[5][0], i % 3) for i in range(300, 360)}  # one common vector under several labels
    data |= {400: ([0.0] * 8, 2), 401: ([0.01] * 8, 9)}
    rows = [(i, v, label, "x") for i, (v, label) in data.items()] + [(i, v, label, "x") for i, v, label in ODD]
    rows += [(5, *data[5], "x"), (500, data[5][0], None, "x"), (None, data[5][0], 1, "x")]
    table = labelled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, block string"))
    anchors = table.filter("vec_id % 20 = 0 OR vec_id = 401")
    found = hard_negatives(table, anchors, block_rows=50, slice_anchors=7).collect()
    whole = {i: (np.floor(256 * np.array(v)).astype(int), label) for i, (v, label) in data.items()}
    assert sorted(map(tuple, found)) == _negatives(whole, [*range(0, 360, 20), 400, 401])
    assert hard_negatives(table.limit(0), anchors.limit(0)).count() == 0
