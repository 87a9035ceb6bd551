"""The Spark Dawid-Skene estimate equals a direct numpy implementation of the same method."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from trapscore.operators.label_noise import ITERATIONS, SMOOTHING, label_noise_em


def _species(label):
    if label is None:
        return None
    s = unicodedata.normalize("NFC", label).strip(" ").lower().replace(" ", "_")
    return None if s == "unsure" else s


def _numpy_em(path):
    ann = pq.read_table(path).to_pandas()
    ann["img"] = ann["UUID"].str.upper()
    ann = ann.sort_values(["annotated_at", "annotation_id"])
    latest = ann.groupby(["img", "annotator_id"]).tail(1)
    votes = [(r.img, r.annotator_id, _species(r.label)) for r in latest.itertuples()]
    votes = [v for v in votes if v[2] is not None]
    classes = sorted({v[2] for v in votes})
    k = len(classes)
    by_img = defaultdict(list)
    for i, a, l in votes:
        by_img[i].append((a, l))
    post = {i: {c: sum(1 for _, l in vs if l == c) / len(vs) for c in {l for _, l in vs}}
            for i, vs in by_img.items()}
    for _ in range(ITERATIONS):
        prior = defaultdict(float)
        for p in post.values():
            for c, t in p.items():
                prior[c] += t
        counts, totals = defaultdict(float), defaultdict(float)
        for i, vs in by_img.items():
            for a, l in vs:
                for c, t in post[i].items():
                    counts[(a, c, l)] += t
                    totals[(a, c)] += t
        new = {}
        for i, vs in by_img.items():
            score = {}
            for c in post[i]:
                s = np.log(prior[c] / len(by_img))
                for a, l in vs:
                    s += np.log((counts[(a, c, l)] + SMOOTHING) / (totals[(a, c)] + SMOOTHING * k))
                score[c] = s
            m = max(score.values())
            z = sum(np.exp(v - m) for v in score.values())
            new[i] = {c: np.exp(v - m) / z for c, v in score.items()}
        post = new
    return post, by_img


def test_matches_numpy(spark, sf001):
    path = f"{sf001}/image_annotations.parquet"
    want, by_img = _numpy_em(path)
    got = label_noise_em(spark.read.parquet(path)).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        p = want[r.UUID]
        best = max(p.values())
        assert abs(r.posterior - best) < 1e-9
        assert abs(p[r.species] - best) < 1e-9
        assert r.votes == len(by_img[r.UUID])
