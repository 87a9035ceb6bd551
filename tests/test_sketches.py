"""Approximate reports stay within their error bounds; samples have the promised shape."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from trapscore.plans import archive


@pytest.fixture(scope="module")
def events_pdf(sf001):
    table = pq.read_table(f"{sf001}/score_events.parquet")
    pdf = table.to_pandas()
    # pandas shows null and NaN alike; keep the null mask from Arrow.
    pdf["prob_null"] = table.column("probability").is_null().to_numpy(zero_copy_only=False)
    pdf = pdf.drop_duplicates(["source_topic", "source_partition", "source_offset"])
    pdf["day"] = pdf["record_ts"].dt.tz_convert("UTC").dt.date
    pdf["model"] = pdf["model_id"].str.strip(" ").str.lower()
    pdf["device"] = pdf["device_id"].str.strip(" ").str.lower()
    return pdf


def _key(v):
    return "<null>" if v is None or (isinstance(v, float) and np.isnan(v)) else v


def test_distinct_images_within_bounds(spark, sf001, events_pdf):
    got = archive.approx_distinct_images(spark, sf001).toPandas()
    pdf = events_pdf[events_pdf["UUID"].notna()].copy()
    pdf["img"] = pdf["UUID"].str.upper()
    exact = pdf.groupby([pdf["device"].map(_key), "day"]).agg(d=("img", "nunique"), n=("img", "size"))
    assert len(got) == len(exact)
    for _, r in got.iterrows():
        e = exact.loc[(_key(r["device"]), r["day"])]
        assert r["events"] == e["n"]
        assert abs(r["images"] - e["d"]) <= 0.05 * e["d"]
        assert r["images"] <= r["events"]


def test_quantiles_within_rank_bounds(spark, sf001, events_pdf):
    got = archive.probability_quantiles(spark, sf001).toPandas()
    pdf = events_pdf.copy()
    pdf["p"] = np.where(pdf["prob_null"], 0.0, pdf["probability"])
    pdf = pdf[~np.isnan(pdf["p"])]
    groups = {(_key(m), d): np.sort(g["p"].to_numpy()) for (m, d), g in
              pdf.groupby([pdf["model"].map(_key), "day"])}
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        values = groups[(_key(r["model"]), r["day"])]
        n = len(values)
        assert r["n"] == n
        for q, col in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            ranks = np.nonzero(values == r[col])[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_active_devices_within_bounds(spark, sf001, events_pdf):
    got = archive.active_devices_approx(spark, sf001).toPandas()
    pdf = events_pdf[events_pdf["device"].notna()].copy()
    pdf["hour"] = pdf["record_ts"].dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    exact = pdf.groupby([pdf["model"].map(_key), "hour"])["device"].nunique()
    assert len(got) == len(exact)
    for _, r in got.iterrows():
        e = exact.loc[(_key(r["model"]), r["hour"])]
        assert abs(r["devices"] - e) <= (1 if e < 20 else 0.05 * e)


def test_sample_sizes_and_determinism(spark, sf001, events_pdf):
    got = archive.sampled_event_audit(spark, sf001).toPandas()
    again = archive.sampled_event_audit(spark, sf001).toPandas()
    key = ["source_topic", "source_partition", "source_offset"]
    assert set(map(tuple, got[key].to_numpy())) == set(map(tuple, again[key].to_numpy()))
    assert not got.duplicated(key).any()
    sizes = events_pdf.groupby([events_pdf["device"].map(_key), "day"]).size()
    counts = got.groupby([got["device"].map(_key), "day"]).size()
    assert len(counts) == len(sizes)
    for k, n in sizes.items():
        assert counts.loc[k] == min(5, n)
