"""Per-camera orderings split into time chunks equal a whole-camera brute force."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq

from trapscore.functions.columns import MICROS_PER_HOUR, MICROS_PER_MINUTE
from trapscore.operators import activity


def _events(sf001):
    pdf = pq.read_table(f"{sf001}/score_events.parquet",
                        columns=["source_topic", "source_partition", "source_offset", "record_ts",
                                 "device_id", "probability"]).to_pandas()
    pdf = pdf.drop_duplicates(["source_topic", "source_partition", "source_offset"])
    pdf = pdf[pdf["device_id"].notna()].copy()
    pdf["device"] = pdf["device_id"].str.strip(" ").str.lower()
    pdf["us"] = pdf["record_ts"].dt.tz_convert(None).astype("datetime64[us]").astype("int64")
    return pdf


def test_sessions_match_brute_force(spark, sf001):
    gap = 10 * MICROS_PER_MINUTE
    got = activity.device_sessions(spark.read.parquet(f"{sf001}/score_events.parquet"), 10,
                                   chunk_micros=MICROS_PER_HOUR).toPandas()
    pdf = _events(sf001).sort_values(["device", "us"])
    pdf["new"] = pdf.groupby("device")["us"].diff().fillna(gap) >= gap
    pdf["sid"] = pdf.groupby("device")["new"].cumsum()
    want = pdf.groupby(["device", "sid"]).agg(start=("us", "min"), events=("us", "size")).reset_index()
    assert len(got) == len(want)
    got_keys = set(zip(got["device"], got["session_start"].astype("datetime64[us]").astype("int64"),
                       got["events"]))
    want_keys = set(zip(want["device"], want["start"], want["events"]))
    assert got_keys == want_keys


def test_silence_gaps_match_brute_force(spark, sf001):
    got = activity.device_silence_gaps(spark.read.parquet(f"{sf001}/score_events.parquet"), 6,
                                       chunk_micros=3 * MICROS_PER_HOUR).toPandas()
    pdf = _events(sf001)[["device", "us"]].drop_duplicates().sort_values(["device", "us"])
    pdf["prev"] = pdf.groupby("device")["us"].shift(1)
    gaps = pdf[(pdf["us"] - pdf["prev"]) > 6 * MICROS_PER_HOUR]
    assert len(got) == len(gaps)
    assert set(zip(got["device"], got["gap_end"].astype("datetime64[us]").astype("int64"))) == \
        set(zip(gaps["device"], gaps["us"]))
    assert pd.notna(got["gap_hours"]).all()
