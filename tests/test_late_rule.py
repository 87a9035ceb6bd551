"""The zero-grace late rule and window summaries on a hand-checked sequence."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest

from trapscore.operators import lateness, summaries

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("source_topic string, source_partition int, source_offset long, record_ts timestamp, "
          "device_id string, model_id string, image_decision string, experiment_id string, probability double")

# Records made up for the test: offset, seconds after T0, device, model, decision, experiment, probability.
SEQUENCE = [
    (0, 10, "d1", "m1", "Save", "e1", 0.25),
    (1, 59.999, "d1", "m1", "Save", "e1", 0.5),
    (2, 5, "d1", "m1", "Save", "e2", 0.75),
    (3, 30, "d1", "m2", "Save", "e1", 1.0),
    (4, 60, "d1", "m1", "Save", "e2", 0.5),
    (5, 20, "d1", "m1", "Save", "e3", 0.0),
    (6, 40, "d2", "m1", "Save", "e1", 0.25),
    (7, 70, "d1", "m1", "Save", None, 0.25),
    (8, 80, "d1", None, "Deleted", "e1", 0.0),
    (9, 90, "d1", "null", "Deleted", "e1", 0.5),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [("t", 0, o, T0 + dt.timedelta(seconds=s), d, m, dec, e, p)
            for o, s, d, m, dec, e, p in SEQUENCE]
    rows.append(rows[3])  # a copy of one record, as overlapping dumps contain
    return spark.createDataFrame(rows, SCHEMA)


def test_late_records(events):
    late = lateness.late_records(events, 1).collect()
    assert sorted(r["source_offset"] for r in late) == [5, 6]


def test_final_summaries(events):
    got = {(r["group_key"], r["window_start"].replace(tzinfo=None)): r
           for r in summaries.build_summaries(events, 1).collect()}
    w0, w1 = dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 1)
    assert len(got) == 4
    r = got[("d1-group-m1-group-Save", w0)]
    assert (r["experiment_id"], r["event_count"], r["average_probability"]) == ("e2", 3, 0.5)
    r = got[("d1-group-m2-group-Save", w0)]
    assert (r["experiment_id"], r["event_count"], r["average_probability"]) == ("e1", 1, 1.0)
    r = got[("d1-group-m1-group-Save", w1)]
    assert (r["experiment_id"], r["event_count"], r["average_probability"]) == (None, 2, 0.375)
    r = got[("d1-group-null-group-Deleted", w1)]
    assert (r["experiment_id"], r["event_count"], r["average_probability"]) == ("e1", 2, 0.25)


def test_changelog_last_row_equals_summary(events):
    log = summaries.summary_changelog(events, 1).toPandas()
    assert len(log) == 8
    last = log.sort_values("source_offset").groupby(["group_key", "window_start"]).tail(1)
    assert sorted(last["event_count"]) == [1, 2, 2, 3]


def test_chunked_clock_equals_running_maximum(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/score_events.parquet")
    got = lateness.with_partition_clock(ev.select("source_topic", "source_partition", "source_offset",
                                                  "record_ts"), chunk_offsets=7).toPandas()
    pdf = pq.read_table(f"{sf001}/score_events.parquet",
                        columns=["source_partition", "source_offset", "record_ts"]).to_pandas()
    pdf = pdf.drop_duplicates(["source_partition", "source_offset"]).sort_values(
        ["source_partition", "source_offset"])
    pdf["clock"] = pdf.groupby("source_partition")["record_ts"].transform(lambda s: s.cummax().shift(1))
    merged = got.merge(pdf, on=["source_partition", "source_offset"], suffixes=("", "_x"))
    assert len(merged) == len(pdf) == len(got)
    a = pd.to_datetime(merged["clock_ts"]).dt.tz_localize(None) if getattr(pd.to_datetime(merged["clock_ts"]).dt, "tz", None) is None else pd.to_datetime(merged["clock_ts"]).dt.tz_convert(None)
    b = merged["clock"].dt.tz_convert(None)
    assert ((a.isna() & b.isna()) | (a == b)).all()


def test_window_minutes_must_be_positive_integers(events):
    for bad in (0, -1, 1.5, True):
        with pytest.raises(ValueError):
            summaries.build_summaries(events, bad)
