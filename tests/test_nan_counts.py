"""Events without a usable probability are counted apart from values out of range."""

from __future__ import annotations

import datetime as dt

from trapscore.operators.activity import anomaly_devices
from trapscore.operators.models import model_comparison

T0 = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = ("source_topic string, source_partition int, source_offset long, record_ts timestamp, device_id string, "
          "model_id string, probability double")


def test_nan_is_not_out_of_range(spark):
    rows = [("t", 0, o, T0, "cam", "m", p) for o, p in enumerate([float("nan"), 1.5, -0.5, 0.5, None])]
    r = model_comparison(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r["events"], r["nan_events"], r["out_of_range"]) == (5, 1, 2)


def test_anomalous_day_counts_events_with_a_value(spark):
    means = [0.5, 0.51, 0.49, 0.5, 0.52, 0.48, 0.5, 0.51, 0.99]
    rows = [("t", 0, d, T0 + dt.timedelta(days=d), "cam", "m", p) for d, p in enumerate(means)]
    rows.append(("t", 0, 100, T0 + dt.timedelta(days=8), "cam", "m", float("nan")))
    found = anomaly_devices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["day"].day, r["events"]) for r in found] == [(9, 1)]
