"""Rare rows in the reports: missing cameras and models, constant days, text after JSON. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from trapscore.functions.columns import text_norm
from trapscore.operators.activity import anomaly_devices
from trapscore.operators.calibration import fit_platt
from trapscore.operators.sampling import sampled_event_audit
from trapscore.session import path_exists
from trapscore.streaming.summaries import upserted

ENVELOPE = "source_topic string, source_partition int, source_offset long, "


def events(spark, rows, columns):
    return spark.createDataFrame([("t", 0, i, *row) for i, row in enumerate(rows)], ENVELOPE + columns)


def test_sample_covers_records_without_a_camera(spark):
    day = dt.datetime(2026, 3, 1, 12)
    rows = [(d, day, "u", "m", "fox", 0.5) for d in ["cam"] * 9 + [None] * 7 + ["few"] * 2]
    found = sampled_event_audit(events(spark, rows, "device_id string, record_ts timestamp, UUID string, "
                                                    "model_id string, label string, probability double"))
    assert {r.device: r["count"] for r in found.groupBy("device").count().collect()} == {"cam": 5, None: 5, "few": 2}


def test_no_anomaly_without_deviation(spark):
    start = dt.datetime(2026, 3, 1, 12)
    rows = [("flat", start + dt.timedelta(days=d), 0.9 if d == 9 else 0.7) for d in range(10) for _ in range(3)]
    rows += [("lively", start + dt.timedelta(days=d), 0.1 if d == 9 else 0.7 + 0.01 * (d % 2)) for d in range(10)]
    found = anomaly_devices(events(spark, rows, "device_id string, record_ts timestamp, probability double")).collect()
    others = [0.7 + 0.01 * (d % 2) for d in range(9)]
    assert [r.device for r in found] == ["lively"]
    assert found[0].z == pytest.approx((0.1 - np.mean(others)) / np.std(others, ddof=1))


def test_missing_model_is_calibrated_like_a_named_one(spark):
    rng = np.random.default_rng(1)
    x = rng.random(300)
    y = (rng.random(300) < x).astype(float)
    rows = [(m, float(a), float(b)) for m in (None, "m") for a, b in zip(x, y)]
    found = {r.model: r for r in fit_platt(spark.createDataFrame(rows, "model string, x double, y double")).collect()}
    assert found[None].a > 1 and found[None].log_loss is not None
    assert (found[None].a, found[None].b) == pytest.approx((found["m"].a, found["m"].b))


def test_all_surrounding_white_space_is_removed(spark):
    assert spark.createDataFrame([("\t Cam 1\r\n",)], "d string").select(text_norm("d")).first()[0] == "cam 1"


def test_failed_read_stops_the_upsert_and_keeps_the_table(spark, tmp_path):
    table, keys = tmp_path / "table", ["group_key", "window_start"]
    assert not path_exists(spark, str(table))
    batch = spark.sql("""SELECT 'k' AS group_key, 'd' AS device_id, 'e' AS experiment_id, 'Save' AS image_decision,
        timestamp'2026-03-01' AS window_start, timestamp'2026-03-01' AS window_end, 0.5D AS average_probability,
        1L AS event_count""")
    upserted(spark, str(table)).upsert(batch, keys, "job", 0)
    stored = list(table.glob("data/*/day=*/*.parquet"))
    for file in stored:
        file.write_bytes(b"not parquet")
    versions = os.listdir(table / "versions")
    with pytest.raises(Exception):
        upserted(spark, str(table)).upsert(batch, keys, "job", 1)
    assert os.listdir(table / "versions") == versions
    assert stored and all(file.read_bytes() == b"not parquet" for file in stored)
