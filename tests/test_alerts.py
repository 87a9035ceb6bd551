"""Alert threshold, decision filter and the alert wire format."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from trapscore.operators import alerts
from trapscore.schemas import EVENT_FIELDS

SCHEMA = ", ".join(["record_key string", "record_ts timestamp", "source_topic string",
                    "source_partition int", "source_offset long", "image_count int", "UUID string",
                    "image_name string", "ground_truth string", "image_receiving_timestamp string",
                    "image_scoring_timestamp string", "model_id string", "label string",
                    "probability double", "image_store_delete_time string", "image_decision string",
                    "device_id string", "experiment_id string", "user_id string", "flattened_scores string"])

# Events made up for the test: probability, decision, alert at 0.3, at 0.5, at 0.3 excluding Deleted.
TABLE = [
    (0.29, "Save", True, True, True),
    (0.3, "Save", False, True, False),
    (0.5, "Save", False, False, False),
    (0.1, "Deleted", True, True, False),
    (0.1, None, True, True, True),
    (None, "Save", True, True, True),
    (-1.0, "Save", True, True, True),
    (float("nan"), "Save", False, False, False),
    (0.1, " Deleted", True, True, True),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [("k", None, "scores", 0, i, 1, f"IMG-{i}", None, None, None, None, "m1", "fox", p, None, d,
             "d1", "e1", None, None) for i, (p, d, *_x) in enumerate(TABLE)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("record_ts", F.current_timestamp())


def _offsets(df):
    return sorted(r["source_offset"] for r in df.collect())


def test_thresholds(events):
    assert _offsets(alerts.low_confidence(events, 0.3)) == [i for i, t in enumerate(TABLE) if t[2]]
    assert _offsets(alerts.low_confidence(events, 0.5)) == [i for i, t in enumerate(TABLE) if t[3]]
    assert _offsets(alerts.exclude_decision(events, 0.3)) == [i for i, t in enumerate(TABLE) if t[4]]


def test_missing_probability_shown_as_zero(events):
    row = [r for r in alerts.low_confidence(events).collect() if r["source_offset"] == 5][0]
    assert row["probability"] == 0.0


def test_nan_threshold_refused(events):
    with pytest.raises(ValueError):
        alerts.low_confidence(events, float("nan"))


def test_alert_wire_format(events):
    built = alerts.build_alerts(events, 0.3, clock=F.lit(1234).cast("long"))
    msgs = alerts.encode_alerts(built).collect()
    assert len(msgs) == 6
    value = json.loads(msgs[0]["value"])
    assert set(value) == {"alert_name", "priority", "description", "source_topic", "experiment_id",
                          "timestamp", "event_data"}
    assert value["description"] == "Accuracy below threshold: 0.3"
    assert value["priority"] == "HIGH" and value["timestamp"] == 1234
    assert set(value["event_data"]) == set(EVENT_FIELDS)
    assert value["event_data"]["ground_truth"] is None
    assert msgs[0]["key"] == "k"


def test_small_threshold_rendered_like_java(events):
    row = alerts.build_alerts(events, 0.0001, clock=F.lit(0)).select("description").first()
    assert row is None or row["description"] == "Accuracy below threshold: 1.0E-4"
