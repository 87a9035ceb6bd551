"""Low-confidence alerts.

An event alerts when its probability, a missing value read as 0.0, is strictly
below the threshold. Equal values and NaN do not alert; negative values do.
The image decision plays no part unless a decision is excluded on request.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapscore.functions.columns import prob_or_zero
from trapscore.operators.records import distinct_records
from trapscore.schemas import EVENT_FIELDS

DEFAULT_THRESHOLD = 0.3

# Fixed fields of an alert message.
DEFAULT_ALERT_NAME = "Accuracy Alert"
ALERT_PRIORITY = "HIGH"
ALERT_DESCRIPTION = "Accuracy below threshold: "

SELECTED = ["source_topic", "source_partition", "source_offset", "UUID", "device_id",
            "model_id", "image_decision", "experiment_id", "probability"]


def check_threshold(threshold: float) -> float:
    if threshold is None or (isinstance(threshold, float) and math.isnan(threshold)):
        raise ValueError("threshold must be a number, not NaN")
    return float(threshold)


def is_alert(threshold: float = DEFAULT_THRESHOLD, probability: str | Column = "probability") -> Column:
    """Strictly below the threshold, a missing probability counting as 0.0.

    Written as plain comparisons so that parquet scans can skip row groups.
    """
    t = check_threshold(threshold)
    p = F.col(probability) if isinstance(probability, str) else probability
    if t > 0.0:
        return (p < F.lit(t)) | p.isNull()
    return F.coalesce(p < F.lit(t), F.lit(False))


def low_confidence(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per record whose probability is strictly below ``threshold``."""
    recs = distinct_records(events.filter(is_alert(threshold)), SELECTED)
    return recs.select(*SELECTED[:-1], prob_or_zero().alias("probability"))


def exclude_decision(events: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     decision: str = "Deleted") -> DataFrame:
    """Low-confidence records except those whose decision equals ``decision`` exactly.

    Null decisions are kept; case and spaces count.
    """
    kept = events.filter(is_alert(threshold) & ~F.col("image_decision").eqNullSafe(F.lit(decision)))
    recs = distinct_records(kept, SELECTED)
    return recs.select(*SELECTED[:-1], prob_or_zero().alias("probability"))


def build_alerts(events: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 alert_name: str = DEFAULT_ALERT_NAME, clock: Column | None = None,
                 exclude: str | None = None) -> DataFrame:
    """Wrap each alerting event into an alert record.

    ``clock`` gives the alert time in epoch milliseconds; by default the
    processing time. ``exclude`` optionally drops one image decision. The
    record key, topic, partition and offset are kept for the export.
    """
    threshold = check_threshold(threshold)
    cond = is_alert(threshold)
    if exclude is not None:
        cond = cond & ~F.col("image_decision").eqNullSafe(F.lit(exclude))
    clock = clock if clock is not None else F.unix_millis(F.current_timestamp())
    description = F.concat(F.lit(ALERT_DESCRIPTION), F.lit(threshold).cast("string"))
    event = F.struct(*[F.col(f) for f in EVENT_FIELDS])
    return events.filter(cond).select(
        "record_key", "source_partition", "source_offset",
        F.lit(alert_name).alias("alert_name"), F.lit(ALERT_PRIORITY).alias("priority"),
        description.alias("description"), "source_topic", "experiment_id",
        clock.cast("long").alias("timestamp"), event.alias("event_data"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as JSON messages under the input record's key; nulls written out."""
    value = F.to_json(F.struct("alert_name", "priority", "description", "source_topic",
                               "experiment_id", "timestamp", "event_data"),
                      {"ignoreNullFields": "false"})
    return alerts.select("source_partition", "source_offset",
                         F.col("record_key").alias("key"), value.alias("value"))


# DuckDB statement of the same selection over the event archive (tables as views by name).
LOW_CONFIDENCE_SQL = """
SELECT DISTINCT source_topic, source_partition, source_offset, UUID, device_id, model_id,
       image_decision, experiment_id, coalesce(probability, 0.0) AS probability
FROM score_events
WHERE coalesce(probability, 0.0) < 0.3
"""

EXCLUDE_DECISION_SQL = """
SELECT DISTINCT source_topic, source_partition, source_offset, UUID, device_id, model_id,
       image_decision, experiment_id, coalesce(probability, 0.0) AS probability
FROM score_events
WHERE coalesce(probability, 0.0) < 0.3 AND image_decision IS DISTINCT FROM 'Deleted'
"""
