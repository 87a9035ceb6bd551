"""Checks of the event archive against the device and experiment registries.

Registries do not grow with the event volume. Joins are written as plain
equi-joins and left to the planner, which broadcasts a registry only when
its measured size is under the broadcast limit and otherwise shuffles both
sides. Event-side pre-aggregation runs before a join wherever the result
allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapscore.functions.columns import device_norm, hour_of, prob_or_zero
from trapscore.operators.alerts import DEFAULT_THRESHOLD, is_alert
from trapscore.operators.records import distinct_records


def unknown_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Normalised camera ids absent from the registry, plus the null id."""
    recs = distinct_records(events, ["device_id", "record_ts"])
    per_spelling = (recs.groupBy(device_norm().alias("device"), "device_id")
                        .agg(F.count(F.lit(1)).alias("n"), F.min("record_ts").alias("first_ts"),
                             F.max("record_ts").alias("last_ts")))
    known = devices.select(device_norm().alias("device")).distinct()
    missing = per_spelling.join(known, "device", "left_anti")
    return (missing.groupBy("device")
                   .agg(F.sum("n").alias("events"), F.min("first_ts").alias("first_ts"),
                        F.max("last_ts").alias("last_ts"),
                        F.count("device_id").alias("variants")))


PROBLEM_UNKNOWN = "unknown_experiment"
PROBLEM_DEVICE = "device_mismatch"
PROBLEM_PERIOD = "outside_period"


def _outside(ts, started, ended):
    return (ts < started) | (ended.isNotNull() & (ts >= ended))


def experiment_consistency(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Records whose experiment is unknown, belongs to another camera, or is not running."""
    recs = distinct_records(events.filter(F.col("experiment_id").isNotNull()),
                            ["experiment_id", "device_id", "record_ts"])
    reg = experiments.select("experiment_id", F.col("device_id").alias("_reg_device"),
                             "started_at", "ended_at")
    j = recs.join(reg, "experiment_id", "left")
    problem = (F.when(F.col("_reg_device").isNull(), F.lit(PROBLEM_UNKNOWN))
                .when(F.col("device_id").isNull()
                      | (device_norm("device_id") != device_norm("_reg_device")), F.lit(PROBLEM_DEVICE))
                .when(_outside(F.col("record_ts"), F.col("started_at"), F.col("ended_at")),
                      F.lit(PROBLEM_PERIOD)))
    return (j.withColumn("problem", problem).filter(F.col("problem").isNotNull())
             .select("source_topic", "source_partition", "source_offset", "experiment_id",
                     "device_id", "record_ts", "problem"))


def experiment_report(events: DataFrame, experiments: DataFrame,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per registered experiment: events, cameras, time range, confidence, alerts, off-period events."""
    recs = distinct_records(events.filter(F.col("experiment_id").isNotNull()),
                            ["experiment_id", "device_id", "record_ts", "probability"])
    reg = experiments.select("experiment_id", "started_at", "ended_at")
    p = prob_or_zero()
    per_exp = (recs.join(reg, "experiment_id")
                   .groupBy("experiment_id")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.count_distinct(device_norm()).alias("devices"),
                        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"),
                        F.avg(F.when(~F.isnan(p), p)).alias("mean_probability"),
                        F.count_if(is_alert(threshold)).alias("alerts"),
                        F.count_if(_outside(F.col("record_ts"), F.col("started_at"),
                                            F.col("ended_at"))).alias("outside_period")))
    zero = F.lit(0).cast("long")
    return (experiments.select("experiment_id", "model_id", "user_id")
                       .join(per_exp, "experiment_id", "left")
                       .select("experiment_id", "model_id", "user_id",
                               F.coalesce("events", zero).alias("events"),
                               F.coalesce("devices", zero).alias("devices"),
                               "first_ts", "last_ts", "mean_probability",
                               F.coalesce("alerts", zero).alias("alerts"),
                               F.coalesce("outside_period", zero).alias("outside_period")))


def retired_device_events(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Events from cameras at or after their retirement time."""
    retired = devices.filter(F.col("retired_at").isNotNull()).select(
        "device_id", "retired_at", device_norm().alias("_dev"))
    recs = distinct_records(events.filter(F.col("device_id").isNotNull()), ["device_id", "record_ts"])
    ev = recs.select(device_norm().alias("_dev"), "record_ts")
    j = ev.join(retired, "_dev").filter(F.col("record_ts") >= F.col("retired_at"))
    return (j.groupBy("device_id", "retired_at")
             .agg(F.count(F.lit(1)).alias("events_after"),
                  F.min("record_ts").alias("first_after"), F.max("record_ts").alias("last_after")))


def site_hourly_summary(events: DataFrame, devices: DataFrame,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Hourly events, active cameras, mean confidence and alerts per field site."""
    recs = distinct_records(events.filter(F.col("device_id").isNotNull()),
                            ["device_id", "record_ts", "probability"])
    reg = devices.select(device_norm().alias("_dev"), "site_id")
    p = prob_or_zero()
    j = recs.withColumn("_dev", device_norm()).join(reg, "_dev")
    return (j.groupBy("site_id", hour_of("record_ts").alias("hour"))
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("_dev").alias("devices"),
                  F.avg(F.when(~F.isnan(p), p)).alias("mean_probability"),
                  F.count_if(is_alert(threshold)).alias("alerts")))


# DuckDB statements of the registry checks (tables as views by name).
UNKNOWN_DEVICES_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, device_id, record_ts FROM score_events)
SELECT lower(trim(device_id)) AS device, count(*) AS events,
       make_timestamp(min(epoch_us(record_ts))) AS first_ts, make_timestamp(max(epoch_us(record_ts))) AS last_ts,
       count(DISTINCT device_id) AS variants
FROM r
WHERE device_id IS NULL
   OR lower(trim(device_id)) NOT IN (SELECT lower(trim(device_id)) FROM camera_devices)
GROUP BY 1
"""

EXPERIMENT_CONSISTENCY_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, experiment_id, device_id, record_ts
           FROM score_events WHERE experiment_id IS NOT NULL),
j AS (SELECT r.*, e.device_id AS reg_device, e.started_at, e.ended_at, e.experiment_id AS reg_id
      FROM r LEFT JOIN experiments e ON e.experiment_id = r.experiment_id),
p AS (SELECT *, CASE
        WHEN reg_id IS NULL THEN 'unknown_experiment'
        WHEN device_id IS NULL OR lower(trim(device_id)) <> lower(trim(reg_device)) THEN 'device_mismatch'
        WHEN record_ts < started_at OR (ended_at IS NOT NULL AND record_ts >= ended_at) THEN 'outside_period'
      END AS problem FROM j)
SELECT source_topic, source_partition, source_offset, experiment_id, device_id,
       make_timestamp(epoch_us(record_ts)) AS record_ts, problem
FROM p WHERE problem IS NOT NULL
"""

EXPERIMENT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, experiment_id, device_id, record_ts,
                  coalesce(probability, 0.0) AS p FROM score_events WHERE experiment_id IS NOT NULL),
a AS (SELECT e.experiment_id, count(*) AS events, count(DISTINCT lower(trim(r.device_id))) AS devices,
             make_timestamp(min(epoch_us(r.record_ts))) AS first_ts, make_timestamp(max(epoch_us(r.record_ts))) AS last_ts,
             avg(p) FILTER (WHERE NOT isnan(p)) AS mean_probability,
             count(*) FILTER (WHERE p < 0.3) AS alerts,
             count(*) FILTER (WHERE r.record_ts < e.started_at OR (e.ended_at IS NOT NULL AND r.record_ts >= e.ended_at))
               AS outside_period
      FROM r JOIN experiments e ON e.experiment_id = r.experiment_id GROUP BY 1)
SELECT e.experiment_id, e.model_id, e.user_id, coalesce(a.events, 0) AS events, coalesce(a.devices, 0) AS devices,
       a.first_ts, a.last_ts, a.mean_probability, coalesce(a.alerts, 0) AS alerts,
       coalesce(a.outside_period, 0) AS outside_period
FROM experiments e LEFT JOIN a ON a.experiment_id = e.experiment_id
"""

RETIRED_DEVICE_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, device_id, record_ts
           FROM score_events WHERE device_id IS NOT NULL)
SELECT d.device_id, make_timestamp(epoch_us(d.retired_at)) AS retired_at, count(*) AS events_after,
       make_timestamp(min(epoch_us(r.record_ts))) AS first_after, make_timestamp(max(epoch_us(r.record_ts))) AS last_after
FROM camera_devices d JOIN r ON lower(trim(r.device_id)) = lower(trim(d.device_id))
WHERE d.retired_at IS NOT NULL AND r.record_ts >= d.retired_at
GROUP BY d.device_id, d.retired_at
"""

SITE_HOURLY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, device_id, record_ts,
                  coalesce(probability, 0.0) AS p FROM score_events WHERE device_id IS NOT NULL)
SELECT d.site_id, make_timestamp(epoch_us(r.record_ts) // 3600000000 * 3600000000) AS hour, count(*) AS events,
       count(DISTINCT lower(trim(d.device_id))) AS devices,
       avg(p) FILTER (WHERE NOT isnan(p)) AS mean_probability, count(*) FILTER (WHERE p < 0.3) AS alerts
FROM r JOIN camera_devices d ON lower(trim(r.device_id)) = lower(trim(d.device_id))
GROUP BY 1, 2
"""
