"""Tumbling-window summaries per device, model and decision.

A summary row holds, for one group key and window, the event count, the sum
and mean of the probabilities and the experiment, device and decision of the
record that arrived last. Arrival order is (source_offset, source_partition);
``max_by`` over that pair keeps nulls, so a late-arriving null experiment
overwrites earlier values exactly as a running fold would. All aggregates are
built-in and run partial-then-final, so the shuffle carries one row per group
and window per task rather than every event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapscore.functions.columns import exact_sums, exact_total, group_key, hour_of, prob_or_zero
from trapscore.functions.windows import (
    check_window_minutes, hopping_window_starts, window_end, window_start,
)
from trapscore.operators.lateness import CHUNK_OFFSETS, drop_late
from trapscore.operators.records import distinct_records
from trapscore.schemas import SUMMARY_COLUMNS

# Columns a summary needs from an event.
SUMMARY_INPUT = ["record_ts", "device_id", "model_id", "image_decision", "experiment_id",
                 "probability"]



def arrival_order():
    """Arrival order of records: offset first, then partition."""
    return F.struct("source_offset", "source_partition")


def last_attribute_values():
    return F.struct("experiment_id", "device_id", "image_decision")


def with_group_key(events: DataFrame) -> DataFrame:
    """Add the text key ``device-group-model-group-decision``."""
    return events.withColumn("group_key", group_key())


def keyed_windows(events: DataFrame, window_minutes: int) -> DataFrame:
    return (events.withColumn("group_key", group_key())
                  .withColumn("window_start", window_start("record_ts", window_minutes)))


def window_aggregate(events: DataFrame, window_minutes: int = 1,
                     extra_keys: list[str] | None = None) -> DataFrame:
    """Count, total and mean probability and last attributes per key and window.

    The total does not depend on the order of the rows, not even in its last bit.
    ``events`` must already hold one row per record.
    """
    keys = ["group_key"] + list(extra_keys or []) + ["window_start"]
    return (keyed_windows(events, window_minutes)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("event_count"),
                 *[total.alias(name) for name, total in exact_sums(prob_or_zero()).items()],
                 F.max_by(last_attribute_values(), arrival_order()).alias("_last"))
            .withColumn("total_probability", exact_total())
            .withColumn("window_end", window_end("window_start", window_minutes))
            .withColumn("average_probability", F.col("total_probability") / F.col("event_count")))


def window_stats(events: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Count, sum and mean of probability per group key and window, all records kept."""
    recs = distinct_records(events, SUMMARY_INPUT)
    return (window_aggregate(recs, window_minutes)
            .select("group_key", "window_start", "window_end", "event_count",
                    "total_probability", "average_probability"))


def last_attributes(events: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Experiment, device and decision of the last-arriving record per key and window."""
    recs = distinct_records(events, SUMMARY_INPUT)
    return (keyed_windows(recs, window_minutes)
            .groupBy("group_key", "window_start")
            .agg(F.max_by(last_attribute_values(), arrival_order()).alias("_last"))
            .select("group_key", "window_start", "_last.experiment_id", "_last.device_id",
                    "_last.image_decision"))


def shape_summaries(aggregated: DataFrame) -> DataFrame:
    """Flatten the window and last attributes into the summary record shape."""
    return aggregated.select("group_key", "_last.device_id", "_last.experiment_id",
                             "_last.image_decision", "window_start", "window_end",
                             "average_probability", "event_count")


def summarize(records: DataFrame, window_minutes: int = 1, late: str = "drop",
              chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Final summaries of deduplicated or raw event rows.

    ``late="drop"`` applies the per-partition late rule, ``late="keep"`` keeps
    every record (for complete historical windows).
    """
    check_window_minutes(window_minutes)
    cols = ["source_topic", "source_partition", "source_offset"] + SUMMARY_INPUT
    if late == "drop":
        kept = drop_late(records.select(*cols), window_minutes, chunk_offsets)
    elif late == "keep":
        kept = distinct_records(records, SUMMARY_INPUT)
    else:
        raise ValueError(f"late must be 'drop' or 'keep', got {late!r}")
    return shape_summaries(window_aggregate(kept, window_minutes)).select(*SUMMARY_COLUMNS)


def build_summaries(events: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Final window summaries, late records dropped."""
    return summarize(events, window_minutes, late="drop")


def summary_changelog(events: DataFrame, window_minutes: int = 1,
                      chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """The running summary after every accepted record, in arrival order.

    A running count and mean over each group and window ordered by
    (source_offset, source_partition): the finest changelog a streaming job can
    emit. The window frame sorts one group-window at a time.
    """
    cols = ["source_topic", "source_partition", "source_offset"] + SUMMARY_INPUT
    kept = keyed_windows(drop_late(events.select(*cols), window_minutes, chunk_offsets),
                         window_minutes)
    running = (Window.partitionBy("group_key", "window_start")
               .orderBy("source_offset", "source_partition")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kept.select(
        "source_partition", "source_offset", "group_key", "window_start",
        F.count(F.lit(1)).over(running).alias("event_count"),
        (F.sum(prob_or_zero()).over(running) / F.count(F.lit(1)).over(running))
        .alias("average_probability"),
        "experiment_id", "device_id", "image_decision")


def hourly_rollup(minute_summaries: DataFrame) -> DataFrame:
    """Roll one-minute summaries up to hours, weighting means by counts."""
    s = minute_summaries.withColumn("hour", hour_of("window_start"))
    return (s.groupBy("group_key", "hour")
             .agg(F.sum("event_count").alias("event_count"),
                  F.sum(F.col("average_probability") * F.col("event_count")).alias("_weighted"),
                  F.count(F.lit(1)).alias("active_minutes"),
                  F.max_by("experiment_id", "window_start").alias("experiment_id"))
             .withColumn("average_probability", F.col("_weighted") / F.col("event_count"))
             .select("group_key", "hour", "event_count", "average_probability",
                     "active_minutes", "experiment_id"))


def experiment_window_summary(events: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Summaries keyed by experiment as well as device, model and decision."""
    recs = distinct_records(events, SUMMARY_INPUT)
    return (window_aggregate(recs, window_minutes, extra_keys=["experiment_id"])
            .select("group_key", "experiment_id", "window_start", "window_end",
                    "event_count", "average_probability"))


def sliding_window_means(events: DataFrame, size_minutes: int = 10,
                         slide_minutes: int = 1) -> DataFrame:
    """Hopping-window count and mean probability per group key.

    Records are first summed per pane of one slide. Only the panes are expanded
    into the size / slide windows holding them.
    """
    recs = distinct_records(events, SUMMARY_INPUT)
    panes = (recs.groupBy(group_key().alias("group_key"), window_start("record_ts", slide_minutes).alias("_pane"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum(prob_or_zero()).alias("_total")))
    starts = hopping_window_starts("_pane", size_minutes, slide_minutes)
    expanded = panes.select("group_key", "_n", "_total", F.explode(starts).alias("window_start"))
    return (expanded.groupBy("group_key", "window_start")
                    .agg(F.sum("_n").alias("event_count"),
                         (F.sum("_total") / F.sum("_n")).alias("average_probability"))
                    .withColumn("window_end", window_end("window_start", size_minutes))
                    .select("group_key", "window_start", "window_end", "event_count",
                            "average_probability"))


def summary_diff(events: DataFrame, window_minutes: int = 1,
                 chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Windows whose count changes when late records are dropped.

    Both variants come from one pass: records are marked late once, and each
    group and window sums all records and the kept ones side by side.
    """
    from trapscore.operators.lateness import mark_late
    cols = ["source_topic", "source_partition", "source_offset"] + SUMMARY_INPUT
    marked = keyed_windows(mark_late(events.select(*cols), window_minutes, chunk_offsets),
                           window_minutes)
    p = prob_or_zero()
    accepted = ~F.col("is_late")
    agg = (marked.groupBy("group_key", "window_start")
                 .agg(F.count(F.lit(1)).alias("kept_count"),
                      F.count_if(accepted).alias("dropped_count"),
                      F.sum(p).alias("_all_sum"),
                      F.sum(F.when(accepted, p)).alias("_kept_sum")))
    return (agg.filter(F.col("kept_count") != F.col("dropped_count"))
               .select("group_key", "window_start", "kept_count", "dropped_count",
                       (F.col("_all_sum") / F.col("kept_count")).alias("kept_mean"),
                       (F.col("_kept_sum") / F.when(F.col("dropped_count") > 0,
                                                    F.col("dropped_count"))).alias("dropped_mean"),
                       (F.col("kept_count") - F.col("dropped_count")).alias("late_records")))


# DuckDB statements of the window summaries (tables as views by name, one-minute windows).
_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT source_topic, source_partition, source_offset, epoch_us(record_ts) AS us,
         device_id, model_id, image_decision, experiment_id, probability
  FROM score_events),
k AS (
  SELECT *, coalesce(device_id, 'null') || '-group-' || coalesce(model_id, 'null') || '-group-'
            || coalesce(image_decision, 'null') AS group_key,
         (us // 60000000) * 60000000 AS ws,
         max(us) OVER (PARTITION BY source_topic, source_partition ORDER BY source_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_us
  FROM r)
"""

WITH_GROUP_KEY_SQL = _RECORDS_SQL + """
SELECT source_topic, source_partition, source_offset, group_key FROM k
"""

WINDOW_STATS_SQL = _RECORDS_SQL + """
SELECT group_key, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS event_count, sum(coalesce(probability, 0.0)) AS total_probability,
       sum(coalesce(probability, 0.0)) / count(*) AS average_probability
FROM k GROUP BY group_key, ws
"""

LAST_ATTRIBUTES_SQL = _RECORDS_SQL + """
SELECT group_key, make_timestamp(ws) AS window_start,
       arg_max_null(experiment_id, struct_pack(o := source_offset, p := source_partition)) AS experiment_id,
       arg_max_null(device_id, struct_pack(o := source_offset, p := source_partition)) AS device_id,
       arg_max_null(image_decision, struct_pack(o := source_offset, p := source_partition)) AS image_decision
FROM k GROUP BY group_key, ws
"""

BUILD_SUMMARIES_SQL = _RECORDS_SQL + """
SELECT group_key,
       arg_max_null(device_id, struct_pack(o := source_offset, p := source_partition)) AS device_id,
       arg_max_null(experiment_id, struct_pack(o := source_offset, p := source_partition)) AS experiment_id,
       arg_max_null(image_decision, struct_pack(o := source_offset, p := source_partition)) AS image_decision,
       make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       sum(coalesce(probability, 0.0)) / count(*) AS average_probability, count(*) AS event_count
FROM k
WHERE clock_us IS NULL OR ws + 60000000 > clock_us
GROUP BY group_key, ws
"""

LATE_RECORDS_SQL = _RECORDS_SQL + """
SELECT source_topic, source_partition, source_offset, make_timestamp(us) AS record_ts,
       make_timestamp(ws) AS window_start, make_timestamp(clock_us) AS clock_ts, group_key
FROM k
WHERE clock_us IS NOT NULL AND ws + 60000000 <= clock_us
"""

TUMBLING_WINDOW_SQL = _RECORDS_SQL + """
SELECT source_topic, source_partition, source_offset, make_timestamp(us) AS record_ts,
       make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end
FROM k
"""

SUMMARY_CHANGELOG_SQL = _RECORDS_SQL + """
, kept AS (SELECT * FROM k WHERE clock_us IS NULL OR ws + 60000000 > clock_us)
SELECT source_partition, source_offset, group_key, make_timestamp(ws) AS window_start,
       count(*) OVER w AS event_count, sum(coalesce(probability, 0.0)) OVER w / count(*) OVER w AS average_probability,
       experiment_id, device_id, image_decision
FROM kept
WINDOW w AS (PARTITION BY group_key, ws ORDER BY source_offset, source_partition
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SUMMARY_DIFF_SQL = _RECORDS_SQL + """
, a AS (SELECT group_key, ws, count(*) AS kept_count,
               count(*) FILTER (WHERE clock_us IS NULL OR ws + 60000000 > clock_us) AS dropped_count,
               sum(coalesce(probability, 0.0)) / count(*) AS kept_mean,
               sum(coalesce(probability, 0.0)) FILTER (WHERE clock_us IS NULL OR ws + 60000000 > clock_us)
                 / count(*) FILTER (WHERE clock_us IS NULL OR ws + 60000000 > clock_us) AS dropped_mean
        FROM k GROUP BY 1, 2)
SELECT group_key, make_timestamp(ws) AS window_start, kept_count, dropped_count, kept_mean,
       CASE WHEN dropped_count > 0 THEN dropped_mean END AS dropped_mean, kept_count - dropped_count AS late_records
FROM a WHERE kept_count <> dropped_count
"""

HOURLY_ROLLUP_SQL = _RECORDS_SQL + """
, s AS (SELECT group_key, ws, count(*) AS event_count, sum(coalesce(probability, 0.0)) / count(*) AS avg_p,
               arg_max_null(experiment_id, struct_pack(o := source_offset, p := source_partition)) AS experiment_id
        FROM k WHERE clock_us IS NULL OR ws + 60000000 > clock_us GROUP BY 1, 2)
SELECT group_key, make_timestamp(ws // 3600000000 * 3600000000) AS hour, sum(event_count) AS event_count,
       sum(avg_p * event_count) / sum(event_count) AS average_probability, count(*) AS active_minutes,
       arg_max_null(experiment_id, ws) AS experiment_id
FROM s GROUP BY 1, 2
"""

EXPERIMENT_WINDOW_SUMMARY_SQL = _RECORDS_SQL + """
SELECT group_key, experiment_id, make_timestamp(us // 3600000000 * 3600000000) AS window_start,
       make_timestamp(us // 3600000000 * 3600000000 + 3600000000) AS window_end, count(*) AS event_count,
       sum(coalesce(probability, 0.0)) / count(*) AS average_probability
FROM k GROUP BY 1, 2, 3, 4
"""

SLIDING_WINDOW_MEANS_SQL = _RECORDS_SQL + """
, e AS (SELECT group_key, probability, (us // 60000000 - j) * 60000000 AS s FROM k, range(0, 10) AS g(j))
SELECT group_key, make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end,
       count(*) AS event_count, avg(coalesce(probability, 0.0)) AS average_probability
FROM e GROUP BY 1, 2, 3
"""

LATE_RATE_BY_PARTITION_SQL = _RECORDS_SQL + """
SELECT source_partition, make_timestamp(us // 3600000000 * 3600000000) AS hour, count(*) AS records,
       count(*) FILTER (WHERE clock_us IS NOT NULL AND ws + 60000000 <= clock_us) AS late,
       count(*) FILTER (WHERE clock_us IS NOT NULL AND ws + 60000000 <= clock_us) / count(*) AS late_share,
       max(clock_us - us) FILTER (WHERE clock_us IS NOT NULL AND ws + 60000000 <= clock_us) / 1000000.0 AS max_lateness_s
FROM k GROUP BY 1, 2
"""
