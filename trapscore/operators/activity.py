"""Per-camera activity: daily activity, decisions, sessions, silences, anomalies.

Orderings per camera (sessions, silence gaps) never sort a whole camera in one
task: one camera may send a large share of all events. Time is cut into
fixed chunks; each (camera, chunk) is ordered in parallel, and only a small
table of per-chunk boundaries or local sessions is ordered per camera.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapscore.functions.columns import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, device_norm, prob_or_zero, text_norm, utc_day,
)
from trapscore.operators.records import distinct_records, distinct_records_by

# Width of the time chunks that per-camera orderings are split into. Short enough
# that even a camera sending a third of all events stays within one task's sort.
CHUNK_MICROS = 10 * MICROS_PER_MINUTE


def device_activity_daily(events: DataFrame) -> DataFrame:
    """Daily events, distinct images, mean confidence, deleted share, first and last event.

    Distinct images are counted in two stages (camera, day, image) then
    (camera, day), so a hot camera's images spread over many tasks. Records
    without an image id are keyed by their own identity instead, so they
    spread too and are not counted as images.
    """
    identity = F.concat_ws("\u0000", F.lit(""), "source_topic", F.col("source_partition").cast("string"),
                           F.col("source_offset").cast("string"))
    base = events.select("source_topic", "source_partition", "source_offset",
                         device_norm().alias("device"), utc_day().alias("day"),
                         F.upper("UUID").alias("_image"), "record_ts", "probability",
                         "image_decision")
    base = base.withColumn("_slot", F.coalesce(F.col("_image"), identity))
    recs = distinct_records_by(base, ["device", "day", "_slot"])
    p = prob_or_zero()
    per_image = (recs.groupBy("device", "day", "_slot", "_image")
                     .agg(F.count(F.lit(1)).alias("events"),
                          F.sum(F.when(~F.isnan(p), p)).alias("_sum"),
                          F.count(F.when(~F.isnan(p), p)).alias("_n"),
                          F.count_if(text_norm("image_decision") == "deleted").alias("_deleted"),
                          F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts")))
    return (per_image.groupBy("device", "day")
                     .agg(F.sum("events").alias("events"), F.count("_image").alias("distinct_images"),
                          (F.sum("_sum") / F.sum("_n")).alias("mean_probability"),
                          (F.sum("_deleted") / F.sum("events")).alias("deleted_share"),
                          F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def decision_mix_by_device(events: DataFrame) -> DataFrame:
    recs = distinct_records(events, ["device_id", "image_decision"])
    counts = recs.groupBy(device_norm().alias("device"),
                          text_norm("image_decision").alias("decision")).agg(
        F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("device"))
    return counts.withColumn("share", F.col("events") / total)


def _chunk(ts: str, width_micros: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_micros))


def device_sessions(events: DataFrame, gap_minutes: int = 10,
                    chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Activity bursts per camera separated by quiet periods of at least the gap.

    Each (camera, chunk) is sessionised on its own; the local sessions, far
    fewer than events, are then merged per camera across chunk boundaries.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    base = (events.filter(F.col("device_id").isNotNull())
                  .select("source_topic", "source_partition", "source_offset",
                          device_norm().alias("device"), "record_ts", "probability")
                  .withColumn("_chunk", _chunk("record_ts", chunk_micros)))
    recs = distinct_records_by(base, ["device", "_chunk"])
    us = F.unix_micros("record_ts")
    in_chunk = Window.partitionBy("device", "_chunk").orderBy("record_ts")
    prev = F.lag(us).over(in_chunk)
    starts = F.when(prev.isNull() | (us - prev >= gap), 1).otherwise(0)
    p = prob_or_zero()
    local = (recs.withColumn("_new", starts)
                 .withColumn("_local", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("device", "_chunk", "_local")
                 .agg(F.min("record_ts").alias("_start"), F.max("record_ts").alias("_last"),
                      F.count(F.lit(1)).alias("_events"),
                      F.sum(F.when(~F.isnan(p), p)).alias("_sum"),
                      F.count(F.when(~F.isnan(p), p)).alias("_n")))
    per_device = Window.partitionBy("device").orderBy("_start")
    prev_last = F.lag(F.unix_micros("_last")).over(per_device)
    merged = (local.withColumn("_new", F.when(prev_last.isNull()
                                              | (F.unix_micros("_start") - prev_last >= gap), 1).otherwise(0))
                   .withColumn("_sid", F.sum("_new").over(per_device.rowsBetween(Window.unboundedPreceding, 0))))
    return (merged.groupBy("device", "_sid")
                  .agg(F.min("_start").alias("session_start"),
                       F.max("_last").alias("_last"),
                       F.sum("_events").alias("events"),
                       (F.sum("_sum") / F.sum("_n")).alias("mean_probability"))
                  .select("device", "session_start",
                          F.timestamp_micros(F.unix_micros("_last") + F.lit(gap)).alias("session_end"),
                          "events", "mean_probability"))


def device_silence_gaps(events: DataFrame, gap_hours: float = 6,
                        chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Stretches longer than ``gap_hours`` in which a camera sent nothing.

    Gaps inside a chunk come from ordering that chunk's distinct times; gaps
    across chunks come from the per-chunk first and last times.
    """
    limit = int(gap_hours * MICROS_PER_HOUR)
    times = (events.filter(F.col("device_id").isNotNull())
                   .select(device_norm().alias("device"), "record_ts")
                   .withColumn("_chunk", _chunk("record_ts", chunk_micros))
                   .repartition("device", "_chunk")
                   .dropDuplicates(["device", "_chunk", "record_ts"]))
    w = Window.partitionBy("device", "_chunk").orderBy("record_ts")
    inner = (times.withColumn("gap_start", F.lag("record_ts").over(w))
                  .select("device", "gap_start", F.col("record_ts").alias("gap_end")))
    bounds = times.groupBy("device", "_chunk").agg(F.min("record_ts").alias("_first"),
                                                   F.max("record_ts").alias("_last"))
    across = (bounds.withColumn("gap_start", F.lag("_last").over(Window.partitionBy("device").orderBy("_chunk")))
                    .select("device", "gap_start", F.col("_first").alias("gap_end")))
    gaps = inner.unionByName(across).filter(F.col("gap_start").isNotNull())
    span = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (gaps.filter(span > F.lit(limit))
                .select("device", "gap_start", "gap_end",
                        (span / F.lit(float(MICROS_PER_HOUR))).alias("gap_hours")))


def anomaly_devices(events: DataFrame, z_limit: float = 3.0, min_days: int = 8) -> DataFrame:
    """Camera-days whose mean confidence is far from the camera's other days.

    Each day is compared with the list of the camera's other day means, which is no
    longer than the archive has days. Days whose others all agree have no deviation
    to be measured in, and are not reported.
    """
    recs = distinct_records(events.filter(F.col("device_id").isNotNull()),
                            ["device_id", "record_ts", "probability"])
    p = prob_or_zero()
    daily = (recs.groupBy(device_norm().alias("device"), utc_day().alias("day"))
                 .agg(F.count_if(~F.isnan(p)).alias("events"), F.avg(F.when(~F.isnan(p), p)).alias("day_mean")))
    with_mean = daily.filter(F.col("day_mean").isNotNull())
    days = F.collect_list(F.struct("day", "day_mean")).over(Window.partitionBy("device"))
    others = F.transform(F.filter(days, lambda d: d["day"] != F.col("day")), lambda d: d["day_mean"])
    m = with_mean.withColumn("_others", others).filter(F.size("_others") >= min_days - 1)

    def total(values) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    m = m.withColumn("_mean", total(F.col("_others")) / F.size("_others"))
    squares = total(F.transform("_others", lambda x: (x - F.col("_mean")) * (x - F.col("_mean"))))
    m = m.withColumn("_sd", F.sqrt(squares / (F.size("_others") - 1)))
    # Equal days can differ in the last digits of their means.
    z = F.when(F.col("_sd") > 1e-12, (F.col("day_mean") - F.col("_mean")) / F.col("_sd"))
    return (m.withColumn("z", z).filter(F.abs("z") >= z_limit)
             .select("device", "day", "day_mean", "z", "events"))


# DuckDB statement of the decision mix (tables as views by name).
DECISION_MIX_BY_DEVICE_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, device_id, image_decision
           FROM score_events),
c AS (SELECT lower(trim(device_id)) AS device, lower(trim(image_decision)) AS decision, count(*) AS events
      FROM r GROUP BY 1, 2)
SELECT device, decision, events, events / sum(events) OVER (PARTITION BY device) AS share FROM c
"""

DEVICE_ACTIVITY_DAILY_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, device_id, record_ts, UUID,
                  coalesce(probability, 0.0) AS p, image_decision FROM score_events)
SELECT lower(trim(device_id)) AS device, CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS day,
       count(*) AS events, count(DISTINCT upper(UUID)) AS distinct_images,
       avg(p) FILTER (WHERE NOT isnan(p)) AS mean_probability,
       count(*) FILTER (WHERE lower(trim(image_decision)) = 'deleted') / count(*) AS deleted_share,
       make_timestamp(min(epoch_us(record_ts))) AS first_ts, make_timestamp(max(epoch_us(record_ts))) AS last_ts
FROM r GROUP BY 1, 2
"""

DEVICE_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT lower(trim(device_id)) AS device, epoch_us(record_ts) AS us
           FROM score_events WHERE device_id IS NOT NULL),
g AS (SELECT device, lag(us) OVER (PARTITION BY device ORDER BY us) AS prev, us FROM t)
SELECT device, make_timestamp(prev) AS gap_start, make_timestamp(us) AS gap_end,
       (us - prev) / 3600000000.0 AS gap_hours
FROM g WHERE prev IS NOT NULL AND us - prev > 6 * 3600000000
"""

DEVICE_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, lower(trim(device_id)) AS device,
                  epoch_us(record_ts) AS us, coalesce(probability, 0.0) AS p
           FROM score_events WHERE device_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w >= 600000000 THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY device ORDER BY us)),
s AS (SELECT *, sum(new) OVER (PARTITION BY device ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT device, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 600000000) AS session_end,
       count(*) AS events, avg(p) FILTER (WHERE NOT isnan(p)) AS mean_probability
FROM s GROUP BY device, sid
"""

ANOMALY_DEVICES_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, lower(trim(device_id)) AS device,
                  record_ts, coalesce(probability, 0.0) AS p FROM score_events WHERE device_id IS NOT NULL),
d AS (SELECT device, CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS day, count(*) FILTER (WHERE NOT isnan(p)) AS events,
             avg(p) FILTER (WHERE NOT isnan(p)) AS day_mean FROM r GROUP BY 1, 2),
m AS (SELECT *, count(*) OVER (PARTITION BY device) AS k, sum(day_mean) OVER (PARTITION BY device) AS s1,
             sum(day_mean * day_mean) OVER (PARTITION BY device) AS s2
      FROM d WHERE day_mean IS NOT NULL),
o AS (SELECT *, (s1 - day_mean) / (k - 1) AS mo,
             ((s2 - day_mean * day_mean) - (s1 - day_mean) * (s1 - day_mean) / (k - 1)) / (k - 2) AS vo
      FROM m WHERE k >= 8),
z AS (SELECT *, CASE WHEN vo > 0 THEN (day_mean - mo) / sqrt(vo) END AS z FROM o)
SELECT device, day, day_mean, z, events FROM z WHERE z IS NOT NULL AND abs(z) >= 3
"""
