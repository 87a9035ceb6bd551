"""Approximate distinct counts and quantiles from mergeable sketches.

HyperLogLog sketches (``hll_sketch_agg``) are built per group and can be
merged later (``hll_union_agg``) to coarser groups without rereading events.
Quantiles use ``percentile_approx``, whose partial buffers also merge across
tasks, so no group is ever collected into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapscore.functions.columns import device_norm, hour_of, model_norm, prob_or_zero, utc_day
from trapscore.functions.labels import species_norm
from trapscore.operators.records import distinct_records
from trapscore.operators.scores import parse_payload_time

# log2 of the HLL register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error about n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_images(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    recs = distinct_records(events.filter(F.col("UUID").isNotNull()), ["device_id", "record_ts", "UUID"])
    g = (recs.groupBy(device_norm().alias("device"), utc_day().alias("day"))
             .agg(F.hll_sketch_agg(F.upper("UUID"), lg_k).alias("_sketch"),
                  F.count(F.lit(1)).alias("events")))
    return g.select("device", "day",
                    F.least(F.hll_sketch_estimate("_sketch"), F.col("events")).alias("images"),
                    "events")


def device_sketches_by_hour(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per model and hour, an HLL sketch of the active (normalised) cameras."""
    ev = events.filter(F.col("device_id").isNotNull())
    return (ev.groupBy(model_norm().alias("model"), hour_of("record_ts").alias("hour"))
              .agg(F.hll_sketch_agg(device_norm(), lg_k).alias("sketch")))


def active_devices_approx(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct active cameras per model and hour.

    Copies of a record carry the same camera, so the sketch needs no
    deduplication of the records.
    """
    return device_sketches_by_hour(events, lg_k).select(
        "model", "hour", F.hll_sketch_estimate("sketch").alias("devices"))


def active_devices_daily_from_hours(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into per-day distinct camera estimates."""
    return (hourly_sketches.groupBy("model", utc_day("hour").alias("day"))
                           .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices")))


def probability_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    recs = distinct_records(events, ["model_id", "record_ts", "probability"])
    p = prob_or_zero()
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    g = (recs.filter(~F.isnan(p))
             .groupBy(model_norm().alias("model"), utc_day().alias("day"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx(p, qs, accuracy).alias("_q")))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return g.select("model", "day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def scoring_latency_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    recs = distinct_records(events, ["model_id", "record_ts", "image_receiving_timestamp"])
    lat = (F.unix_micros("record_ts") - F.unix_micros(parse_payload_time("image_receiving_timestamp"))) / 1e6
    g = (recs.select(model_norm().alias("model"), utc_day().alias("day"), lat.alias("latency_s"))
             .filter(F.col("latency_s").isNotNull())
             .groupBy("model", "day")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return g.select("model", "day", "n", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s"))


def heavy_hitter_labels(events: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent species per model.

    Counts are exact: records are first counted per model and raw label (a
    table bounded by models x spellings), labels are unified, and the top k
    are ranked within that small table.
    """
    recs = distinct_records(events.filter(F.col("label").isNotNull()), ["model_id", "label"])
    raw = recs.groupBy(model_norm().alias("model"), "label").agg(F.count(F.lit(1)).alias("n"))
    species = (raw.withColumn("species", species_norm("label"))
                  .groupBy("model", "species").agg(F.sum("n").alias("events")))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("events"), "species"))
    return (species.withColumn("rank", rank).filter(F.col("rank") <= k)
                   .select("model", "rank", "species", "events"))


# DuckDB statement of the exact top species per model (tables as views by name).
HEAVY_HITTER_LABELS_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, model_id, label FROM score_events
           WHERE label IS NOT NULL),
c AS (SELECT lower(trim(model_id)) AS model, regexp_replace(lower(trim(nfc_normalize(label))), ' ', '_', 'g') AS species,
             count(*) AS events FROM r GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY events DESC, species) AS rank FROM c)
SELECT model, CAST(rank AS INTEGER) AS rank, species, events FROM k WHERE rank <= 10
"""
