"""Per-model health reports over the event archive.

Every report keeps one row per record identity first (projected to the few
columns it needs) and then aggregates with built-in functions, so the
deduplicating shuffle is balanced and the grouping shuffle carries partial
aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapscore.functions.columns import (
    group_key, is_nan, model_norm, prob_or_zero, utc_day,
)
from trapscore.functions.labels import species_norm
from trapscore.functions.windows import window_end, window_start
from trapscore.operators.alerts import DEFAULT_THRESHOLD, is_alert
from trapscore.operators.records import distinct_records


def threshold_grid(steps: int = 20) -> list[float]:
    """The doubles nearest k/steps for k = 1 .. steps-1."""
    return [k / steps for k in range(1, steps)]


def _mean_non_nan(p):
    """Mean of a probability column with NaN left out; null when none is left."""
    return F.avg(F.when(~F.isnan(p), p))


def alert_rate_by_model_day(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    recs = distinct_records(events, ["model_id", "record_ts", "probability"])
    return (recs.groupBy(model_norm().alias("model"), utc_day().alias("day"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(is_alert(threshold)).alias("alerts"),
                     F.count_if(is_nan("probability")).alias("nan_events"))
                .withColumn("alert_rate", F.col("alerts") / F.col("events")))


def model_comparison(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    recs = distinct_records(events, ["model_id", "probability"])
    p = prob_or_zero()
    ok = F.when(~F.isnan(p), p)
    return (recs.groupBy(model_norm().alias("model"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(F.isnan(p)).alias("nan_events"),
                     F.count_if((p < 0) | ((p > 1) & ~F.isnan(p))).alias("out_of_range"),
                     F.avg(ok).alias("mean_probability"),
                     F.stddev_samp(ok).alias("stddev_probability"),
                     F.min(ok).alias("min_probability"),
                     F.max(ok).alias("max_probability"),
                     F.count_if(is_alert(threshold)).alias("_alerts"))
                .withColumn("alert_rate", F.col("_alerts") / F.col("events"))
                .drop("_alerts"))


def daily_mean_shift(events: DataFrame) -> DataFrame:
    """Mean probability per model and day and its change from the calendar day before."""
    recs = distinct_records(events.filter(F.col("model_id").isNotNull()),
                            ["model_id", "record_ts", "probability"])
    p = prob_or_zero()
    daily = (recs.filter(~F.isnan(p))
                 .groupBy(model_norm().alias("model"), utc_day().alias("day"))
                 .agg(F.count(F.lit(1)).alias("events"), F.avg(p).alias("mean_probability")))
    prev = daily.select("model", F.date_add("day", 1).alias("day"),
                        F.col("mean_probability").alias("previous_mean"))
    return (daily.join(prev, ["model", "day"], "left")
                 .withColumn("shift", F.col("mean_probability") - F.col("previous_mean"))
                 .select("model", "day", "events", "mean_probability", "previous_mean", "shift"))


def threshold_sweep(events: DataFrame, steps: int = 20) -> DataFrame:
    """Alert counts per model at each threshold of a grid, in one pass.

    Each record adds to every threshold above its probability, so the counts
    come from one aggregation with one conditional count per threshold.
    """
    grid = threshold_grid(steps)
    recs = distinct_records(events, ["model_id", "probability"])
    aggs = [F.count(F.lit(1)).alias("events")]
    aggs += [F.count_if(is_alert(t)).alias(f"_a{i}") for i, t in enumerate(grid)]
    wide = recs.groupBy("model_id").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"_a{i}").alias("alerts"))
                      for i, t in enumerate(grid)])
    return (wide.select("model_id", "events", F.inline(pairs))
                .withColumn("alert_share", F.col("alerts") / F.col("events"))
                .select("model_id", "threshold", "events", "alerts", "alert_share"))


def alerts_per_window(events: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                      window_minutes: int = 60) -> DataFrame:
    recs = distinct_records(events, ["record_ts", "device_id", "model_id", "image_decision",
                                     "probability"])
    return (recs.groupBy(group_key().alias("group_key"),
                         window_start("record_ts", window_minutes).alias("window_start"))
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_alert(threshold)).alias("alerts"))
                .withColumn("window_end", window_end("window_start", window_minutes))
                .withColumn("alert_share", F.col("alerts") / F.col("events"))
                .select("group_key", "window_start", "window_end", "events", "alerts", "alert_share"))


def alert_bursts(events: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 window_minutes: int = 10, min_alerts: int = 5) -> DataFrame:
    alerts = distinct_records(events.filter(is_alert(threshold)),
                              ["device_id", "model_id", "record_ts"])
    return (alerts.groupBy("device_id", window_start("record_ts", window_minutes).alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("alerts"),
                       F.min("record_ts").alias("first_alert_ts"),
                       F.max("record_ts").alias("last_alert_ts"),
                       F.count_distinct("model_id").alias("models"))
                  .filter(F.col("alerts") >= min_alerts))


def first_alert_per_experiment(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    alerts = distinct_records(events.filter(is_alert(threshold) & F.col("experiment_id").isNotNull()),
                              ["experiment_id", "record_ts", "device_id", "probability"])
    first = F.min_by(F.struct("record_ts", "source_partition", "source_offset", "device_id",
                              prob_or_zero().alias("probability")),
                     F.struct("record_ts", "source_partition", "source_offset"))
    return (alerts.groupBy("experiment_id")
                  .agg(first.alias("_f"), F.count(F.lit(1)).alias("alerts"))
                  .select("experiment_id", "_f.record_ts", "_f.source_partition", "_f.source_offset",
                          "_f.device_id", "_f.probability", "alerts"))


def top_devices_by_alerts(events: DataFrame, threshold: float = DEFAULT_THRESHOLD, k: int = 10) -> DataFrame:
    """Daily top-k cameras by alerts; ranking runs over the small per-day device counts."""
    alerts = distinct_records(events.filter(is_alert(threshold) & F.col("device_id").isNotNull()),
                              ["device_id", "record_ts"])
    counts = alerts.groupBy(utc_day().alias("day"), "device_id").agg(F.count(F.lit(1)).alias("alerts"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("alerts"), "device_id"))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= k)
                  .select("day", "rank", "device_id", "alerts"))


def label_distribution(events: DataFrame) -> DataFrame:
    """Daily species counts per model; labels are unified after a first count by raw label."""
    recs = distinct_records(events, ["model_id", "record_ts", "label"])
    raw = recs.groupBy(model_norm().alias("model"), utc_day().alias("day"), "label").agg(
        F.count(F.lit(1)).alias("n"))
    species = (raw.withColumn("species", species_norm("label"))
                  .groupBy("model", "day", "species").agg(F.sum("n").alias("events")))
    total = F.sum("events").over(Window.partitionBy("model", "day"))
    return species.withColumn("share", F.col("events") / total).select(
        "model", "day", "species", "events", "share")


def label_vocabulary(events: DataFrame) -> DataFrame:
    recs = distinct_records(events.filter(F.col("label").isNotNull()), ["label", "model_id"])
    raw = recs.groupBy("label", model_norm().alias("model")).agg(F.count(F.lit(1)).alias("n"))
    return (raw.withColumn("species", species_norm("label"))
               .groupBy("species")
               .agg(F.sum("n").alias("events"), F.count_distinct("label").alias("spellings"),
                    F.count_distinct("model").alias("models")))


def drift_psi(events: DataFrame, reference_days: int = 7, bins: int = 10,
              floor_share: float = 0.0001) -> DataFrame:
    """Daily population stability index of each model's confidence against its first days."""
    recs = distinct_records(events.filter(F.col("model_id").isNotNull()
                                          & (F.col("probability") >= 0) & (F.col("probability") <= 1)),
                            ["model_id", "record_ts", "probability"])
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    counts = (recs.groupBy(model_norm().alias("model"), utc_day().alias("day"), b.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("c")))
    days = counts.groupBy("model", "day").agg(F.sum("c").alias("n"))
    day_rank = F.dense_rank().over(Window.partitionBy("model").orderBy("day"))
    days = days.withColumn("_rank", day_rank)
    counts = counts.join(days, ["model", "day"])
    ref = (counts.filter(F.col("_rank") <= reference_days)
                 .groupBy("model", "bin").agg(F.sum("c").alias("rc")))
    ref_total = ref.groupBy("model").agg(F.sum("rc").alias("rn"))
    later_days = days.filter(F.col("_rank") > reference_days).select("model", "day", "n")
    all_bins = later_days.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    cur = counts.filter(F.col("_rank") > reference_days).select("model", "day", "bin", "c")
    full = (all_bins.join(cur, ["model", "day", "bin"], "left")
                    .join(ref, ["model", "bin"], "left")
                    .join(ref_total, "model"))
    cshare = F.coalesce(F.col("c"), F.lit(0)) / F.col("n")
    rshare = F.coalesce(F.col("rc"), F.lit(0)) / F.col("rn")
    cb = F.when(cshare == 0, F.lit(floor_share)).otherwise(cshare)
    rb = F.when(rshare == 0, F.lit(floor_share)).otherwise(rshare)
    return (full.groupBy("model", "day", "n")
                .agg(F.sum((cb - rb) * F.log(cb / rb)).alias("psi"))
                .select("model", "day", "n", "psi"))


# DuckDB statements of the per-model reports (tables as views by name).
ALERT_RATE_BY_MODEL_DAY_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, model_id, record_ts, probability
           FROM score_events)
SELECT lower(trim(model_id)) AS model, CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE coalesce(probability, 0.0) < 0.3) AS alerts,
       count(*) FILTER (WHERE isnan(probability)) AS nan_events,
       count(*) FILTER (WHERE coalesce(probability, 0.0) < 0.3) / count(*) AS alert_rate
FROM r GROUP BY 1, 2
"""

THRESHOLD_SWEEP_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, model_id, probability
           FROM score_events),
t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) AS g(k))
SELECT model_id, threshold, count(*) AS events,
       count(*) FILTER (WHERE coalesce(probability, 0.0) < threshold) AS alerts,
       count(*) FILTER (WHERE coalesce(probability, 0.0) < threshold) / count(*) AS alert_share
FROM r, t GROUP BY model_id, threshold
"""

TOP_DEVICES_BY_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, device_id, record_ts
           FROM score_events
           WHERE coalesce(probability, 0.0) < 0.3 AND device_id IS NOT NULL),
c AS (SELECT CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS day, device_id, count(*) AS alerts
      FROM r GROUP BY 1, 2),
n AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY alerts DESC, device_id) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, device_id, alerts FROM n WHERE rank <= 10
"""

MODEL_COMPARISON_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, model_id,
                  coalesce(probability, 0.0) AS p FROM score_events)
SELECT lower(trim(model_id)) AS model, count(*) AS events,
       count(*) FILTER (WHERE isnan(p)) AS nan_events,
       count(*) FILTER (WHERE p < 0 OR (p > 1 AND NOT isnan(p))) AS out_of_range,
       avg(p) FILTER (WHERE NOT isnan(p)) AS mean_probability,
       stddev_samp(p) FILTER (WHERE NOT isnan(p)) AS stddev_probability,
       min(p) FILTER (WHERE NOT isnan(p)) AS min_probability,
       max(p) FILTER (WHERE NOT isnan(p)) AS max_probability,
       count(*) FILTER (WHERE p < 0.3) / count(*) AS alert_rate
FROM r GROUP BY 1
"""

DAILY_MEAN_SHIFT_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, model_id, record_ts,
                  coalesce(probability, 0.0) AS p FROM score_events WHERE model_id IS NOT NULL),
d AS (SELECT lower(trim(model_id)) AS model, CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS day,
             count(*) AS events, avg(p) AS mean_probability
      FROM r WHERE NOT isnan(p) GROUP BY 1, 2)
SELECT d.model, d.day, d.events, d.mean_probability, y.mean_probability AS previous_mean,
       d.mean_probability - y.mean_probability AS shift
FROM d LEFT JOIN d AS y ON y.model = d.model AND y.day = d.day - INTERVAL 1 DAY
"""

ALERTS_PER_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, epoch_us(record_ts) AS us,
                  device_id, model_id, image_decision, probability FROM score_events)
SELECT coalesce(device_id, 'null') || '-group-' || coalesce(model_id, 'null') || '-group-'
         || coalesce(image_decision, 'null') AS group_key,
       make_timestamp(us // 3600000000 * 3600000000) AS window_start,
       make_timestamp(us // 3600000000 * 3600000000 + 3600000000) AS window_end,
       count(*) AS events, count(*) FILTER (WHERE coalesce(probability, 0.0) < 0.3) AS alerts,
       count(*) FILTER (WHERE coalesce(probability, 0.0) < 0.3) / count(*) AS alert_share
FROM r GROUP BY 1, 2, 3
"""

ALERT_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, device_id, model_id,
                  epoch_us(record_ts) AS us FROM score_events WHERE coalesce(probability, 0.0) < 0.3)
SELECT device_id, make_timestamp(us // 600000000 * 600000000) AS window_start, count(*) AS alerts,
       make_timestamp(min(us)) AS first_alert_ts, make_timestamp(max(us)) AS last_alert_ts,
       count(DISTINCT model_id) AS models
FROM r GROUP BY 1, 2 HAVING count(*) >= 5
"""

FIRST_ALERT_PER_EXPERIMENT_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, experiment_id, device_id,
                  epoch_us(record_ts) AS us, coalesce(probability, 0.0) AS probability
           FROM score_events WHERE coalesce(probability, 0.0) < 0.3 AND experiment_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY us, source_partition, source_offset) AS k,
             count(*) OVER (PARTITION BY experiment_id) AS alerts FROM r)
SELECT experiment_id, make_timestamp(us) AS record_ts, source_partition, source_offset, device_id,
       probability, alerts
FROM n WHERE k = 1
"""

LABEL_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, model_id, record_ts, label
           FROM score_events),
s AS (SELECT lower(trim(model_id)) AS model, CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS day,
             regexp_replace(lower(trim(nfc_normalize(label))), ' ', '_', 'g') AS species
      FROM r),
c AS (SELECT model, day, species, count(*) AS events FROM s GROUP BY 1, 2, 3)
SELECT model, day, species, events, events / sum(events) OVER (PARTITION BY model, day) AS share FROM c
"""

LABEL_VOCABULARY_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, model_id, label
           FROM score_events WHERE label IS NOT NULL)
SELECT regexp_replace(lower(trim(nfc_normalize(label))), ' ', '_', 'g') AS species, count(*) AS events,
       count(DISTINCT label) AS spellings, count(DISTINCT lower(trim(model_id))) AS models
FROM r GROUP BY 1
"""

DRIFT_PSI_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, model_id, record_ts, probability
           FROM score_events WHERE model_id IS NOT NULL AND probability >= 0 AND probability <= 1),
c AS (SELECT lower(trim(model_id)) AS model, CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS day,
             CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS c FROM r GROUP BY 1, 2, 3),
d AS (SELECT model, day, sum(c) AS n FROM c GROUP BY 1, 2),
dr AS (SELECT *, dense_rank() OVER (PARTITION BY model ORDER BY day) AS rk FROM d),
ref AS (SELECT c.model, c.bin, sum(c.c) AS rc FROM c JOIN dr USING (model, day) WHERE dr.rk <= 7 GROUP BY 1, 2),
rt AS (SELECT model, sum(rc) AS rn FROM ref GROUP BY 1),
later AS (SELECT model, day, n, b AS bin FROM dr, range(0, 10) AS g(b) WHERE rk > 7),
x AS (SELECT l.model, l.day, l.n, coalesce(c.c, 0) / l.n AS cs, coalesce(ref.rc, 0) / rt.rn AS rs
      FROM later l LEFT JOIN c ON c.model = l.model AND c.day = l.day AND c.bin = l.bin
      LEFT JOIN ref ON ref.model = l.model AND ref.bin = l.bin JOIN rt ON rt.model = l.model),
y AS (SELECT model, day, n, CASE WHEN cs = 0 THEN 0.0001 ELSE cs END AS cb,
             CASE WHEN rs = 0 THEN 0.0001 ELSE rs END AS rb FROM x)
SELECT model, day, n, sum((cb - rb) * ln(cb / rb)) AS psi FROM y GROUP BY 1, 2, 3
"""
