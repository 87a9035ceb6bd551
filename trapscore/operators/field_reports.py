"""Reports for the people who run the cameras: species, model changes, images to rescue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapscore.functions.columns import (
    MICROS_PER_MINUTE, device_norm, model_norm, prob_or_zero, text_norm, utc_day,
)
from trapscore.functions.labels import species_norm
from trapscore.operators.alerts import DEFAULT_THRESHOLD, check_threshold, is_alert
from trapscore.operators.annotations import annotation_consensus
from trapscore.operators.records import distinct_records
from trapscore.operators.scores import parse_payload_time

EMPTY = "empty"


def species_detection_rates(events: DataFrame, devices: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Independent detections per 100 camera-days for each site and species.

    Events of one species at one camera belong to one detection while less than
    ``gap_minutes`` lie between them. A time slot as wide as the gap can only begin
    a detection with its first event, so events are reduced to the first and last
    time per slot before anything is ordered.
    """
    if gap_minutes <= 0:
        raise ValueError(f"gap_minutes must be positive, got {gap_minutes!r}")
    gap = int(gap_minutes * MICROS_PER_MINUTE)
    us = F.unix_micros("record_ts")
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    by_label = (events.filter(F.col("device_id").isNotNull() & F.col("label").isNotNull())
                      .groupBy(device_norm().alias("device"), utc_day().alias("day"),
                               F.floor(us / F.lit(gap)).alias("slot"), "label")
                      .agg(F.min(us).alias("first"), F.max(us).alias("last")))
    seen = (by_label.withColumn("species", species_norm("label"))
                    .groupBy("device", "day", "slot", "species").agg(*bounds)
                    .filter(F.col("species") != EMPTY))

    first_day = events.select(utc_day(F.min("record_ts"))).scalar()
    last_day = events.select(utc_day(F.max("record_ts"))).scalar()
    cameras = devices.select("device_id", "site_id", device_norm().alias("device"),
                             F.greatest(first_day, utc_day("installed_at")).alias("from_day"),
                             F.least(last_day, utc_day("retired_at")).alias("to_day"))
    days = F.greatest(F.date_diff("to_day", "from_day") + 1, F.lit(0))
    effort = cameras.groupBy("site_id").agg(F.sum(days).alias("camera_days"))

    order = Window.partitionBy("device_id", "species").orderBy("first")
    previous = F.lag("last").over(order)
    starts = (seen.join(cameras, "device").filter(F.col("day").between(F.col("from_day"), F.col("to_day")))
                  .withColumn("starts", previous.isNull() | (F.col("first") - previous >= gap))
                  .filter("starts"))
    return (starts.groupBy("site_id", "species", "device_id").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("site_id", "species")
                  .agg(F.sum("n").alias("detections"), F.count(F.lit(1)).alias("cameras"))
                  .join(effort, "site_id")
                  .select("site_id", "species", "detections", "cameras", "camera_days",
                          (F.lit(100.0) * F.col("detections") / F.col("camera_days")).alias("rate")))


def model_switch_effect(events: DataFrame, experiments: DataFrame,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Paired change in confidence and alert rate where a camera went from one model to another.

    Successive experiments of one camera are compared, so differences between sites
    cancel out. Every switch weighs the same, however many images it saw.
    """
    check_threshold(threshold)
    p = prob_or_zero()
    measured = (distinct_records(events.filter(F.col("experiment_id").isNotNull()), ["experiment_id", "probability"])
                .groupBy("experiment_id")
                .agg(F.avg(F.when(~F.isnan(p), p)).alias("mean"),
                     (F.count_if(is_alert(threshold)) / F.count(F.lit(1))).alias("alert_rate")))
    runs = (experiments.select("experiment_id", "started_at", device_norm().alias("device"),
                               model_norm().alias("model"))
                       .join(measured, "experiment_id", "left"))
    before = F.lag(F.struct("model", "mean", "alert_rate")).over(
        Window.partitionBy("device").orderBy("started_at", "experiment_id"))
    switches = (runs.withColumn("before", before)
                    .filter((F.col("before.model") != F.col("model"))
                            & F.col("before.mean").isNotNull() & F.col("mean").isNotNull()))
    change = F.col("mean") - F.col("before.mean")
    return (switches.groupBy(F.col("before.model").alias("old_model"), F.col("model").alias("new_model"))
                    .agg(F.count(F.lit(1)).alias("switches"), F.avg("before.mean").alias("mean_before"),
                         F.avg("mean").alias("mean_after"), F.avg(change).alias("mean_change"),
                         (F.stddev_samp(change) / F.sqrt(F.count(F.lit(1)))).alias("change_error"),
                         F.avg(F.col("alert_rate") - F.col("before.alert_rate")).alias("alert_rate_change")))


def wrongly_deleted_images(events: DataFrame, annotations: DataFrame) -> DataFrame:
    """Images marked for deletion in which people saw an animal, and when they will be gone.

    The camera, image name and label come from the first event that deletes the image.
    """
    seen = (annotation_consensus(annotations).filter(F.col("consensus") != EMPTY)
            .select("UUID", "consensus", "votes"))
    first = F.min_by(F.struct("device_id", "image_name", "label"),
                     F.struct("source_topic", "source_partition", "source_offset"))
    deleted = (events.filter(F.col("UUID").isNotNull() & (text_norm("image_decision") == "deleted"))
                     .groupBy(F.upper("UUID").alias("UUID"))
                     .agg(F.min(parse_payload_time("image_store_delete_time")).alias("delete_at"),
                          first.alias("event")))
    return deleted.join(seen, "UUID").select("UUID", "consensus", "votes", "delete_at", "event.device_id",
                                             "event.image_name", "event.label")
