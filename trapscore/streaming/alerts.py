"""Streaming alert jobs: one alert per image, running totals, silence watchdog."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.functions.columns import MICROS_PER_MINUTE, device_norm, seconds_between
from trapscore.operators import decode
from trapscore.operators.alerts import DEFAULT_THRESHOLD, build_alerts, check_threshold, encode_alerts, is_alert
from trapscore.schemas import RECORD_COLUMNS
from trapscore.sinks import triggered, write_messages
from trapscore.streaming.partition_order import once_each


_ALERT_MESSAGE = ("priority string, description string, source_topic string, experiment_id string, "
                  "timestamp long, event_data struct<UUID: string, probability: double>")


def start_alert_stream(records: DataFrame, sink: str | None, checkpoint: str,
                       threshold: float = DEFAULT_THRESHOLD, audit: str | None = None,
                       quarantine: str | None = None, exclude_decision: str | None = None,
                       kafka_brokers: str | None = None, topic: str | None = None,
                       available_now: bool = True, processing_time: str | None = None):
    """The alert job on a raw record stream.

    Each trigger classifies its records once. When ``audit`` is given, every
    record is first appended to the audit table with its outcome; ``quarantine``
    takes the invalid records with their bytes and a reason. Then the alerts of
    the valid records are written as keyed JSON messages to a folder per batch
    (overwritten on retry) or published to a Kafka topic. The alert time is the
    trigger's processing time.
    """
    check_threshold(threshold)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = decode.classify_records(decode.record_view(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if audit:
                outcome = (F.when(F.col("reason") == decode.REASON_NULL_LITERAL, F.lit("null"))
                            .when(F.col("valid"), F.lit("decoded")).otherwise(F.lit("invalid")))
                (classified.select("source_topic", "source_partition", "source_offset", "record_ts",
                                   outcome.alias("outcome"), "reason")
                           .write.mode("overwrite").parquet(f"{audit}/batch_id={batch_id}"))
            if quarantine:
                (classified.filter(F.col("invalid") & (F.col("reason") != decode.REASON_NULL_LITERAL))
                           .select(*RECORD_COLUMNS, "reason")
                           .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
            events = decode.valid_events(classified)
            messages = encode_alerts(build_alerts(events, threshold, exclude=exclude_decision))
            target = f"{sink}/batch_id={batch_id}" if sink else None
            write_messages(messages, target, kafka_brokers, topic)
        finally:
            classified.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return triggered(writer, available_now, processing_time).start()


def published_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts in a folder of messages, one row per alerting record."""
    messages = (spark.read.schema("source_partition int, source_offset long, key string, value string").json(sink)
                     .withColumn("m", F.from_json("value", _ALERT_MESSAGE)))
    return (messages.select("m.source_topic", "source_partition", "source_offset", "key", "m.priority",
                            "m.description", "m.experiment_id", "m.timestamp", "m.event_data.UUID",
                            "m.event_data.probability")
                    .dropDuplicates(["source_topic", "source_partition", "source_offset"]))


def alert_once_per_image(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts with redeliveries suppressed: at most one alert per UUID, ever. For output mode "update".

    State is one row per alerted UUID (in the checkpoint, so it survives restarts). All rows
    of a trigger share its time, so an image is new as long as its first and last trigger are
    the same; within a trigger the earliest (partition, offset) wins.
    """
    alerts = events.filter(is_alert(threshold) & F.col("UUID").isNotNull()).select(
        "UUID", F.struct("source_partition", "source_offset", "source_topic").alias("alert"),
        F.current_timestamp().alias("trigger"))
    images = alerts.groupBy("UUID").agg(F.min("alert").alias("alert"), F.min("trigger").alias("first_trigger"),
                                        F.max("trigger").alias("last_trigger"))
    return (images.filter(F.col("first_trigger") == F.col("last_trigger"))
                  .select("UUID", "alert.source_topic", "alert.source_partition", "alert.source_offset"))


def start_alert_dedup(events: DataFrame, sink: str, checkpoint: str,
                      threshold: float = DEFAULT_THRESHOLD, available_now: bool = True):
    """Append the first alert of each image to ``sink``, a folder per trigger (overwritten on retry)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    writer = (alert_once_per_image(events, threshold).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return triggered(writer, available_now).start()


def running_totals(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Events, alerts and latest record time per camera since the stream began.

    Copies of a record are dropped by the last offset of each chunk of a partition
    instead of every identity.
    """
    records = once_each(events.select("source_topic", "source_partition", "source_offset", "record_ts",
                                      device_norm().alias("device"), is_alert(threshold).alias("alerted")))
    return (records.groupBy("device")
                   .agg(F.count(F.lit(1)).alias("events"), F.count_if("alerted").alias("alerts"),
                        F.max("record_ts").alias("last_ts")))


def start_running_totals(events: DataFrame, table: str, checkpoint: str,
                         threshold: float = DEFAULT_THRESHOLD, available_now: bool = True):
    """Rewrite the totals table after each trigger (one row per camera)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    writer = (running_totals(events, threshold).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_heartbeat(events: DataFrame, table: str, checkpoint: str, silence_minutes: int = 60,
                    available_now: bool = True):
    """Watchdog: after each trigger, the table lists cameras silent longer than the limit.

    Per-camera state is the latest record time (kept in the checkpoint). Each
    trigger recomputes the silent set against the largest record time seen,
    so a camera appears when it turns silent and leaves when it reports again.
    """
    # Records without a camera id still move the clock, so they stay in the aggregate
    # (as the null group) and are left out of the output only.
    last = events.groupBy(device_norm().alias("device")).agg(F.max("record_ts").alias("last_ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        silent = silent_devices(batch, silence_minutes)
        silent.write.mode("overwrite").parquet(table)
    writer = (last.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def silent_devices(last_seen: DataFrame, silence_minutes: int = 60) -> DataFrame:
    """Cameras whose latest record is more than the limit before the latest record of all."""
    now = last_seen.select(F.max("last_ts")).scalar()
    j = last_seen.withColumn("_now", now).filter(F.col("device").isNotNull())
    return (j.filter(F.unix_micros("_now") - F.unix_micros("last_ts") > F.lit(silence_minutes * MICROS_PER_MINUTE))
             .select("device", "last_ts", (seconds_between("_now", "last_ts") / 60.0).alias("silent_minutes")))


# DuckDB statements of what the streaming jobs hold after the whole input (tables as views).
RUNNING_ALERT_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, device_id, record_ts, probability
           FROM score_events)
SELECT lower(trim(device_id)) AS device, count(*) AS events,
       count(*) FILTER (WHERE coalesce(probability, 0.0) < 0.3) AS alerts,
       make_timestamp(max(epoch_us(record_ts))) AS last_ts
FROM r GROUP BY 1
"""

DEVICE_HEARTBEAT_SQL = """
WITH n AS (SELECT max(epoch_us(record_ts)) AS now FROM score_events),
d AS (SELECT lower(trim(device_id)) AS device, max(epoch_us(record_ts)) AS last_us
      FROM score_events WHERE device_id IS NOT NULL GROUP BY 1)
SELECT device, make_timestamp(last_us) AS last_ts, (now - last_us) / 60000000.0 AS silent_minutes
FROM d, n WHERE now - last_us > CAST(3600000000 AS BIGINT)
"""
