"""Streaming window summaries.

Each trigger decodes its records, applies the late rule per topic partition, adds the
accepted records to the open windows (``trapscore.streaming.windows``) and hands the windows that
changed to a sink. A restart goes on with the open windows and clocks of the checkpoint.

``partitions``, the number of topic partitions, lets windows leave the state once all
partitions have passed their end. Results are the same without it, but then all
windows are kept.

Sinks are written per trigger into a folder named by the batch id and overwritten on
retry, or merged into a keyed table in atomic versions, so a repeated batch leaves the
output unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.functions.columns import exact_sums, exact_total, group_key, prob_or_zero
from trapscore.functions.windows import check_window_minutes, window_start
from trapscore.operators import decode
from trapscore.operators.lateness import late_flag
from trapscore.operators.summaries import BUILD_SUMMARIES_SQL as _BUILD_SUMMARIES_SQL
from trapscore.operators.summaries import LATE_RECORDS_SQL, arrival_order, last_attribute_values
from trapscore.operators.summary_export import encode_summaries
from trapscore.schemas import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from trapscore.sinks import triggered, write_messages
from trapscore.streaming.windows import WINDOW_INPUT, ClockJob, WindowJob
from trapscore.versioned import VersionedTable

_SUMMARY_MESSAGE = ("device_id string, experiment_id string, image_decision string, window_start timestamp, "
                    "window_end timestamp, average_probability double, event_count long")


def decoded_stream(records: DataFrame, decode_partitions: int | None = None) -> DataFrame:
    """Valid events of a raw record stream (copies still present).

    ``decode_partitions`` spreads each micro-batch round-robin before the
    CPU-heavy decode, for sources with fewer partitions than cores (a Kafka
    source can use its ``minPartitions`` option instead).
    """
    if decode_partitions:
        records = records.repartition(decode_partitions)
    return decode.decode_events(decode.record_view(records))


def watermark_summaries(events: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Running summaries under a zero-delay global event-time watermark instead of the late rule."""
    check_window_minutes(window_minutes)
    keyed = (events.select(*WINDOW_INPUT).withWatermark("record_ts", "0 seconds").withColumn("group_key", group_key()))
    agg = (keyed.groupBy("group_key", F.window("record_ts", f"{window_minutes} minutes").alias("_w"))
                .agg(F.count(F.lit(1)).alias("event_count"), *[s.alias(n) for n, s in exact_sums(prob_or_zero()).items()],
                     F.max_by(last_attribute_values(), arrival_order()).alias("_last")))
    return agg.select("group_key", "_last.*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      (exact_total() / F.col("event_count")).alias("average_probability"), "event_count").select(*SUMMARY_COLUMNS)


def _start(events: DataFrame, checkpoint: str, window_minutes: int, partitions: int | None, available_now: bool,
           processing_time: str | None, emit: Callable[[DataFrame, int], None]):
    """Run the window job on a stream of decoded events; ``emit`` gets the changed summaries of each trigger."""
    job = WindowJob(events.sparkSession, f"{checkpoint}/windows", window_minutes, partitions)

    def advance(batch: DataFrame, batch_id: int) -> None:
        emit(job.changed(job.add(batch, batch_id), batch_id), batch_id)

    writer = events.select(*WINDOW_INPUT).writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
    return triggered(writer, available_now, processing_time).start()


def _write_updates(folder: str) -> Callable[[DataFrame, int], None]:
    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{folder}/updates/batch_id={batch_id}")
        encode_summaries(updates).write.mode("overwrite").json(f"{folder}/messages/batch_id={batch_id}")
    return write


def start_summary_stream(records: DataFrame, sink: str, checkpoint: str, window_minutes: int = 1,
                         late: str = "drop", partitions: int | None = None,
                         available_now: bool = True, processing_time: str | None = None,
                         decoded: bool = False, decode_partitions: int | None = None):
    """Start the streaming summary job over a raw record stream.

    Each trigger writes the changed summaries as typed rows and as keyed JSON
    messages under ``sink``. ``decoded=True`` takes an event stream instead of raw
    records. ``late="watermark"`` uses Spark's global watermark instead of the late rule.
    """
    events = records if decoded else decoded_stream(records, decode_partitions)
    if late == "drop":
        return _start(events, checkpoint, window_minutes, partitions, available_now, processing_time, _write_updates(sink))
    if late != "watermark":
        raise ValueError(f"late must be 'drop' or 'watermark', got {late!r}")
    write = _write_updates(sink)
    # Both writes read the same updates: keep them so the batch is computed once.
    writer = (watermark_summaries(events, window_minutes).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: write(batch.persist(), batch_id)))
    return triggered(writer, available_now, processing_time).start()


def start_publishing_summaries(records: DataFrame, checkpoint: str, sink: str | None = None,
                               kafka_brokers: str | None = None, topic: str | None = None,
                               window_minutes: int = 1, partitions: int | None = None, available_now: bool = True,
                               processing_time: str | None = None, decode_partitions: int | None = None):
    """Publish every changed window summary as a keyed JSON message.

    Messages go to a Kafka topic, or to one folder per trigger under ``sink``. A
    trigger sends one message per changed key and window, so consumers that keep the
    latest one always hold the current summary.
    """
    def publish(updates: DataFrame, batch_id: int) -> None:
        target = f"{sink}/batch_id={batch_id}" if sink else None
        write_messages(encode_summaries(updates), target, kafka_brokers, topic)

    return _start(decoded_stream(records, decode_partitions), checkpoint, window_minutes, partitions, available_now,
                  processing_time, publish)


def published_summaries(spark: SparkSession, sink: str) -> DataFrame:
    """The last message of each key and window in a folder of summary messages."""
    messages = (spark.read.schema("key string, value string, batch_id long").json(sink)
                     .select("key", "batch_id", F.from_json("value", _SUMMARY_MESSAGE).alias("m")))
    return (messages.groupBy("key", F.col("m.window_start").alias("window_start"))
                    .agg(F.max_by("m", "batch_id").alias("m"))
                    .select("key", "m.device_id", "m.experiment_id", "m.image_decision", "window_start",
                            "m.window_end", "m.average_probability", "m.event_count"))


def latest_summaries(spark: SparkSession, sink: str) -> DataFrame:
    """The latest update per group key and window written to a summary sink."""
    updates = spark.read.parquet(f"{sink}/updates")
    latest = F.max_by(F.struct(*[c for c in SUMMARY_COLUMNS if c not in ("group_key", "window_start")]),
                      "batch_id")
    return (updates.groupBy("group_key", "window_start").agg(latest.alias("_l"))
                   .select("group_key", "_l.device_id", "_l.experiment_id", "_l.image_decision",
                           "window_start", "_l.window_end", "_l.average_probability", "_l.event_count"))


def start_late_side_output(events: DataFrame, sink: str, checkpoint: str, window_minutes: int = 1,
                           available_now: bool = True, processing_time: str | None = None):
    """Append the records the late rule drops to a side table instead of losing them.

    Runs beside the summary job on the same event stream; both apply the same
    deterministic per-partition rule, so late rows plus summarised rows add up
    to all records. Each trigger writes one folder, overwritten on retry.
    """
    check_window_minutes(window_minutes)
    clocks = ClockJob(events.sparkSession, f"{checkpoint}/clocks")

    def write(batch: DataFrame, batch_id: int) -> None:
        with clocks.fresh(batch, batch_id) as fresh:
            late = fresh.filter(late_flag(window_minutes)).select(
                "source_topic", "source_partition", "source_offset", "record_ts",
                window_start("record_ts", window_minutes).alias("window_start"), "clock_ts", group_key().alias("group_key"))
            late.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = events.select(*WINDOW_INPUT).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return triggered(writer, available_now, processing_time).start()


def start_upsert_summaries(records: DataFrame, table: str, checkpoint: str, window_minutes: int = 1,
                           partitions: int | None = None, available_now: bool = True,
                           processing_time: str | None = None, decode_partitions: int | None = None):
    """Merge each trigger's summary updates into a keyed table (update or insert).

    The table changes in atomic versions: a job that is killed at any point and run again
    leaves the same rows. Only the window days a trigger touches are rewritten.
    """
    def merge(updates: DataFrame, batch_id: int) -> None:
        upserted(updates.sparkSession, table).upsert(updates, ["group_key", "window_start"], checkpoint, batch_id)

    return _start(decoded_stream(records, decode_partitions), checkpoint, window_minutes, partitions, available_now,
                  processing_time, merge)


def upserted(spark: SparkSession, table: str) -> VersionedTable:
    """The keyed summary table; ``rows()`` reads its newest version."""
    return VersionedTable(spark, table, SUMMARY_SCHEMA)


# DuckDB statements of what the streaming jobs hold after the whole input (tables as views).
LATE_SIDE_OUTPUT_SQL = LATE_RECORDS_SQL

FINAL_ONLY_SUMMARIES_SQL = (
    "SELECT * FROM (" + _BUILD_SUMMARIES_SQL + ") AS s "
    "WHERE epoch_us(window_end) <= (SELECT max(epoch_us(record_ts)) FROM score_events)")
