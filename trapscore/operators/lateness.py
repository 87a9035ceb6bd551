"""The zero-grace late rule, evaluated exactly in batch.

Each topic partition has its own clock: for a record, ``clock_ts`` is the
largest ``record_ts`` among the records of the same partition with a smaller
offset. A record is late when its window has already ended by that clock.
Disorder inside a window that is still open is accepted, and one camera can
close another camera's window in the same partition.

The clock is a running maximum in offset order. Sorting a whole topic
partition in one task would not scale (one partition can hold a third of all
records), so the scan is split: offsets are cut into fixed-size chunks, each
chunk computes its own running maximum in parallel, and a small table of
per-chunk maxima supplies the maximum of all earlier chunks. One shuffle on
(topic, partition, chunk) serves both deduplication and the chunk scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapscore.functions.columns import group_key
from trapscore.functions.windows import check_window_minutes, window_end_of, window_start

# Offsets per chunk of the clock scan: bounds the rows one task sorts.
CHUNK_OFFSETS = 1 << 20

SCOPE = ["source_topic", "source_partition"]


def with_partition_clock(df: DataFrame, chunk_offsets: int = CHUNK_OFFSETS,
                         dedupe: bool = True) -> DataFrame:
    """Add ``clock_ts``: largest earlier ``record_ts`` of the same topic partition.

    ``dedupe`` keeps one row per record identity on the way (copies share an
    offset and would otherwise see each other).
    """
    keys = SCOPE + ["_chunk"]
    with_chunk = df.withColumn("_chunk", F.floor(F.col("source_offset") / F.lit(chunk_offsets)))
    chunked = with_chunk.repartition(*keys)
    if dedupe:
        # Copies agree in every column: a distinct over the rows keeps one per offset.
        chunked = chunked.distinct()
    in_chunk = Window.partitionBy(*keys).orderBy("source_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("_clock_in_chunk", F.max("record_ts").over(in_chunk))

    # Copies cannot change a maximum, so the per-chunk maxima come straight from the
    # input with a map-side partial aggregate: only one row per chunk and task is shuffled.
    chunk_max = (with_chunk.select(*keys, "record_ts")
                 .groupBy(*keys).agg(F.max("record_ts").alias("_chunk_max")))
    earlier = Window.partitionBy(*SCOPE).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunk_max.select(*keys, F.max("_chunk_max").over(earlier).alias("_clock_before"))

    return (scanned.join(before, keys, "left")
                   .withColumn("clock_ts", F.greatest("_clock_in_chunk", "_clock_before"))
                   .drop("_chunk", "_clock_in_chunk", "_clock_before"))


def late_flag(window_minutes: int):
    """True when the record's window ended at or before its partition clock."""
    check_window_minutes(window_minutes)
    return (F.col("clock_ts").isNotNull()
            & (window_end_of("record_ts", window_minutes) <= F.col("clock_ts")))


def mark_late(df: DataFrame, window_minutes: int = 1, chunk_offsets: int = CHUNK_OFFSETS,
              dedupe: bool = True) -> DataFrame:
    """Add ``clock_ts`` and a boolean ``is_late`` for the window width."""
    return (with_partition_clock(df, chunk_offsets, dedupe)
            .withColumn("is_late", late_flag(window_minutes)))


def drop_late(df: DataFrame, window_minutes: int = 1, chunk_offsets: int = CHUNK_OFFSETS,
              dedupe: bool = True) -> DataFrame:
    """Keep the records the late rule accepts."""
    return (mark_late(df, window_minutes, chunk_offsets, dedupe)
            .filter(~F.col("is_late")).drop("is_late", "clock_ts"))


def late_records(events: DataFrame, window_minutes: int = 1,
                 chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """The records the late rule drops, with their window, clock and group key."""
    cols = ["source_topic", "source_partition", "source_offset", "record_ts",
            "device_id", "model_id", "image_decision"]
    marked = mark_late(events.select(*cols), window_minutes, chunk_offsets)
    return (marked.filter("is_late")
                  .select("source_topic", "source_partition", "source_offset", "record_ts",
                          window_start("record_ts", window_minutes).alias("window_start"),
                          "clock_ts", group_key().alias("group_key")))


def late_rate_by_partition(events: DataFrame, window_minutes: int = 1,
                           chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Per topic partition and hour: records, late records and how late they were."""
    from trapscore.functions.columns import hour_of, seconds_between
    marked = mark_late(events.select("source_topic", "source_partition", "source_offset",
                                     "record_ts"), window_minutes, chunk_offsets)
    lateness = F.when(F.col("is_late"), seconds_between("clock_ts", "record_ts"))
    return (marked.groupBy("source_partition", hour_of("record_ts").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.count_if("is_late").alias("late"),
                       F.max(lateness).alias("max_lateness_s"))
                  .withColumn("late_share", F.col("late") / F.col("records"))
                  .select("source_partition", "hour", "records", "late", "late_share",
                          "max_lateness_s"))
