"""Open summary windows of a stream, and the clocks of its topic partitions.

Each micro-batch adds its records to the windows that are still open. What is kept
between batches is a versioned table of windows; its version file also holds, per topic
partition, the largest record time so far (the partition's clock) and the last offset. A
batch that runs again finds its version and changes nothing.

* Late rule: a record is dropped when its partition's clock has passed the end of its window. The
  clock before each record is a running maximum over chunks of offsets, so that the
  records of one busy partition are spread over several tasks.
* Copies of records, also from earlier batches, are recognised by their offset.
* Expiry: once the clocks of all partitions have passed the end of a window, nothing can
  add to it, and it leaves the table. A partition that lags by days keeps its windows
  open so long. This takes the number of partitions; without it, all windows stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.functions.columns import MICROS_PER_DAY, exact_sums, exact_total, prob_or_zero, utc_day
from trapscore.functions.windows import check_window_minutes, window_end, window_start
from trapscore.operators.lateness import SCOPE, late_flag, with_partition_clock
from trapscore.operators.summaries import arrival_order, keyed_windows, last_attribute_values
from trapscore.schemas import SUMMARY_COLUMNS
from trapscore.versioned import Version, VersionedTable

#: Columns that the window jobs need of an event.
WINDOW_INPUT = ["source_topic", "source_partition", "source_offset", "record_ts",
                "device_id", "model_id", "image_decision", "experiment_id", "probability"]
#: Offsets of a partition whose order one task works out within a micro-batch.
CHUNK_OFFSETS = 1 << 17

_CLOCKS = "source_topic string, source_partition int, last_us long, last_offset long"
_WINDOWS = ("group_key string, window_start timestamp, event_count long, sum_high long, sum_low long, sum_rest double, "
            "arrival struct<source_offset: long, source_partition: int>, "
            "last struct<experiment_id: string, device_id: string, image_decision: string>, batch long")


def _clocks_of(version: Version) -> list[list]:
    return version.notes.get("clocks", [])


def low_clock(clocks: list[list], partitions: int | None) -> int | None:
    """Microseconds up to which all partitions have come; none until each has sent a record."""
    return min(c[2] for c in clocks) if partitions and len(clocks) >= partitions else None


def clock_table(spark: SparkSession, clocks: list[list]) -> DataFrame:
    """One row per topic partition: its clock and last offset."""
    return spark.createDataFrame([tuple(c) for c in clocks], _CLOCKS)


def fresh_records(rows: DataFrame, clocks: list[list], passed: int | None, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """The records that earlier batches haven't had, each once, with ``clock_ts``.

    A partition that first appears after windows have expired starts with the clock ``passed``.
    """
    # One row per topic partition, however much data there is.
    known = F.broadcast(clock_table(rows.sparkSession, clocks))
    earlier = F.timestamp_micros(F.greatest("last_us", F.lit(passed).cast("long")))
    return (with_partition_clock(rows, chunk_offsets).join(known, SCOPE, "left")
            .filter(F.col("last_offset").isNull() | (F.col("source_offset") > F.col("last_offset")))
            .withColumn("clock_ts", F.greatest("clock_ts", earlier)).drop("last_us", "last_offset"))


def _progress(rows: DataFrame, clocks: list[list], window_minutes: int = 1) -> tuple[list[list], set[str]]:
    """The clocks after a batch, and the days of the windows that hold its records."""
    merged = {(c[0], c[1]): c for c in clocks}
    days: set[str] = set()
    for topic, part, us, offset, found in rows.groupBy(*SCOPE).agg(
            F.max(F.unix_micros("record_ts")), F.max("source_offset"), F.collect_set(utc_day(window_start("record_ts", window_minutes)))).collect():
        old = merged.get((topic, part), [topic, part, us, offset])
        merged[topic, part] = [topic, part, max(us, old[2]), max(offset, old[3])]
        days |= set(map(str, found))
    return sorted(merged.values()), days


@dataclass
class WindowJob:
    """The windows of one summary job, stored under ``path``."""

    spark: SparkSession
    path: str
    window_minutes: int = 1
    partitions: int | None = None
    chunk_offsets: int = CHUNK_OFFSETS

    def __post_init__(self):
        check_window_minutes(self.window_minutes)
        self.table = VersionedTable(self.spark, self.path, _WINDOWS)

    def add(self, events: DataFrame, batch_id: int) -> Version:
        """Add a micro-batch of decoded events to the windows."""
        before = self.table.latest()
        if before.writers.get("", -1) >= batch_id:
            return before
        rows = events.select(*WINDOW_INPUT).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clocks, days = _progress(rows, _clocks_of(before), self.window_minutes)
            passed = before.notes.get("low")
            accepted = keyed_windows(fresh_records(rows, _clocks_of(before), passed, self.chunk_offsets)
                                     .filter(~late_flag(self.window_minutes)), self.window_minutes)
            added = accepted.groupBy("group_key", "window_start").agg(
                F.count(F.lit(1)).alias("event_count"), *[s.alias(n) for n, s in exact_sums(prob_or_zero()).items()],
                F.max(arrival_order()).alias("arrival"), F.max_by(last_attribute_values(), arrival_order()).alias("last"),
                F.lit(batch_id).cast("long").alias("batch"))
            stored = self.table.rows(before, days).filter(~self._ended(passed))
            merged = stored.unionByName(added).groupBy("group_key", "window_start").agg(
                *[F.sum(c).alias(c) for c in ("event_count", "sum_high", "sum_low", "sum_rest")],
                F.max("arrival").alias("arrival"), F.max_by("last", "arrival").alias("last"), F.max("batch").alias("batch"))
            return self.table.replace(before, merged, days, batch_id=batch_id, dropped=self._past_days(before, passed),
                                      notes={"clocks": clocks, "low": low_clock(clocks, self.partitions), "passed": passed})
        finally:
            rows.unpersist()

    def _ended(self, us: int | None) -> Column:
        return F.coalesce(window_end("window_start", self.window_minutes) <= F.timestamp_micros(F.lit(us).cast("long")), F.lit(False))

    def _past_days(self, version: Version, passed: int | None) -> set[str]:
        """Days of which every window has ended."""
        if passed is None:
            return set()
        span = MICROS_PER_DAY + self.window_minutes * 60_000_000
        epoch = dt.datetime(1970, 1, 1)
        return {d for d in version.days if (dt.datetime.fromisoformat(d) - epoch) // dt.timedelta(microseconds=1) + span <= passed}

    def summaries(self, windows: DataFrame) -> DataFrame:
        return windows.select("group_key", "last.*", "window_start", window_end("window_start", self.window_minutes).alias("window_end"),
                              (exact_total() / F.col("event_count")).alias("average_probability"), "event_count").select(*SUMMARY_COLUMNS)

    def changed(self, version: Version, batch_id: int) -> DataFrame:
        """Summaries of the windows that a micro-batch has changed."""
        return self.summaries(self.table.rows(version, version.changed_days()).filter(F.col("batch") == batch_id))

    def closed(self, version: Version) -> DataFrame:
        """Summaries of the windows to which, since this version, nothing can be added any more."""
        return self.between(version, version.notes["passed"], version.notes["low"])

    def between(self, version: Version, after: int | None, to: int | None) -> DataFrame:
        """Summaries of the windows that end after one clock and not after another."""
        return self.summaries(self.table.rows(version).filter(self._ended(to) & ~self._ended(after)))


@dataclass
class ClockJob:
    """The partition clocks of a job that keeps no windows, stored under ``path``."""

    spark: SparkSession
    path: str

    @contextmanager
    def fresh(self, events: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """The records of a micro-batch that earlier ones haven't had, with ``clock_ts``.

        The clocks move on when the block ends without an error. A batch that is run again
        sees the clocks that it saw at first.
        """
        table = VersionedTable(self.spark, self.path, _WINDOWS)
        version = table.latest()
        repeated = version.writers.get("", -1) >= batch_id
        clocks = version.notes["before"] if repeated else _clocks_of(version)
        rows = events.select(*WINDOW_INPUT).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield fresh_records(rows, clocks, None)
            if not repeated:
                table.replace(version, table.rows(version), set(), batch_id=batch_id,
                              notes={"clocks": _progress(rows, clocks)[0], "before": clocks})
        finally:
            rows.unpersist()


def partition_progress(spark: SparkSession, path: str) -> DataFrame:
    """Where a stopped job stands: each topic partition's clock and next unread offset."""
    clocks = clock_table(spark, _clocks_of(VersionedTable(spark, path, _WINDOWS).latest()))
    return clocks.select(*SCOPE, F.timestamp_micros("last_us").alias("clock_ts"), (F.col("last_offset") + 1).alias("next_offset"))


def open_windows(spark: SparkSession, path: str, window_minutes: int = 1) -> DataFrame:
    """The windows that a stopped job would go on with, and for how many partitions each waits.

    A window is open while the clock of any partition lies before its end. Looking changes
    nothing in the stored state.
    """
    job = WindowJob(spark, path, window_minutes)
    version = job.table.latest()
    clocks = F.array(*[F.lit(c[2]).cast("long") for c in _clocks_of(version)]).cast("array<long>")
    end = F.unix_micros("window_end")
    return (job.summaries(job.table.rows(version)).withColumn("waiting_for", F.size(F.filter(clocks, lambda c: c < end)).cast("long"))
               .filter("waiting_for > 0")
               .select("group_key", "window_start", "window_end", "event_count", "average_probability", "waiting_for"))
