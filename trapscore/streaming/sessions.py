"""Streaming activity sessions per camera, with the same result as the batch job.

A camera's sessions are maximal runs of records whose consecutive record
times are less than ``gap_minutes`` apart. Records can arrive out of order,
so a late record may extend a session or bridge two into one. Each camera's
sessions are kept as state (start, last, count, probability sum and count of
non-NaN values) by ``applyInPandasWithState``; every trigger merges the new
records in and appends a changelog: the sessions that changed, and deletions
of sessions that were absorbed into another. Rows carry a per-camera version,
so the latest row per (camera, session start) is the current session, and
deleted ones drop out. Copies of a record (same topic, partition and offset,
hence the same record time) are removed first by a streaming deduplication
that forgets identities once the event-time watermark, ``retention`` behind
the newest record, has passed them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from trapscore.functions.columns import MICROS_PER_MINUTE, device_norm, prob_or_zero

DEFAULT_RETENTION = "1 day"

STATE_SCHEMA = ("version long, starts array<long>, lasts array<long>, events array<long>, "
                "sums array<double>, counted array<long>")

CHANGE_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("start_us", T.LongType()),
    T.StructField("last_us", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("p_sum", T.DoubleType()),
    T.StructField("p_count", T.LongType()),
])


def _sessionize(gap_us: int):
    def update(key, batches, state):
        device = key[0]
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        new = pd.concat(frames, ignore_index=True)
        if state.exists:
            version, starts, lasts, events, sums, counted = state.get
            old = pd.DataFrame({"start": list(starts), "last": list(lasts), "events": list(events),
                                "sum": list(sums), "n": list(counted), "fresh": False})
        else:
            version = 0
            old = pd.DataFrame({"start": [], "last": [], "events": [], "sum": [], "n": [], "fresh": []})
        p = new["p"].to_numpy(dtype="float64")
        ok = ~new["p_nan"].to_numpy(dtype=bool)
        points = pd.DataFrame({"start": new["us"].astype("int64"), "last": new["us"].astype("int64"),
                               "events": 1, "sum": np.where(ok, p, 0.0), "n": ok.astype("int64"),
                               "fresh": True})
        allv = pd.concat([old, points], ignore_index=True).sort_values(["start", "last"], kind="stable")
        starts = allv["start"].to_numpy(dtype="int64")
        lasts = allv["last"].to_numpy(dtype="int64")
        reach = np.maximum.accumulate(lasts)
        breaks = np.ones(len(starts), dtype=bool)
        breaks[1:] = starts[1:] - reach[:-1] >= gap_us
        allv = allv.assign(sid=np.cumsum(breaks))
        merged = allv.groupby("sid", sort=True).agg(
            start=("start", "min"), last=("last", "max"), events=("events", "sum"),
            sum=("sum", "sum"), n=("n", "sum"), fresh=("fresh", "any"))
        version += 1
        changed = merged[merged["fresh"]]
        upserts = pd.DataFrame({"device": device, "version": version, "op": "upsert",
                                "start_us": changed["start"].astype("int64"),
                                "last_us": changed["last"].astype("int64"),
                                "events": changed["events"].astype("int64"),
                                "p_sum": changed["sum"].astype("float64"),
                                "p_count": changed["n"].astype("int64")})
        # Stored sessions absorbed into a session that now starts elsewhere are deleted.
        absorbed = allv[(~allv["fresh"].astype(bool))
                        & (allv["start"].to_numpy() != merged.loc[allv["sid"], "start"].to_numpy())]
        deletes = pd.DataFrame({"device": device, "version": version, "op": "delete",
                                "start_us": absorbed["start"].astype("int64"),
                                "last_us": None, "events": None, "p_sum": None, "p_count": None})
        out = pd.concat([upserts, deletes], ignore_index=True)
        state.update((version, merged["start"].astype("int64").tolist(), merged["last"].astype("int64").tolist(),
                      merged["events"].astype("int64").tolist(), merged["sum"].astype("float64").tolist(),
                      merged["n"].astype("int64").tolist()))
        if len(out):
            yield out[[f.name for f in CHANGE_SCHEMA.fields]]
    return update


def session_changes(events: DataFrame, gap_minutes: int = 10,
                    retention: str = DEFAULT_RETENTION) -> DataFrame:
    """Changelog of per-camera sessions for an event stream."""
    cols = ["source_topic", "source_partition", "source_offset", "record_ts", "device_id", "probability"]
    unique = (events.filter(F.col("device_id").isNotNull()).select(*cols)
                    .withWatermark("record_ts", retention)
                    .dropDuplicatesWithinWatermark(["source_topic", "source_partition", "source_offset"]))
    p = prob_or_zero()
    points = unique.select(device_norm().alias("device"), F.unix_micros("record_ts").alias("us"),
                            p.alias("p"), F.coalesce(F.isnan(p), F.lit(False)).alias("p_nan"))
    return (points.groupBy("device")
                  .applyInPandasWithState(_sessionize(gap_minutes * MICROS_PER_MINUTE), CHANGE_SCHEMA,
                                          STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))


def start_device_sessions(events: DataFrame, sink: str, checkpoint: str, gap_minutes: int = 10,
                          retention: str = DEFAULT_RETENTION, available_now: bool = True):
    """Append the session changelog of an event stream to a parquet sink."""
    writer = (session_changes(events, gap_minutes, retention).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_sessions(spark: SparkSession, sink: str, gap_minutes: int = 10) -> DataFrame:
    """Sessions as they stand after the changelog written so far."""
    changes = spark.read.parquet(sink)
    latest = Window.partitionBy("device", "start_us").orderBy(F.desc("version"))
    live = (changes.withColumn("_r", F.row_number().over(latest))
                   .filter((F.col("_r") == 1) & (F.col("op") == "upsert")))
    return live.select("device", F.timestamp_micros("start_us").alias("session_start"),
                       F.timestamp_micros(F.col("last_us") + F.lit(gap_minutes * MICROS_PER_MINUTE))
                       .alias("session_end"),
                       "events", F.try_divide("p_sum", "p_count").alias("mean_probability"))
