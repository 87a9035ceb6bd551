"""Health of a stored topic dump: offset coverage, hot keys, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapscore.operators.records import distinct_records
from trapscore.schemas import EVENT_FIELDS


def offset_coverage(raw: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, copied rows, missing offsets.

    Offsets are first counted per (topic, partition, offset), which spreads a
    hot partition over many tasks; the per-partition totals then merge
    partial aggregates only.
    """
    per_offset = (raw.groupBy("source_topic", "source_partition", "source_offset")
                     .agg(F.count(F.lit(1)).alias("_rows"), F.min("record_ts").alias("_min_ts"),
                          F.max("record_ts").alias("_max_ts")))
    g = (per_offset.groupBy("source_topic", "source_partition")
                   .agg(F.min("source_offset").alias("min_offset"),
                        F.max("source_offset").alias("max_offset"),
                        F.count(F.lit(1)).alias("records"),
                        F.sum("_rows").alias("_rows"),
                        F.min("_min_ts").alias("min_ts"), F.max("_max_ts").alias("max_ts")))
    return g.select("source_topic", "source_partition", "min_offset", "max_offset", "records",
                    (F.col("_rows") - F.col("records")).alias("copied_rows"),
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
                    "min_ts", "max_ts")


def hot_keys(raw: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Record keys holding at least ``min_share`` of their partition's records.

    Partition totals are partial sums joined back to the keys, so no task gathers
    all keys of a partition.
    """
    recs = distinct_records(raw, ["record_key"])
    counts = (recs.groupBy("source_partition", F.col("record_key").cast("string").alias("record_key"))
                  .agg(F.count(F.lit(1)).alias("records")))
    totals = (counts.groupBy(F.col("source_partition").alias("_partition"))
                    .agg(F.sum("records").alias("partition_records")))
    return (counts.join(totals, F.col("source_partition").eqNullSafe(F.col("_partition")))
                  .withColumn("share", F.col("records") / F.col("partition_records"))
                  .filter(F.col("share") >= min_share)
                  .select("source_partition", "record_key", "records", "share", "partition_records"))


def redelivery_groups(events: DataFrame) -> DataFrame:
    """One row per distinct event (record time and all 15 fields equal), first delivery kept.

    Grouping compares nulls as equal and NaN as equal, and strings exactly.
    """
    recs = distinct_records(events, ["record_ts"] + EVENT_FIELDS)
    first = F.min_by(F.struct("source_partition", "source_offset"),
                     F.struct("source_partition", "source_offset"))
    return (recs.groupBy("record_ts", *EVENT_FIELDS)
                .agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries")))


def dedup_redeliveries(events: DataFrame) -> DataFrame:
    return redelivery_groups(events).select(
        "UUID", "record_ts", "_first.source_partition", "_first.source_offset", "deliveries")


# DuckDB statement of the offset coverage of the dump (tables as views by name).
OFFSET_COVERAGE_SQL = """
SELECT source_topic, source_partition, min(source_offset) AS min_offset, max(source_offset) AS max_offset,
       count(DISTINCT source_offset) AS records, count(*) - count(DISTINCT source_offset) AS copied_rows,
       max(source_offset) - min(source_offset) + 1 - count(DISTINCT source_offset) AS missing_offsets,
       make_timestamp(min(epoch_us(record_ts))) AS min_ts, make_timestamp(max(epoch_us(record_ts))) AS max_ts
FROM score_records GROUP BY 1, 2
"""

HOT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT source_topic, source_partition, source_offset, CAST(record_key AS VARCHAR) AS record_key
           FROM score_records),
c AS (SELECT source_partition, record_key, count(*) AS records FROM r GROUP BY 1, 2),
s AS (SELECT *, sum(records) OVER (PARTITION BY source_partition) AS partition_records FROM c)
SELECT source_partition, record_key, records, records / partition_records AS share, partition_records
FROM s WHERE records / partition_records >= 0.05
"""

DEDUP_REDELIVERIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM score_events)
SELECT UUID, make_timestamp(epoch_us(record_ts)) AS record_ts,
       min(struct_pack(p := source_partition, o := source_offset)).p AS source_partition,
       min(struct_pack(p := source_partition, o := source_offset)).o AS source_offset,
       count(*) AS deliveries
FROM r
GROUP BY record_ts, image_count, UUID, image_name, ground_truth, image_receiving_timestamp,
         image_scoring_timestamp, model_id, label, probability, image_store_delete_time, image_decision,
         device_id, experiment_id, user_id, flattened_scores
"""
