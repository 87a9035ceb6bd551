"""Batch readers for the parquet tables the jobs consume.

Each reader takes the folder holding the tables; nothing about its location is
assumed. Columns are selected by name so that Spark prunes the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapscore.schemas import RAW_RECORD_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_score_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw records of the scoring topic: key and value bytes plus envelope (declared schema)."""
    return spark.read.schema(RAW_RECORD_SCHEMA).parquet(table_path(base, "score_records"))


def read_score_events(spark: SparkSession, base: str) -> DataFrame:
    """Decoded archive of scoring events: envelope plus the 15 event fields."""
    return read_table(spark, base, "score_events")


def read_annotations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "image_annotations")


def read_devices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "camera_devices")


def read_experiments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "experiments")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it has fewer splits than the session's parallelism.

    Payload decoding is CPU-heavy. A small dump stored as one file would decode
    in a single task; a large one already has far more splits than cores and
    passes through unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
