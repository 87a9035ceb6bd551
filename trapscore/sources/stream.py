"""Streaming sources: the live topic, or a folder of stored record files.

Both give the same columns as the batch record view, so every downstream
operator is shared between batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapscore.schemas import EVENT_COLUMNS, RAW_RECORD_SCHEMA

EVENT_STREAM_SCHEMA = (
    "record_key string, record_ts timestamp, source_topic string, source_partition int, "
    "source_offset bigint, image_count int, UUID string, image_name string, ground_truth string, "
    "image_receiving_timestamp string, image_scoring_timestamp string, model_id string, "
    "label string, probability double, image_store_delete_time string, image_decision string, "
    "device_id string, experiment_id string, user_id string, flattened_scores string")


def kafka_record_stream(spark: SparkSession, brokers: str, topic: str,
                        starting_offsets: str = "earliest",
                        max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Raw records of a Kafka topic, from the earliest offset on first start.

    Needs the Spark Kafka connector on the classpath. The schema is the
    connector's fixed record schema; nothing is inferred.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("key").alias("record_key"), F.col("value").alias("record_value"),
                      F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
                      F.col("offset").alias("source_offset"), F.col("timestamp").alias("record_ts"))


def file_record_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records from parquet files dropped into ``folder`` (oldest file first)."""
    reader = spark.readStream.schema(RAW_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def file_event_stream(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded events from parquet files in ``folder``."""
    reader = spark.readStream.schema(EVENT_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*EVENT_COLUMNS)
