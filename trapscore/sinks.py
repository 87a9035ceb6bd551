"""Writers for keyed JSON messages: a Kafka topic or a folder of JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def write_messages(messages: DataFrame, path: str | None = None, kafka_brokers: str | None = None,
                   topic: str | None = None, mode: str = "overwrite") -> None:
    """Write (key, value) messages to a Kafka topic when brokers are given, else to a JSON folder.

    The Kafka path needs the Spark Kafka connector on the classpath.
    """
    if kafka_brokers:
        if not topic:
            raise ValueError("a topic is needed to publish to Kafka")
        (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
                 .write.format("kafka").option("kafka.bootstrap.servers", kafka_brokers)
                 .option("topic", topic).save())
    elif path:
        messages.write.mode(mode).json(path)
    else:
        raise ValueError("give a folder or Kafka brokers and a topic")


def triggered(writer: DataStreamWriter, available_now: bool = True,
              processing_time: str | None = None) -> DataStreamWriter:
    """Set when micro-batches start: at an interval, until the stored input is read, or one after another."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True) if available_now else writer
