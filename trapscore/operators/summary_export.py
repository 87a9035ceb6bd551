"""Wire format of the summary topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ISO-8601 UTC bounds without fractional seconds, as the summary topic carries them.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def encode_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries as (key, value) JSON messages keyed by group key.

    The value has the seven summary fields with nulls written out; the group
    key and model id are not repeated inside.
    """
    value = F.to_json(
        F.struct("device_id", "experiment_id", "image_decision",
                 F.date_format(F.to_utc_timestamp("window_start", F.current_timezone()),
                               WIRE_TIMESTAMP_FORMAT).alias("window_start"),
                 F.date_format(F.to_utc_timestamp("window_end", F.current_timezone()),
                               WIRE_TIMESTAMP_FORMAT).alias("window_end"),
                 "average_probability", "event_count"),
        {"ignoreNullFields": "false"})
    return summaries.select(F.col("group_key").alias("key"), value.alias("value"))
