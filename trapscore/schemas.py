"""Record, event, alert and summary schemas.

The event schema is fixed: the 15 payload fields published by the cameras.
Nothing is inferred from the data.
"""

from pyspark.sql import types as T

# The 15 payload fields of one scoring event, in wire order, with their types.
EVENT_FIELD_TYPES = [
    ("image_count", T.IntegerType()),
    ("UUID", T.StringType()),
    ("image_name", T.StringType()),
    ("ground_truth", T.StringType()),
    ("image_receiving_timestamp", T.StringType()),
    ("image_scoring_timestamp", T.StringType()),
    ("model_id", T.StringType()),
    ("label", T.StringType()),
    ("probability", T.DoubleType()),
    ("image_store_delete_time", T.StringType()),
    ("image_decision", T.StringType()),
    ("device_id", T.StringType()),
    ("experiment_id", T.StringType()),
    ("user_id", T.StringType()),
    ("flattened_scores", T.StringType()),
]
EVENT_FIELDS = [name for name, _ in EVENT_FIELD_TYPES]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELD_TYPES])

# A record of the topic is identified by where it was stored.
IDENTITY = ["source_topic", "source_partition", "source_offset"]

# Raw record as stored in a topic dump: key and value bytes plus the envelope.
RAW_RECORD_SCHEMA = T.StructType([
    T.StructField("record_key", T.BinaryType(), True),
    T.StructField("record_value", T.BinaryType(), True),
    T.StructField("source_topic", T.StringType(), False),
    T.StructField("source_partition", T.IntegerType(), False),
    T.StructField("source_offset", T.LongType(), False),
    T.StructField("record_ts", T.TimestampType(), False),
])

# Columns of a read record: key decoded to text, payload untouched.
RECORD_COLUMNS = ["record_key", "record_value", "record_ts",
                  "source_topic", "source_partition", "source_offset"]

# Envelope carried beside every decoded event.
ENVELOPE_COLUMNS = ["record_key", "record_ts", "source_topic",
                    "source_partition", "source_offset"]

EVENT_COLUMNS = ENVELOPE_COLUMNS + EVENT_FIELDS

# Window summary in the shape of the summary topic, plus its key.
SUMMARY_COLUMNS = ["group_key", "device_id", "experiment_id", "image_decision",
                   "window_start", "window_end", "average_probability", "event_count"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("group_key", T.StringType(), True),
    T.StructField("device_id", T.StringType(), True),
    T.StructField("experiment_id", T.StringType(), True),
    T.StructField("image_decision", T.StringType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("average_probability", T.DoubleType(), True),
    T.StructField("event_count", T.LongType(), True),
])
