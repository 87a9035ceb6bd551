"""Stratified random samples of events for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapscore.functions.columns import device_norm, utc_day
from trapscore.operators.records import distinct_records

# Parts that a stratum is split into before the first selection, so that no camera fills a task.
SALTS = 64


def sampled_event_audit(events: DataFrame, per_stratum: int = 5, seed: int = 17) -> DataFrame:
    """Exactly min(per_stratum, size) records per camera and day, uniformly at random.

    Each record gets a seeded hash as its random key; the sample is the records
    with the smallest keys. They are taken first in each of a stratum's parts, then
    among those few candidates, which gives the same records. Records without a
    camera are a stratum of their own.
    """
    recs = distinct_records(events, ["device_id", "record_ts", "UUID", "model_id", "label", "probability"])
    place = ["source_topic", "source_partition", "source_offset"]
    s = (recs.withColumn("device", device_norm()).withColumn("day", utc_day())
             .withColumn("_key", F.xxhash64(F.lit(seed), *place))
             .withColumn("_salt", F.pmod(F.hash(F.lit(seed + 1), *place), F.lit(SALTS))))
    order = ["_key", "source_topic", "source_partition", "source_offset"]
    first = F.row_number().over(Window.partitionBy("device", "day", "_salt").orderBy(*order))
    cand = s.withColumn("_r", first).filter(F.col("_r") <= per_stratum)
    final = F.row_number().over(Window.partitionBy("device", "day").orderBy(*order))
    return (cand.withColumn("_r", final).filter(F.col("_r") <= per_stratum)
                .select("source_topic", "source_partition", "source_offset", "device", "day",
                        "UUID", "model_id", "label", "probability"))
