"""Each record of a stream once, by its offset.

A topic partition delivers records in offset order, so the copies of a record can be told by
the largest offset processed so far. The offsets of a partition are cut into chunks, and
``applyInPandasWithState`` keeps that one number per chunk: the records of a busy partition are
spread over several tasks, and no task holds more than a chunk of them at once. The state
lies in the query checkpoint, so copies are also recognised across batches and restarts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_SCHEMA = "last_offset long"
#: Offsets of a partition that one group holds.
CHUNK_OFFSETS = 1 << 17


def _new_offsets(key, batches, state):
    last = state.get[0] if state.exists else None
    frames = [b.drop_duplicates("source_offset") for b in batches if len(b)]
    if not frames:
        return
    df = pd.concat(frames, ignore_index=True).drop_duplicates("source_offset")
    if last is not None:
        df = df[df["source_offset"] > last]
    if df.empty:
        return
    state.update((int(df["source_offset"].max()),))
    yield df


def once_each(stream: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """The rows of a stream without copies of a record.

    Floating columns would lose the difference between NaN and null on the way through
    pandas: turn them into what is asked of them before.
    """
    chunked = stream.withColumn("_chunk", F.floor(F.col("source_offset") / F.lit(chunk_offsets)))
    return (chunked.groupBy("source_topic", "source_partition", "_chunk")
                   .applyInPandasWithState(_new_offsets, chunked.schema, STATE_SCHEMA, "append",
                                           GroupStateTimeout.NoTimeout).drop("_chunk"))
