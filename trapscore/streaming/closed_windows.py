"""Streaming summaries that are emitted once per window, when nothing can add to it any more.

A window is closed when the clocks of all topic partitions have passed its end: from
then on the late rule drops whatever would still belong to it. One global
watermark can't express that, as it would follow the fastest partition. The open
windows and the clocks are those of ``trapscore.streaming.windows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapscore.sinks import triggered
from trapscore.streaming.windows import WINDOW_INPUT, WindowJob


def start_final_only_summaries(events: DataFrame, sink: str, checkpoint: str, partitions: int,
                               window_minutes: int = 1, available_now: bool = True,
                               processing_time: str | None = None):
    """Append each window to ``sink`` once, as soon as no partition can add to it.

    ``partitions`` is the number of topic partitions that feed the stream; until each
    of them has sent a record, every window stays open. The state lies beside
    Spark's own under ``checkpoint``.
    """
    job = WindowJob(events.sparkSession, f"{checkpoint}/windows", window_minutes, partitions)

    def advance(batch: DataFrame, batch_id: int) -> None:
        job.closed(job.add(batch, batch_id)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = events.select(*WINDOW_INPUT).writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
    return triggered(writer, available_now, processing_time).start()


def close_at_end(spark: SparkSession, sink: str, checkpoint: str, window_minutes: int = 1) -> None:
    """Emit what closes because the input has ended: windows that the newest record of all has passed.

    Call it once the stream has stopped and no further records will come.
    """
    job = WindowJob(spark, f"{checkpoint}/windows", window_minutes)
    version = job.table.latest()
    left = job.between(version, version.notes["low"], max(c[2] for c in version.notes["clocks"]))
    left.write.mode("overwrite").parquet(f"{sink}/batch_id={version.writers[''] + 1}")
