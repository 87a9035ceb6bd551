"""The two message jobs from the command line, and windows that are emitted once. All records are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.compare import assert_same_rows
from tests.test_streaming import RECORDS, _write
from trapscore.operators import decode
from trapscore.operators.alerts import build_alerts
from trapscore.operators.summaries import build_summaries
from trapscore.sources.stream import EVENT_STREAM_SCHEMA, file_event_stream
from trapscore.streaming.__main__ import main
from trapscore.streaming.alerts import published_alerts
from trapscore.streaming.closed_windows import close_at_end, start_final_only_summaries
from trapscore.streaming.summaries import published_summaries


def run(job, tmp_path, *more):
    assert main([job, "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out"), "--checkpoint",
                 str(tmp_path / "progress"), "--max-per-trigger", "1", "--once", "--master", "local[*]", *more]) == 0


def test_alert_job_goes_on_after_a_restart(spark, tmp_path):
    folder = str(tmp_path / "in")
    extra = ["--threshold", "0.6", "--audit", str(tmp_path / "audit"), "--quarantine", str(tmp_path / "bad")]
    _write(spark, folder, RECORDS[:6])
    run("alerts", tmp_path, *extra)
    _write(spark, folder, RECORDS[4:])  # two records again
    run("alerts", tmp_path, *extra)
    got = published_alerts(spark, str(tmp_path / "out")).collect()
    events = decode.decode_events(decode.read_events(spark.read.parquet(folder)))
    want = build_alerts(events, 0.6).collect()
    assert (sorted((r.source_partition, r.source_offset, r.key, r.experiment_id, r.probability) for r in got)
            == sorted((r.source_partition, r.source_offset, r.record_key, r.experiment_id, r.event_data.probability)
                      for r in want))
    assert {(r.source_topic, r.priority, r.description) for r in got} == {
        ("scores", "HIGH", "Accuracy below threshold: 0.6")}
    assert spark.read.parquet(str(tmp_path / "audit")).count() == len(RECORDS) + 2
    assert [(r.source_offset, r.reason) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [(9, "bad_type")]


@pytest.mark.parametrize("batches", [1, 4, 12])
def test_each_window_is_final_although_a_partition_lags_by_days(spark, tmp_path, batches):
    start = dt.datetime(2026, 3, 5)
    rows = [(p, o, start + dt.timedelta(days=-3 * p, seconds=40 * o - 90 * (o % 5 == 4)), o / 16)
            for o in range(12) for p in (0, 1)]
    # The second partition begins late, and each batch repeats the record before it.
    rows.sort(key=lambda r: (r[1] + 4 * r[0], r[0]))
    folder, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "progress"))
    columns = "source_partition int, source_offset long, record_ts timestamp, probability double"
    size = len(rows) // batches
    for i in range(batches):
        part = spark.createDataFrame(rows[max(i * size - 1, 0):(i + 1) * size], columns).selectExpr(
            "*", "'t' source_topic", "'d' device_id", "'m' model_id", "'Save' image_decision",
            "concat('e', source_offset) experiment_id")
        missing = [f.split()[0] for f in EVENT_STREAM_SCHEMA.split(", ") if f.split()[0] not in part.columns]
        part = part.selectExpr("*", *[f"CAST(NULL AS {'int' if c == 'image_count' else 'string'}) {c}" for c in missing])
        part.coalesce(1).write.mode("append").parquet(folder)
        if i % 2 or i == batches - 1:  # every start but the first one resumes
            start_final_only_summaries(file_event_stream(spark, folder, 1), sink, checkpoint, 2).awaitTermination()
    want = build_summaries(spark.read.parquet(folder)).filter(
        f"window_end <= timestamp'{max(r[2] for r in rows)}'").toPandas()
    early = spark.read.parquet(sink).count()
    close_at_end(spark, sink, checkpoint)
    got = spark.read.parquet(sink).drop("batch_id").toPandas()
    assert_same_rows(got, want)
    assert 0 < early < len(want)
