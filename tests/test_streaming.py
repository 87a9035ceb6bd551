"""Streaming summaries equal the batch summaries for any split into micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tests.compare import assert_same_rows
from trapscore.operators import decode
from trapscore.schemas import RAW_RECORD_SCHEMA
from trapscore.sources.stream import file_record_stream

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _payload(device, model, decision, experiment, probability):
    # Scoring payloads made up for the test.
    fields = {"device_id": device, "model_id": model, "image_decision": decision,
              "experiment_id": experiment, "probability": probability}
    import json
    return json.dumps(fields).encode()


# (partition, offset, seconds, payload) in arrival order per partition; partition 1 lags.
RECORDS = [
    (0, 100, 10, _payload("d1", "m1", "Save", "e1", 0.25)),
    (0, 101, 59.999, _payload("d1", "m1", "Save", "e1", 0.5)),
    (0, 102, 5, _payload("d1", "m1", "Save", "e2", 0.75)),
    (1, 7, 30, _payload("d1", "m1", "Save", "e9", 0.5)),
    (0, 103, 60, _payload("d1", "m1", "Save", "e2", 0.5)),
    (0, 104, 20, _payload("d1", "m1", "Save", "e3", 0.0)),
    (0, 105, 30, b"null"),
    (1, 8, 40, _payload("d2", "m1", "Save", "e1", 0.25)),
    (0, 106, 125, _payload("d1", "m1", "Save", None, 0.5)),
    (1, 9, 130, b'{"probability": "abc"}'),
    (0, 107, 130, _payload("d1", "m1", "Save", "e4", 1.0)),
    (0, 108, 131, _payload("d1", "m1", "Save", "e4", "NaN")),
    (1, 10, 131, _payload("d3", "m1", "Save", "e5", None)),
]


def _write(spark, folder, rows):
    data = [(b"k", v, "scores", p, o, T0 + dt.timedelta(seconds=s)) for p, o, s, v in rows]
    spark.createDataFrame(data, RAW_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_stream_sessions_merge_when_a_late_record_bridges(spark, tmp_path):
    from trapscore.operators import activity
    from trapscore.sources.stream import EVENT_STREAM_SCHEMA, file_event_stream
    from trapscore.streaming import sessions as stream_sessions

    def rows(items):
        # Events made up for the test: (offset, minutes after T0, probability).
        return [(None, T0 + dt.timedelta(minutes=m), "scores", 0, o, 1, f"I{o}", None, None, None, None,
                 "m1", "fox", p, None, "Save", "cam-1", "e1", None, None) for o, m, p in items]
    folder = str(tmp_path / "events")
    for batch in ([(1, 0, 0.5), (2, 5, 0.25), (3, 20, float("nan")), (4, 22, None)],
                  [(5, 13, 1.0), (5, 13, 1.0)],
                  [(6, 60, 0.5)]):
        spark.createDataFrame(rows(batch), EVENT_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    sink, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    stream_sessions.start_device_sessions(file_event_stream(spark, folder, 1), sink, ck).awaitTermination()
    got = stream_sessions.current_sessions(spark, sink).toPandas()
    want = activity.device_sessions(spark.read.parquet(folder)).toPandas()
    assert_same_rows(got, want)
    assert sorted(got["events"]) == [1, 5]
    ops = spark.read.parquet(sink).filter("op = 'delete'").count()
    assert ops == 1


def test_alert_stream_matches_batch_alerts(spark, tmp_path):
    import json as _json

    from trapscore.operators import alerts as alert_ops
    from trapscore.streaming.alerts import start_alert_stream
    folder = str(tmp_path / "in")
    _write(spark, folder, RECORDS[:6])
    _write(spark, folder, RECORDS[6:])
    sink, audit = str(tmp_path / "alerts"), str(tmp_path / "audit")
    start_alert_stream(file_record_stream(spark, folder, 1), sink, str(tmp_path / "ck"),
                       audit=audit).awaitTermination()
    got = sorted((r["key"], _json.loads(r["value"])["event_data"]["probability"])
                 for r in spark.read.json(sink).collect())
    events = decode.decode_events(decode.record_view(spark.read.parquet(folder)))
    want = sorted((r["key"], _json.loads(r["value"])["event_data"]["probability"])
                  for r in alert_ops.encode_alerts(alert_ops.build_alerts(events)).collect())
    assert got == want
    assert spark.read.parquet(audit).count() == len(RECORDS)


def test_alert_dedup_survives_restart(spark, tmp_path):
    from trapscore.sources.stream import EVENT_STREAM_SCHEMA, file_event_stream
    from trapscore.streaming.alerts import start_alert_dedup

    def rows(items):
        # Events made up for the test: (partition, offset, image id, probability).
        return [(None, T0, "scores", p, o, 1, img, None, None, None, None, "m1", "fox", prob, None, "Save",
                 "cam-1", "e1", None, None) for p, o, img, prob in items]
    folder, sink, ck = str(tmp_path / "events"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    spark.createDataFrame(rows([(0, 1, "A", 0.1), (0, 2, "B", 0.9), (1, 5, "A", 0.1)]),
                          EVENT_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start_alert_dedup(file_event_stream(spark, folder, 1), sink, ck).awaitTermination()
    time.sleep(0.05)
    spark.createDataFrame(rows([(0, 3, "A", 0.2), (0, 4, "C", 0.0), (0, 6, "B", 0.1)]),
                          EVENT_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start_alert_dedup(file_event_stream(spark, folder, 1), sink, ck).awaitTermination()
    got = {r["UUID"]: (r["source_partition"], r["source_offset"]) for r in spark.read.parquet(sink).collect()}
    assert got == {"A": (0, 1), "B": (0, 6), "C": (0, 4)}
    assert spark.read.parquet(sink).count() == 3


def test_alert_dedup_keeps_the_earliest_of_a_trigger_without_python(spark, tmp_path):
    from trapscore.sources.stream import EVENT_STREAM_SCHEMA, file_event_stream
    from trapscore.streaming import alerts

    folder, sink, ck = str(tmp_path / "events"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    # Events made up for the test: (partition, offset, image id, probability), with copies, null ids and odd values.
    first = [(1, 2, "A", 0.1), (1, 9, "A", 0.1), (1, 1, "A", 0.9), (1, 2, "A", 0.1), (2, 1, None, 0.1), (2, 2, "", None),
             (2, 3, "N", float("nan")), (2, 4, " A", -1.0)]
    second = [(0, 1, "A", 0.1), (0, 7, "D", 0.1), (0, 5, "D", 0.1), (1, 3, "D", 0.1), (3, 1, "", 0.0)]
    for batch in (first, second, [(0, 9, None, 0.1)]):
        rows = [(None, T0, "scores", p, o, 1, img, None, None, None, None, "m1", "fox", prob, None, "Save",
                 "cam-1", "e1", None, None) for p, o, img, prob in batch]
        spark.createDataFrame(rows, EVENT_STREAM_SCHEMA).repartition(3).write.mode("append").parquet(folder)
        alerts.start_alert_dedup(file_event_stream(spark, folder), sink, ck).awaitTermination()
    got = sorted((r["UUID"], r["source_partition"], r["source_offset"]) for r in spark.read.parquet(sink).collect())
    assert got == [("", 2, 2), (" A", 2, 4), ("A", 1, 2), ("D", 0, 5)]
    plan = alerts.alert_once_per_image(file_event_stream(spark, folder))._jdf.queryExecution().analyzed().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_running_totals_survive_restart(spark, tmp_path):
    from trapscore.sources.stream import EVENT_STREAM_SCHEMA, file_event_stream
    from trapscore.streaming.alerts import start_running_totals

    def rows(items):
        # Events made up for the test: (partition, offset, camera, probability).
        return [(None, T0 + dt.timedelta(seconds=o), "scores", p, o, 1, f"I{o}", None, None, None, None,
                 "m1", "fox", prob, None, "Save", cam, "e1", None, None) for p, o, cam, prob in items]
    folder, table, ck = str(tmp_path / "events"), str(tmp_path / "totals"), str(tmp_path / "ck")
    first = [(0, 1, "Cam-1 ", 0.1), (0, 2, "cam-1", 0.9), (1, 3, None, 0.2)]
    second = [(0, 4, "cam-2", float("nan")), (0, 5, "cam-1", None), (0, 5, "cam-1", None)]
    for batch in (first, second):
        spark.createDataFrame(rows(batch), EVENT_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        start_running_totals(file_event_stream(spark, folder, 1), table, ck).awaitTermination()
        time.sleep(0.05)
    got = {r["device"]: (r["events"], r["alerts"]) for r in spark.read.parquet(table).collect()}
    assert got == {"cam-1": (3, 2), None: (1, 1), "cam-2": (1, 0)}


def test_busy_partition_is_counted_by_several_tasks(spark, tmp_path):
    from pyspark.sql import functions as F
    from trapscore.sources.stream import EVENT_STREAM_SCHEMA, file_event_stream
    from trapscore.streaming import alerts
    folder, seen = str(tmp_path / "events"), []
    # Events made up for the test: one partition, every record twice.
    events = spark.range(0, 2_000_000, 100).crossJoin(spark.range(2).select(F.lit(1).alias("copy")))
    made = {"source_topic": F.lit("scores"), "source_partition": F.lit(0), "source_offset": F.col("id"),
            "record_ts": F.timestamp_seconds("id"), "device_id": F.lit("cam"), "probability": F.lit(0.1)}
    names = spark.createDataFrame([], EVENT_STREAM_SCHEMA).schema
    events.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in names]).write.parquet(folder)
    records = alerts.once_each(file_event_stream(spark, folder).select("source_topic", "source_partition", "source_offset"))

    def look(batch, batch_id):
        seen.extend(batch.groupBy(F.spark_partition_id()).count().collect())
    (records.writeStream.option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True)
            .foreachBatch(look).start().awaitTermination())
    assert sum(r["count"] for r in seen) == 20_000
    assert max(r["count"] for r in seen) < 15_000


def test_upsert_replay_leaves_table_unchanged(spark, tmp_path):
    from trapscore.schemas import SUMMARY_SCHEMA
    from trapscore.streaming.summaries import upserted
    path, keys = str(tmp_path / "table"), ["group_key", "window_start"]
    w0, w1 = T0, T0 + dt.timedelta(minutes=1)
    first = spark.createDataFrame([("k1", "d", "e1", "Save", w0, w1, 0.5, 2),
                                   ("k2", "d", "e1", "Save", w0, w1, 0.25, 1)], SUMMARY_SCHEMA)
    second = spark.createDataFrame([("k1", "d", "e2", "Save", w0, w1, 0.75, 3)], SUMMARY_SCHEMA)
    upserted(spark, path).upsert(first, keys, "job", 0)
    upserted(spark, path).upsert(second, keys, "job", 1)
    once = sorted(map(tuple, upserted(spark, path).rows().collect()))
    upserted(spark, path).upsert(second, keys, "job", 1)
    assert sorted(map(tuple, upserted(spark, path).rows().collect())) == once
    assert len(once) == 2 and [r for r in once if r[0] == "k1"][0][-1] == 3


@pytest.mark.parametrize("killed_at", ["before the rows", "before the version", "after the version"])
def test_killed_upsert_run_again_gives_the_same_table(spark, tmp_path, monkeypatch, killed_at):
    from trapscore.schemas import SUMMARY_SCHEMA
    from trapscore.versioned import VersionedTable
    keys = ["group_key", "window_start"]
    w0, w1 = T0, T0 + dt.timedelta(minutes=1)
    first = spark.createDataFrame([("k1", "d", "e1", "Save", w0, w1, 0.5, 2),
                                   ("k2", "d", "e1", "Save", w0, w1, 0.25, 1)], SUMMARY_SCHEMA)
    second = spark.createDataFrame([("k1", "d", "e2", "Save", w0, w1, 0.75, 3)], SUMMARY_SCHEMA)
    table = VersionedTable(spark, str(tmp_path / "table"), SUMMARY_SCHEMA)
    table.upsert(first, keys, "job", 0)
    before = sorted(map(tuple, table.rows().collect()))

    def killed(*_):
        raise KeyboardInterrupt
    step = {"before the rows": "replace", "before the version": "_publish", "after the version": "_tidy"}[killed_at]
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, step, killed)
        with pytest.raises(KeyboardInterrupt):
            VersionedTable(spark, table.path, SUMMARY_SCHEMA).upsert(second, keys, "job", 1)
    if killed_at != "after the version":
        assert sorted(map(tuple, table.rows().collect())) == before
    table.upsert(second, keys, "job", 1)
    assert {r["group_key"]: r["event_count"] for r in table.rows().collect()} == {"k1": 3, "k2": 1}


def _lagging_records(spark, folder):
    """Partition 1 is replayed two days behind partition 0, and both end far later."""
    def at(p, o, seconds, prob):
        return (p, o, seconds, _payload("d1", "m1", "Save", "e1", prob))
    day = 86400
    _write(spark, folder, [at(0, 1, 10, 0.5), at(0, 2, 3 * day, 0.75), at(0, 3, 3 * day + 5, 0.5)])
    _write(spark, folder, [at(1, 1, 30, 0.5), at(1, 2, 45, 0.25)])
    _write(spark, folder, [at(1, 3, 5 * day, 0.5), at(0, 4, 5 * day, 0.1), at(1, 4, 50, 0.9)])
    _write(spark, folder, [at(0, 5, 5 * day + 70, 0.3), at(0, 6, 20, 0.3), at(1, 5, 5 * day + 10, 0.2)])


def test_one_busy_partition_is_cut_into_chunks(spark, tmp_path):
    from trapscore.operators.lateness import with_partition_clock
    from trapscore.streaming.windows import WINDOW_INPUT, WindowJob
    folder = str(tmp_path / "in")
    _write(spark, folder, [(0, o, (o * 37) % 200, _payload("d1", "m1", "Save", "e1", 0.1)) for o in range(60)])
    events = decode.decode_events(decode.record_view(spark.read.parquet(folder)))
    for chunk in (7, 1 << 17):
        job = WindowJob(spark, str(tmp_path / f"windows-{chunk}"), chunk_offsets=chunk)
        got = [job.changed(job.add(events.filter(f"source_offset BETWEEN {a} AND {a + 29}"), i), i) for i, a in enumerate((0, 30))]
        counts = sorted(tuple(r) for r in got[-1].select("window_start", "event_count", "average_probability").collect())
        if chunk == 7:
            first = counts
    assert counts == first and counts
    assert with_partition_clock(events.select(*WINDOW_INPUT), 7).filter("clock_ts IS NULL").count() == 1
