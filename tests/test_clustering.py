"""Camera clustering assigns every camera exactly one of k clusters, reproducibly."""

from __future__ import annotations

import pyarrow.parquet as pq

from trapscore.operators.clustering import device_clustering


def test_every_camera_in_one_cluster(spark, sf001):
    events = spark.read.parquet(f"{sf001}/score_events.parquet")
    devices = spark.read.parquet(f"{sf001}/camera_devices.parquet")
    first = device_clustering(events, devices, k=3).toPandas()
    again = device_clustering(events, devices, k=3).toPandas()
    raw = pq.read_table(f"{sf001}/score_events.parquet", columns=["device_id"]).to_pandas()["device_id"]
    cameras = set(raw.dropna().str.strip(" ").str.lower())
    assert set(first["device"]) == cameras
    assert not first["device"].duplicated().any()
    assert set(first["cluster"]) <= {0, 1, 2}
    merged = first.merge(again, on="device")
    assert (merged["cluster_x"] == merged["cluster_y"]).all()
