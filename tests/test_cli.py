"""The command line lists the jobs and runs one into a folder."""

from __future__ import annotations

import pyarrow.parquet as pq

from trapscore.__main__ import jobs, main


def test_runs_a_job(spark, data_dir, tmp_path):
    out = str(tmp_path / "summaries")
    assert main(["build_summaries", f"{data_dir}/sf0.001", out, "--master", "local[*]"]) == 0
    assert pq.read_table(out).num_rows > 0
