"""Days, hours, windows and exported times are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from trapscore.plans import archive

QUERIES = [archive.device_activity_daily, archive.alert_rate_by_model_day, archive.build_summaries,
           archive.site_hourly_summary, archive.scoring_latency, archive.drift_psi]


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_another_zone(spark, sf001, other_zone, query):
    utc = query(spark, sf001).collect()
    other_zone()
    shifted = query(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    import pandas as pd
    cols = query(spark, sf001).columns
    assert_same_rows(pd.DataFrame([tuple(r) for r in shifted], columns=cols),
                     pd.DataFrame([tuple(r) for r in utc], columns=cols))
