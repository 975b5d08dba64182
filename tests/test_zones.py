"""Jobs give the same rows whatever the session's time zone is."""

from __future__ import annotations

import pytest

from meteoflow.plans import jobs
from tests.compare import assert_same_rows, spark_rows

JOBS = ["daily_district_summary", "partition_date", "iso_format", "backfill_plan", "normalize_current",
        "hourly_profile", "condition_rollup", "reply_status_summary", "epoch_to_local", "avro_encode",
        "arrival_lag_stats", "rolling_24h_temperature"]


@pytest.mark.parametrize("name", JOBS)
def test_rows_do_not_depend_on_session_zone(spark, roots, name):
    root = roots["sf0.001"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = spark_rows(getattr(jobs, name)(spark, root))
        for zone in ("America/Los_Angeles", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(spark_rows(getattr(jobs, name)(spark, root)), base, f"{name} in {zone}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
