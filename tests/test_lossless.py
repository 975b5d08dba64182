"""Failed requests, times out of range and missing tables lose no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import epoch_to_instant, shortest_decimal
from meteoflow.operators import normalize
from meteoflow.plans import jobs
from meteoflow.sources.tables import Warehouse
from meteoflow.workspace import run_folder


def test_requests_without_an_answer_are_rejected(spark, roots):
    replies = Warehouse(spark, roots["odd"]).replies().where("status = 200").limit(6)
    lost = replies.withColumn("status", F.lit(None).cast("int"))
    assert {(r["reason"]) for r in normalize.rejects(lost).collect()} == {"status"}
    passed, rejected = normalize.response_filter(lost)
    assert passed.count() == 0 and rejected.count() == lost.count()
    ok = replies.withColumn("feed", F.lit("current"))
    assert normalize.response_filter(ok.union(lost.withColumn("feed", F.lit("historical"))), abort=True)[0].count() == ok.count()
    with pytest.raises(Exception, match="failed with status"):
        normalize.response_filter(ok.union(lost.withColumn("feed", F.lit("current"))), abort=True)[0].collect()


def test_epochs_out_of_range_are_null(spark):
    values = spark.createDataFrame([(0,), (1_700_000_000_000_000,), (-2**62,), (None,)], "s long")
    got = [r[0] for r in values.select(epoch_to_instant(F.col("s")).isNotNull()).collect()]
    assert got == [True, False, False, False]


def test_small_coordinates_keep_their_digits(spark):
    values = [0.0001234567890123456, 105.7528, 21.0, -1.5e-05]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(shortest_decimal(F.col("x"))).collect()
    assert [float(r[0]) for r in got] == values and not any("E" in r[0] for r in got)


def test_first_run_has_no_history(spark, roots):
    root = run_folder(spark, "first-run")
    Warehouse(spark, roots["sf0.001"]).places().write.parquet(f"{root}/places.parquet")
    assert jobs.raw_row_count(spark, root).first()["n"] == 0
    assert jobs.backfill_plan(spark, root).count() > 0
