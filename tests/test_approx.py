"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from meteoflow.operators.messages import _observed
from meteoflow.functions.timefmt import local_date
from meteoflow.operators.observations import observations
from meteoflow.plans import jobs
from meteoflow.sources.tables import Warehouse


def test_temp_quantiles_rank_error(spark, roots):
    root = roots["odd"]
    w = Warehouse(spark, root)
    temps = {}
    for r in observations(w.archive(), w.readings()).select("district", "temp").collect():
        temps.setdefault(r["district"], []).append(r["temp"])
    for r in jobs.approx_temp_quantiles(spark, root).collect():
        values = sorted(temps[r["district"]])
        n = len(values)
        assert r["n"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, p in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == p]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_distinct_districts_within_five_percent(spark, roots):
    root = roots["sf0.01"]
    exact = {r["date"]: (r["m"], r["d"]) for r in
             _observed(Warehouse(spark, root).messages()).groupBy(local_date(F.col("observed")).alias("date"))
             .agg(F.count(F.lit(1)).alias("m"), F.count_distinct("record.district").alias("d")).collect()}
    got = jobs.approx_distinct_districts_daily(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        m, d = exact[r["date"]]
        assert r["messages"] == m and abs(r["districts"] - d) <= 0.05 * d


def test_top_districts_bounds(spark, roots):
    root = roots["sf0.01"]
    readings = Warehouse(spark, root).readings()
    total = readings.count()
    exact = {r["district"]: r["count"] for r in readings.groupBy("district").count().collect()}
    got = {r["district"]: r["est_n"] for r in jobs.approx_top_districts(spark, root).collect()}
    assert len(got) <= 20
    for d, n in exact.items():
        if n >= 0.01 * total and len([x for x in exact.values() if x >= 0.01 * total]) <= 20:
            assert d in got
        if n < 0.005 * total:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.001 * total
