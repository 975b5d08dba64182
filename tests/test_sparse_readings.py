"""Analytics on readings with gaps: a NaN temperature, and a feed of every third hour."""

from __future__ import annotations

import math

from meteoflow.operators.analytics import rolling_mean
from meteoflow.operators.models import climate_groups


def test_a_nan_counts_only_in_windows_that_hold_it(spark):
    obs = spark.sql("""select 'A' district, timestamp'2026-01-01 00:10:00' + make_dt_interval(0, h) timestamp,
                       if(h = 0, float('nan'), float(h)) temp from values (0), (10), (24), (25), (40) t(h)""")
    means = {r["timestamp"].day * 24 + r["timestamp"].hour - 24: r["avg_24h"] for r in rolling_mean(obs).collect()}
    assert all(math.isnan(means[h]) for h in (0, 10, 24))
    assert means[25] == (10 + 24 + 25) / 3 and means[40] == (24 + 25 + 40) / 3


def test_climate_groups_of_a_three_hourly_feed(spark):
    obs = spark.sql("""select concat('D', d.id) district, timestamp'2026-01-01 00:00:00' + make_dt_interval(0, 3 * h.id) timestamp,
                       float(if(d.id < 3, 10, 30) + h.id % 8) temp, int(50 + d.id) humidity
                       from range(6) d cross join range(16) h""")
    groups = {r["district"]: r["cluster"] for r in climate_groups(obs, k=2).collect()}
    assert groups["D0"] == groups["D1"] == groups["D2"] != groups["D3"] == groups["D4"] == groups["D5"]
