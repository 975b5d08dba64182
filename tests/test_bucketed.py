"""The day-bucketed window operators against plain-Python versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from meteoflow.operators import analytics
from meteoflow.schemas import RAW_SCHEMA
from tests.compare import assert_same_rows, spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
H = dt.timedelta(hours=1)
US = dt.timedelta(microseconds=1)


def _row(district, ts, weather="Clear", temp=25.0):
    temp = float(temp)
    return (district, ts, "s", "s", temp, temp, 1000.0, 80, 10, 10000, 1.0, 10, weather, weather.lower(), 800, 20.0)


def _made_up_rows():
    # Made-up observations for the tests: spells across midnight, exact 6 h gaps,
    # a gap one microsecond too long, a multi-day spell, rain and dry at one instant.
    rows = []
    d = "A"
    for i in range(10):
        rows.append(_row(d, T0 + dt.timedelta(hours=20) + i * H, "Rain"))
    rows.append(_row(d, T0 + dt.timedelta(hours=35), "Rain"))
    rows.append(_row(d, T0 + dt.timedelta(hours=41, microseconds=1), "Rain"))
    rows.append(_row(d, T0 + dt.timedelta(hours=50), "Clear"))
    rows.append(_row(d, T0 + dt.timedelta(hours=51), "Thunderstorm"))
    rows.append(_row(d, T0 + dt.timedelta(hours=51), "Clear", 20.0))
    for i in range(80):
        rows.append(_row(d, T0 + dt.timedelta(hours=60) + i * 3 * H, "Rain", 20 + i % 7))
    rows.append(_row(d, T0 + dt.timedelta(days=30), "Rain"))
    rnd = random.Random(7)
    for i in range(600):
        ts = T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 12))
        rows.append(_row(rnd.choice("BC"), ts, rnd.choice(["Rain", "Clear", "Clouds", "Thunderstorm"]),
                         float(rnd.randrange(15, 35))))
    rows.append(_row("B", T0 + dt.timedelta(days=2), "Rain", 30.0))
    rows.append(_row("B", T0 + dt.timedelta(days=3), "Rain", 10.0))
    return rows


def _spells(rows):
    by = {}
    for r in rows:
        by.setdefault(r[0], {}).setdefault(r[1], False)
        by[r[0]][r[1]] |= r[12] in ("Rain", "Thunderstorm")
    out = []
    for district, instants in by.items():
        current = None
        prev = None
        for t in sorted(instants):
            rainy = instants[t]
            if rainy and current is not None and prev is not None and instants[prev] and t - prev <= 6 * H:
                current[1] = t
                current[2] += 1
            elif rainy:
                if current:
                    out.append((district, *current))
                current = [t, t, 1]
            else:
                if current:
                    out.append((district, *current))
                current = None
            prev = t
        if current:
            out.append((district, *current))
    return out


def _rolling(rows):
    out = []
    for r in rows:
        window = [x for x in rows if x[0] == r[0] and r[1] - 24 * H <= x[1] <= r[1]]
        out.append((r[0], r[1], r[4], len(window), sum(float(x[4]) for x in window) / len(window)))
    return out


def test_rain_spells_match_plain_python(spark):
    rows = _made_up_rows()
    obs = spark.createDataFrame(rows, RAW_SCHEMA).distinct()
    assert_same_rows(spark_rows(analytics.rain_spells(obs)), _spells(list(set(rows))), "rain spells")


def test_rolling_mean_matches_plain_python(spark):
    rows = list(set(_made_up_rows()))
    rows.append(_row("A", T0 + dt.timedelta(hours=20) + 24 * H, "Rain", 40.0))
    rows.append(_row("A", T0 + dt.timedelta(hours=20) + 24 * H + US, "Rain", 41.0))
    obs = spark.createDataFrame(rows, RAW_SCHEMA)
    assert_same_rows(spark_rows(analytics.rolling_mean(obs)), _rolling(rows), "rolling mean")
