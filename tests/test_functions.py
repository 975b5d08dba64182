"""Laws of the column functions, independent of the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import epoch_seconds, iso_local, local_date, local_hour, parse_iso, shortest_decimal
from meteoflow.functions.weather import dew_point

UTC = dt.timezone.utc


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("temp,rh,expected", [
    (30, 70, 23.91), (25, 100, 25.0), (35, 40, 19.35), (0, 50, -9.17), (-10, 80, -12.78), (28.5, 1, -32.71),
    (30, 0, None), (30, -5, None), (None, 50, None), (30, None, None),
])
def test_dew_point_laws(spark, temp, rh, expected):
    df = spark.createDataFrame([(None if temp is None else float(temp), rh)], "t float, h int")
    assert df.select(dew_point(F.col("t"), F.col("h"))).first()[0] == expected


def test_dew_point_at_saturation_is_the_rounded_temperature(spark):
    temps = [x / 4 for x in range(-80, 180)]
    df = spark.createDataFrame([(t,) for t in temps], "t float")
    for t, d in df.select("t", dew_point(F.col("t"), F.lit(100))).collect():
        assert d == round(t, 2)


def _instant(spark, iso_utc):
    return spark.createDataFrame([(dt.datetime.fromisoformat(iso_utc),)], "ts timestamp")


def test_iso_format(spark, zone):
    df = spark.createDataFrame([(1704067200, 0), (1704067200, 120000), (1704067200, 5)], "s long, us long")
    ts = F.timestamp_micros(F.col("s") * 1000000 + F.col("us"))
    got = [r[0] for r in df.select(iso_local(ts)).collect()]
    assert got == ["2024-01-01T07:00:00+07:00", "2024-01-01T07:00:00.120000+07:00",
                   "2024-01-01T07:00:00.000005+07:00"]


def test_partition_date_boundary(spark, zone):
    df = spark.createDataFrame([(1704128399,), (1704128400,), (None,)], "s long")
    got = [r[0] for r in df.select(local_date(F.timestamp_seconds("s"))).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
    hours = [r[0] for r in df.select(local_hour(F.timestamp_seconds("s"))).collect()]
    assert hours == [23, 0, None]


@pytest.mark.parametrize("text,expected_utc", [
    ("2024-01-01T07:00:00+07:00", "2024-01-01T00:00:00"),
    ("2024-01-01T07:00:00.12+07:00", "2024-01-01T00:00:00.120000"),
    ("2024-01-01T00:00:00.123456Z", "2024-01-01T00:00:00.123456"),
    ("2024-01-01T02:00:00-05:30", "2024-01-01T07:30:00"),
    ("n/a", None), ("2024-13-01T07:00:00+07:00", None), ("2024-02-30T07:00:00+07:00", None),
    ("Mon Jan 01 07:00:00 ICT 2024", None), ("2024-01-01 07:00:00+07:00", None),
    ("2024-01-01T07:00:00", None), ("2024-01-01T07:00:00.1234567+07:00", None), ("", None),
])
def test_parse_timestamp(spark, zone, text, expected_utc):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.unix_micros(parse_iso(F.col("t")))).first()[0]
    if expected_utc is None:
        assert got is None
    else:
        want = dt.datetime.fromisoformat(expected_utc).replace(tzinfo=UTC)
        assert got == round(want.timestamp() * 1_000_000)


def test_epoch_seconds_round_down(spark):
    df = spark.createDataFrame([(1704067200123456,), (-1,)], "us long")
    assert [r[0] for r in df.select(epoch_seconds(F.timestamp_micros("us"))).collect()] == [1704067200, -1]


def test_shortest_decimal(spark):
    values = [21.0, 105.7528, 0.00005, -12.5, 1e-7, 123456789.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()]
    assert got == ["21.0", "105.7528", "0.00005", "-12.5", "0.0000001", "123456789.0"]
    assert [float(g) for g in got] == values


def test_render_times_descends_into_structs_but_not_arrays(spark, zone):
    df = spark.sql("""SELECT timestamp_seconds(1704067200) AS t,
                             named_struct('a', timestamp_seconds(1704067201), 'b', 1,
                                          'c', named_struct('d', timestamp_seconds(1704067202))) AS s,
                             array(timestamp_seconds(1704067203)) AS xs, 'k' AS name""")
    from meteoflow.functions.timefmt import render_times
    row = render_times(df).first()
    assert row["t"] == "2024-01-01T07:00:00+07:00"
    assert row["s"]["a"] == "2024-01-01T07:00:01+07:00" and row["s"]["b"] == 1
    assert row["s"]["c"]["d"] == "2024-01-01T07:00:02+07:00"
    assert isinstance(row["xs"][0], dt.datetime) and row["name"] == "k"
