"""Normalization edge cases and the two feeds end to end."""

from __future__ import annotations

import datetime as dt
import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import avro, normalize
from meteoflow.operators.backfill import latest_per_district
from meteoflow.operators.observations import history
from meteoflow.plans import feeds, jobs
from meteoflow.schemas import OBSERVATION_COLUMNS, REPLY_SCHEMA
from meteoflow.sources.fetch import CallableTransport
from meteoflow.sources.tables import Warehouse
from meteoflow.sources.topic import publish, read_topic
from meteoflow.workspace import run_folder
from tests.compare import assert_same_rows, spark_rows

T0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)

# Made-up API bodies for the tests, shaped like the two feeds' payloads.
CURRENT = {"name": "Quận 1", "sys": {"sunrise": 1704063600, "sunset": 1704106800},
           "main": {"temp": 30.0, "feels_like": 34.5, "pressure": 1008, "humidity": 70},
           "clouds": {"all": 40}, "visibility": 10000, "wind": {"speed": 3.6, "deg": 120},
           "weather": [{"id": 801, "main": "Clouds", "description": "few clouds"}]}
HISTORICAL = {"dt": 1704067200, "sunrise": 1704063600, "sunset": 1704106800, "temp": 30.0, "feels_like": 34.5,
              "pressure": 1008, "humidity": 70, "dew_point": 23.91, "clouds": 40, "visibility": 10000,
              "wind_speed": 3.6, "wind_deg": 120,
              "weather": [{"id": 801, "main": "Clouds", "description": "few clouds"}]}


def _variant(base, **changes):
    body = json.loads(json.dumps(base))
    for path, value in changes.items():
        node = body
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is KeyError:
            del node[keys[-1]]
        else:
            node[keys[-1]] = value
    return json.dumps(body)


CASES = [
    (1, "current", 200, json.dumps(CURRENT), None),
    (2, "current", 200, _variant(CURRENT, visibility=KeyError), "null:visibility"),
    (3, "current", 200, _variant(CURRENT, weather=[]), "null:weather_main"),
    (4, "current", 200, "{\"name\": \"x\", \"main\": ", "json"),
    (5, "current", 200, _variant(CURRENT, main__humidity=70.5), "null:humidity"),
    (6, "current", 200, _variant(CURRENT, main__humidity=0), "null:dew_point"),
    (7, "current", 200, _variant(CURRENT, weather=[{"id": 500, "main": "Rain", "description": "light rain"},
                                                   {"id": 801, "main": "Clouds", "description": "few"}]), None),
    (8, "current", 429, "{\"cod\": 429}", "status"),
    (9, "historical", 200, json.dumps(HISTORICAL), None),
    (10, "historical", 200, json.dumps({"lat": 1.0, "lon": 2.0, "data": [HISTORICAL]}), "null:timestamp"),
    (11, "historical", 500, "oops", "status"),
    (12, "current", 200, "[1, 2]", "json"),
    (13, "current", 200, _variant(CURRENT, name=5), "null:district"),
]


@pytest.fixture(scope="module")
def replies(spark):
    rows = [(rid, "Quận 1", feed, T0, "u", status, body, T0 + dt.timedelta(milliseconds=120))
            for rid, feed, status, body, _ in CASES]
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_reject_reasons(replies):
    got = {r["reply_id"]: r["reason"] for r in normalize.rejects(replies).collect()}
    assert got == {rid: why for rid, _, _, _, why in CASES if why is not None}


def test_normalized_values(replies):
    cur = {r["reply_id"]: r for r in normalize.normalize_current(replies).collect()}
    assert cur[1]["timestamp"] == "2024-01-01T07:00:00.120000+07:00"
    assert cur[1]["sunrise"] == "2024-01-01T06:00:00+07:00" and cur[1]["dew_point"] == 23.91
    assert cur[7]["weather_main"] == "Rain" and cur[7]["weather_id"] == 500
    assert cur[4]["district"] is None and cur[5]["humidity"] is None and cur[5]["temp"] == 30.0
    his = {r["reply_id"]: r for r in normalize.normalize_historical(replies).collect()}
    assert his[9]["timestamp"] == "2024-01-01T07:00:00+07:00" and his[9]["dew_point"] == 23.91
    assert his[10]["timestamp"] is None
    wrapped = {r["reply_id"]: r for r in normalize.normalize_historical(replies, "$.data[0]").collect()}
    assert wrapped[10]["timestamp"] == "2024-01-01T07:00:00+07:00"


def test_response_filter_modes(replies):
    passed, rejected = normalize.response_filter(replies)
    assert passed.count() == 11 and rejected.count() == 2
    strict, _ = normalize.response_filter(replies, abort=True)
    with pytest.raises(Exception, match="failed with status"):
        strict.collect()


def test_strict_conform_fails(replies):
    with pytest.raises(Exception, match="does not conform"):
        normalize.conform(normalize.normalize_current(replies), strict=True).collect()


def test_current_feed_over_a_transport(spark):
    places = spark.createDataFrame([("Quận 1", 10.77, 106.7), ("Quận 3", 10.78, 106.68), ("Xa", None, 106.0)],
                                   "name string, lat double, lon double")

    def send(url):  # made-up API: succeeds for one place, rate-limits the other
        return (200, json.dumps(CURRENT)) if "lat=10.77&" in url else (429, "{\"cod\": 429}")

    work = run_folder(spark, "feed-test")
    sent = feeds.run_current_feed(spark, places, CallableTransport(send), work,
                                  partial(publish, path=f"{work}/topic", topic="weather"))
    assert sent.count() == 1
    assert bytes(sent.first()["value"])[:5] == avro.header(1)
    topic = read_topic(spark, f"{work}/topic")
    assert topic.count() == 1 and topic.filter(F.col("key").isNull()).count() == 1
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert [r["reason"] for r in rejects] == ["status"] * 2  # one was refused, one had no coordinates to ask for
    stored = spark.read.parquet(f"{work}/responses")
    assert stored.filter(F.col("url").contains("appid")).count() == 0


def _decoded(df):
    return df.select("reply_id", avro.decode(F.col("value")).alias("r")).select("reply_id", "r.*")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_historical_backfill_uses_only_planned_slots(spark, roots, scale):
    root = roots[scale]
    w = Warehouse(spark, root)
    plan = jobs.backfill_plan(spark, root).select(F.col("district").alias("name"), "slot").distinct()
    expected_ids = (w.replies().filter("feed = 'historical'").join(plan, ["name", "slot"], "left_semi")
                    .select("reply_id"))
    conforming = normalize.conform(normalize.normalize_historical(w.replies()))
    want = conforming.join(expected_ids, "reply_id", "left_semi").select("reply_id", *OBSERVATION_COLUMNS)
    got = _decoded(jobs.historical_backfill(spark, root))
    assert_same_rows(spark_rows(got), spark_rows(want), "historical backfill")
    assert latest_per_district(history(w.archive(), w.readings())).count() > 0


def test_publishing_again_continues_the_offsets(spark):
    path = f"{run_folder(spark, 'topic-test')}/topic"
    for text in ("first", "second"):
        publish(spark.range(4).select(F.lit(text).cast("binary").alias("value")), path, "weather")
    topic = read_topic(spark, path)
    assert topic.select("topic", "partition", "offset").distinct().count() == topic.count() == 8
    ends = topic.groupBy(F.col("value").cast("string").alias("text")).agg(F.min("offset"), F.max("offset"))
    spans = {r[0]: r[1:] for r in ends.collect()}
    assert spans["first"][1] < spans["second"][0]
