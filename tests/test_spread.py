"""Rain events and the weather at events against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meteoflow.functions import jsonpath
from meteoflow.operators import series, spread
from meteoflow.operators.observations import observations
from meteoflow.operators.spread import temperature_map, weather_at
from meteoflow.plans import jobs
from meteoflow.sources.tables import Warehouse

EPOCH = dt.datetime(1970, 1, 1)
HOURS_3 = dt.timedelta(hours=3)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rain_events(spark, roots, scale):
    w = Warehouse(spark, roots[scale])
    spots, seen = defaultdict(list), defaultdict(list)
    for p in w.places().collect():
        if p.name is not None:
            spots[p.name] += [(p.lat, p.lon)] if p.lat is not None and p.lon is not None else []
    for r in observations(w.archive(), w.readings()).select("district", "timestamp", "weather_main").collect():
        if r.district in spots:
            seen[(r.timestamp - EPOCH) // HOURS_3, r.district].append(r.weather_main in ("Rain", "Thunderstorm"))
    near = {a: [b for b in spots if b != a and any(km(p, q) <= 10 for p in spots[a] for q in spots[b])] for a in spots}
    left, expected = {k for k, rain in seen.items() if 2 * sum(rain) >= len(rain)}, set()
    while left:
        event, queue = [], [left.pop()]
        while queue:
            s, name = queue.pop()
            event.append((s, name))
            linked = {(s - 1, name), (s + 1, name), *((s, other) for other in near[name])} & left
            left -= linked
            queue += linked
        (s, name), (last, _) = min(event, key=lambda e: (e[0], e[1].encode())), max(event)
        expected.add((EPOCH + s * HOURS_3, name, EPOCH + last * HOURS_3, len({n for _, n in event}), len(event)))
    found = [tuple(r) for r in jobs.rain_events(spark, roots[scale]).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_weather_at_events(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 1, 1)
    temps = [1.0, 2.0, None, math.nan]
    stored = [(rng.choice(["a", "b", None]), start + dt.timedelta(minutes=rng.randrange(0, 3_000, 10)) if k % 9 else None,
               rng.choice(temps), rng.choice(["Rain", "Clear", None])) for k in range(150)]
    events = [(k, start + dt.timedelta(minutes=rng.randrange(-200, 3_400, 10)) if k % 11 else None, rng.choice(["a", "b", "c", None])) for k in range(200)]
    events += events[:20]

    def order(r):
        return (r[2] is None, math.inf if r[2] is None or math.isnan(r[2]) else r[2], r[2] is None or math.isnan(r[2]), r[3] is None, r[3] or "")

    def plain(event):
        _, at, place = event
        fits = [r for r in stored if None not in (at, place, r[1]) and r[0] == place and at - HOURS_3 <= r[1] <= at]
        if not fits:
            return (*event, None, None, None)
        latest = max(r[1] for r in fits)
        return (*event, *min((r for r in fits if r[1] == latest), key=order)[1:])

    rows = spark.createDataFrame(stored, "district string, timestamp timestamp, temp float, weather_main string")
    asked = spark.createDataFrame(events, "event_id long, happened_at timestamp, place string")
    found = weather_at(asked, rows).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, map(plain, events)))
    assert weather_at(asked, rows.limit(0)).where("observed_at is null").count() == len(events)


def test_places_without_finite_coordinates_have_no_part_in_the_map(spark, roots):
    places = spark.createDataFrame([("a", math.nan, 100.0), ("a", None, 100.0), ("a", 20.0, math.inf), ("a", 20.0, 100.0)], "name string, lat double, lon double")
    readings = spark.createDataFrame([("a", dt.datetime(2026, 1, 1), 20.0), ("a", dt.datetime(2026, 1, 1), math.nan)], "district string, timestamp timestamp, temp float")
    rows = temperature_map(readings, places).collect()
    assert {(r.lat10, r.lon10) for r in rows} == {(y, x) for y in range(197, 204) for x in range(997, 1004) if km((20, 100), (y / 10, x / 10)) <= 15}
    assert all(r.temp == pytest.approx(20) and r.stations == 1 for r in rows)


def test_last_value_of_a_repeated_key_counts(spark):
    bodies = spark.createDataFrame([('{"name": "x", "name": "y"}',), ('{"name": "x"',)], "body string")
    assert [r[0] for r in bodies.select(jsonpath.get_string(jsonpath.parse(F.col("body")), "$.name")).collect()] == ["y", None]


def _close_places(spark, slots):
    """Five places within 10 km, and a rainy reading of each in every slot; the last place is 9 degrees warmer in slot 70."""
    places = spark.range(5).selectExpr("concat('p', id) as name", "10.0 + id / 100 as lat", "106.0 as lon")
    rows = places.crossJoin(spark.range(slots).withColumnRenamed("id", "s")).selectExpr(
        "name as district", "timestamp_seconds(s * 10800) as timestamp", "'Rain' as weather_main", "cast(if(name = 'p4' and s = 70, 30, 21) as float) as temp")
    return places, rows


def test_long_rain_is_linked_by_runs_of_slots(spark, monkeypatch):
    places, rows = _close_places(spark, 80)
    links = []
    found = spread.connected_components
    monkeypatch.setattr(spread, "connected_components", lambda edges: links.append(edges.count()) or found(edges))
    events = [(r.name, r.places, r.wet, r.last_slot - r.first_slot) for r in spread.rain_events(rows, places).collect()]
    assert events == [("p0", 5, 400, dt.timedelta(hours=79 * 3))]
    assert links == [10]


def test_temperatures_go_to_neighbours_in_blocks(spark, monkeypatch):
    places, rows = _close_places(spark, 80)
    sent = []
    kept = series.stored
    monkeypatch.setattr(series, "stored", lambda frame, label: sent.append(frame.count()) or kept(frame, label))
    found = [(r.name, r.temp, r.neighbours, r.neighbour_temp) for r in series.buddy_check(rows, places).collect()]
    assert found == [("p4", 30.0, 4, 21.0)]
    assert sent == [10]
