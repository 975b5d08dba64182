"""Normalization of randomly shaped current-conditions bodies against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from meteoflow.operators import normalize
from meteoflow.schemas import REPLY_SCHEMA

LOCAL = dt.timezone(dt.timedelta(hours=7))
FETCHED = dt.datetime(2026, 3, 1, 0, 0, 0, 120000, tzinfo=dt.timezone.utc)
MISSING = object()

# Made-up payload values of every JSON type, to perturb each field.
numbers = st.one_of(st.integers(-5, 120), st.floats(-40, 60, allow_nan=False).map(lambda x: round(x, 2)))
scalars = st.one_of(numbers, st.text(max_size=5), st.booleans(), st.none())
field = st.one_of(st.just(MISSING), scalars)
weather_item = st.fixed_dictionaries({}, optional={"id": scalars, "main": scalars, "description": scalars})
weather = st.one_of(st.just(MISSING), st.lists(weather_item, max_size=2), weather_item, scalars)


def _obj(**parts):
    return {k: v for k, v in parts.items() if v is not MISSING}


bodies = st.builds(
    lambda name, temp, feels, pressure, humidity, clouds, vis, speed, deg, rise, sset, w: _obj(
        name=name, main=_obj(temp=temp, feels_like=feels, pressure=pressure, humidity=humidity),
        clouds=_obj(all=clouds), visibility=vis, wind=_obj(speed=speed, deg=deg),
        sys=_obj(sunrise=rise, sunset=sset), weather=w),
    field, field, field, field, field, field, field, field, field,
    st.one_of(st.just(MISSING), st.integers(1_700_000_000, 1_800_000_000), numbers),
    st.one_of(st.just(MISSING), st.integers(1_700_000_000, 1_800_000_000)), weather)


def _get(obj, *keys):
    for k in keys:
        if isinstance(k, int):
            if not isinstance(obj, list) or len(obj) <= k:
                return MISSING
        elif not isinstance(obj, dict) or k not in obj:
            return MISSING
        obj = obj[k]
    return obj


def _string(v):
    return v if isinstance(v, str) else None


def _int(v):
    ok = isinstance(v, int) and not isinstance(v, bool) and -(1 << 31) <= v < (1 << 31)
    return v if ok else None


def _double(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _iso(seconds):
    if not isinstance(seconds, int) or isinstance(seconds, bool):
        return None
    return dt.datetime.fromtimestamp(seconds, LOCAL).strftime("%Y-%m-%dT%H:%M:%S") + "+07:00"


def _dew(t, rh):
    if t is None or rh is None or rh <= 0:
        return None
    g = 17.27 * t / (237.7 + t) + math.log(rh / 100.0)
    x = 237.7 * g / (17.27 - g)
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def expected(body):
    temp, humidity = _double(_get(body, "main", "temp")), _int(_get(body, "main", "humidity"))
    return (_string(_get(body, "name")), "2026-03-01T07:00:00.120000+07:00",
            _iso(_get(body, "sys", "sunrise")), _iso(_get(body, "sys", "sunset")),
            temp, _double(_get(body, "main", "feels_like")), _double(_get(body, "main", "pressure")), humidity,
            _int(_get(body, "clouds", "all")), _int(_get(body, "visibility")),
            _double(_get(body, "wind", "speed")), _int(_get(body, "wind", "deg")),
            _string(_get(body, "weather", 0, "main")), _string(_get(body, "weather", 0, "description")),
            _int(_get(body, "weather", 0, "id")), _dew(temp, humidity))


@settings(max_examples=15, deadline=None)
@given(st.lists(bodies, min_size=1, max_size=25))
def test_normalize_current_follows_the_typing_rules(spark, batch):
    rows = [(i, "x", "current", FETCHED, "u", 200, json.dumps(b), FETCHED) for i, b in enumerate(batch)]
    got = {r["reply_id"]: tuple(r)[1:] for r in
           normalize.normalize_current(spark.createDataFrame(rows, REPLY_SCHEMA)).collect()}
    for i, body in enumerate(batch):
        assert got[i] == expected(body), (body, got[i])


flat = st.builds(
    lambda dt_, rise, sset, temp, feels, pressure, humidity, dew, clouds, vis, speed, deg, w: _obj(
        dt=dt_, sunrise=rise, sunset=sset, temp=temp, feels_like=feels, pressure=pressure, humidity=humidity,
        dew_point=dew, clouds=clouds, visibility=vis, wind_speed=speed, wind_deg=deg, weather=w),
    st.one_of(st.just(MISSING), st.integers(1_700_000_000, 1_800_000_000), numbers),
    st.one_of(st.just(MISSING), st.integers(1_700_000_000, 1_800_000_000)),
    st.one_of(st.just(MISSING), st.integers(1_700_000_000, 1_800_000_000)),
    field, field, field, field, field, field, field, field, field, weather)


def expected_flat(body):
    return ("Place", _iso(_get(body, "dt")), _iso(_get(body, "sunrise")), _iso(_get(body, "sunset")),
            _double(_get(body, "temp")), _double(_get(body, "feels_like")), _double(_get(body, "pressure")),
            _int(_get(body, "humidity")), _int(_get(body, "clouds")), _int(_get(body, "visibility")),
            _double(_get(body, "wind_speed")), _int(_get(body, "wind_deg")),
            _string(_get(body, "weather", 0, "main")), _string(_get(body, "weather", 0, "description")),
            _int(_get(body, "weather", 0, "id")), _double(_get(body, "dew_point")))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(flat, st.booleans()), min_size=1, max_size=25))
def test_normalize_historical_follows_the_typing_rules(spark, batch):
    # Some bodies are wrapped in an envelope; they read only through the root path.
    texts = [json.dumps({"lat": 1.0, "data": [b]} if wrapped else b) for b, wrapped in batch]
    rows = [(i, "Place", "historical", FETCHED, "u", 200, t, FETCHED) for i, t in enumerate(texts)]
    replies = spark.createDataFrame(rows, REPLY_SCHEMA)
    top = {r["reply_id"]: tuple(r)[1:] for r in normalize.normalize_historical(replies).collect()}
    inner = {r["reply_id"]: tuple(r)[1:] for r in normalize.normalize_historical(replies, "$.data[0]").collect()}
    for i, (body, wrapped) in enumerate(batch):
        want = expected_flat(body)
        assert (inner if wrapped else top)[i] == want, (body, wrapped)
        if wrapped:
            assert top[i][1:] == (None,) * 15
