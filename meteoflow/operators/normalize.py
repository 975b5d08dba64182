"""From fetch replies to wire records.

Current-conditions bodies are nested (``main``, ``wind``, ``clouds.all``,
``sys.sunrise``); past-conditions bodies are flat.  Both normalize to the 16
wire fields with times as ISO-8601 text in local time.  Values that are absent,
of the wrong JSON type or unreadable become null; :func:`conform` then keeps
the rows that fit the wire schema and :func:`rejects` quarantines the rest with
the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import jsonpath as J
from meteoflow.functions.timefmt import epoch_to_instant, iso_local, parse_iso
from meteoflow.functions.weather import dew_point
from meteoflow.schemas import FLOAT_COLUMNS, OBSERVATION_COLUMNS

DOUBLE_FIELDS = FLOAT_COLUMNS


def successful(replies: DataFrame, feed: str | None = None) -> DataFrame:
    """Replies with status 200, optionally of one feed."""
    ok = F.col("status") == 200
    if feed is not None:
        ok = ok & (F.col("feed") == feed)
    return replies.filter(ok)


def _weather(v: Column, root: str) -> dict[str, Column]:
    first = J.join_path(root, "weather[0]")
    return {"weather_main": J.get_string(v, f"{first}.main"),
            "weather_description": J.get_string(v, f"{first}.description"),
            "weather_id": J.get_int(v, f"{first}.id")}


def _iso_epoch(v: Column, path: str) -> Column:
    return iso_local(epoch_to_instant(J.get_long(v, path)))


def _current_fields(v: Column, configured_name: bool) -> dict[str, Column]:
    """The fields of a current-conditions body, but for the dew point, which it lacks."""
    return {
        "district": F.col("name") if configured_name else J.get_string(v, "$.name"),
        "timestamp": iso_local(F.col("fetched_at")),
        "sunrise": _iso_epoch(v, "$.sys.sunrise"),
        "sunset": _iso_epoch(v, "$.sys.sunset"),
        "temp": J.get_double(v, "$.main.temp"),
        "feels_like": J.get_double(v, "$.main.feels_like"),
        "pressure": J.get_double(v, "$.main.pressure"),
        "humidity": J.get_int(v, "$.main.humidity"),
        "clouds": J.get_int(v, "$.clouds.all"),
        "visibility": J.get_int(v, "$.visibility"),
        "wind_speed": J.get_double(v, "$.wind.speed"),
        "wind_deg": J.get_int(v, "$.wind.deg"),
        **_weather(v, "$"),
    }


def _historical_fields(v: Column, root: str) -> dict[str, Column]:
    """The fields of a past-conditions body, found under `root`."""

    def at(key: str) -> str:
        return J.join_path(root, key)

    return {
        "district": F.col("name"),
        "timestamp": _iso_epoch(v, at("dt")),
        "sunrise": _iso_epoch(v, at("sunrise")),
        "sunset": _iso_epoch(v, at("sunset")),
        "temp": J.get_double(v, at("temp")),
        "feels_like": J.get_double(v, at("feels_like")),
        "pressure": J.get_double(v, at("pressure")),
        "humidity": J.get_int(v, at("humidity")),
        "clouds": J.get_int(v, at("clouds")),
        "visibility": J.get_int(v, at("visibility")),
        "wind_speed": J.get_double(v, at("wind_speed")),
        "wind_deg": J.get_int(v, at("wind_deg")),
        **_weather(v, root),
        "dew_point": J.get_double(v, at("dew_point")),
    }


def normalize_current(replies: DataFrame, configured_name: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Successful current replies as the 16 fields, stamped with fetch time.

    The district is the payload's name, or with ``configured_name`` that of the
    request, which the backfill looks for; the dew point is computed from the
    payload's temperature and humidity. ``keep`` names reply columns to carry along.
    """
    parsed = successful(replies, "current").select(*dict.fromkeys(("reply_id", "name", "fetched_at", *keep)), J.parse(F.col("body")).alias("v"))
    fields = _current_fields(F.col("v"), configured_name)
    return (parsed.select("reply_id", *keep, *[value.alias(c) for c, value in fields.items()])
            .withColumn("dew_point", dew_point(F.col("temp"), F.col("humidity"))))


def normalize_historical(replies: DataFrame, root: str = "$", keep: tuple[str, ...] = ()) -> DataFrame:
    """Successful past-conditions replies as the 16 fields.

    Time, sunrise, sunset and dew point come from the payload, found under
    ``root`` (the body itself by default); the district is the configured name.
    ``keep`` names reply columns to carry along.
    """
    parsed = successful(replies, "historical").select(*dict.fromkeys(("reply_id", "name", *keep)), J.parse(F.col("body")).alias("v"))
    return parsed.select("reply_id", *keep, *[value.alias(c) for c, value in _historical_fields(F.col("v"), root).items()])


def all_present() -> Column:
    """True when none of the 16 wire fields is null."""
    return _complete()


def _complete() -> Column:
    cond = F.lit(True)
    for name in OBSERVATION_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def keep_where(condition: Column, *columns: Column) -> Column:
    """Generator yielding the columns for rows that meet ``condition``.

    Used as ``select(keep_where(...))`` instead of a filter over freshly
    derived columns: Catalyst does not push predicates through a generator,
    so the JSON extraction behind each column runs once per row rather than
    again inside a pushed-down filter.
    """
    return F.inline(F.array_compact(F.array(F.when(condition, F.struct(*columns)))))


def conform(normalized: DataFrame, strict: bool = False) -> DataFrame:
    """Rows with all 16 fields present, decimals narrowed to 32-bit floats.

    In strict mode the job fails on the first incomplete row instead of
    leaving it to :func:`rejects`.
    """
    keep = _complete()
    if strict:
        keep = F.when(keep, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("reply does not conform to the wire schema: "),
                                   F.col("reply_id").cast("string"))))
    extra = [F.col(c) for c in normalized.columns if c not in OBSERVATION_COLUMNS]
    cols = [F.col(c).cast("float").alias(c) if c in DOUBLE_FIELDS else F.col(c) for c in OBSERVATION_COLUMNS]
    return normalized.select(keep_where(keep, *extra, *cols))


def first_null_reason(fields: dict[str, Column] | None = None) -> Column:
    """'null:<field>' for the first of the 16 fields, in wire order, that is null; by default the columns of their names."""
    return F.coalesce(*[F.when((fields[c] if fields else F.col(c)).isNull(), F.lit(f"null:{c}")) for c in OBSERVATION_COLUMNS])


def conforming_readings(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The readings of both feeds' conforming replies under the configured names, with their reply_id and `keep`."""
    return (conform(normalize_current(replies, configured_name=True, keep=keep))
            .unionByName(conform(normalize_historical(replies, keep=keep))).withColumn("timestamp", parse_iso(F.col("timestamp"))))


def rejects(replies: DataFrame, root: str = "$", configured_name: bool = False) -> DataFrame:
    """Every reply that yields no conforming record, with the first reason.

    'status' for a reply other than 200 or a request without an answer (null), 'json' when the body is not a JSON object,
    otherwise the first null field after normalization.
    """
    v, answered = F.col("v"), F.col("status").eqNullSafe(200)
    current = _current_fields(v, configured_name)
    current["dew_point"] = dew_point(current["temp"], current["humidity"])
    reason = (F.when(~answered, F.lit("status")).when(~J.is_object(v), F.lit("json"))
              .when(F.col("feed") == "current", first_null_reason(current))
              .when(F.col("feed") == "historical", first_null_reason(_historical_fields(v, root))))
    parsed = replies.select("reply_id", "feed", "name", "fetched_at", "status", F.when(answered, J.parse(F.col("body"))).alias("v"))
    found = parsed.select("reply_id", "feed", reason.alias("reason"))
    return found.select(keep_where(F.col("reason").isNotNull(), F.col("reply_id"), F.col("feed"), F.col("reason")))


def union_feeds(current: DataFrame, historical: DataFrame) -> DataFrame:
    """Conforming records of both feeds as one stream, duplicates kept."""
    return (current.withColumn("feed", F.lit("current"))
            .unionByName(historical.withColumn("feed", F.lit("historical")))
            .select("reply_id", "feed", *OBSERVATION_COLUMNS))


def response_filter(replies: DataFrame, abort: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split replies into (passed, rejected) on status 200; a null status is a request without an answer.

    In abort mode, the current feed's behaviour, evaluating the passed rows
    fails with an error naming a failed request when any current reply failed.
    """
    cols = ["reply_id", "name", "feed", "slot", "body", "fetched_at"]
    passed = replies.filter(F.col("status") == 200).select(*cols)
    rejected = replies.filter(~F.col("status").eqNullSafe(200)).select(*cols, "status")
    if abort:
        failed = rejected.filter(F.col("feed") == "current").select(F.min(F.struct("reply_id", "status", "name")).alias("f")).select(
            F.when(F.col("f").isNotNull(),
                   F.raise_error(F.format_string("request %d for %s failed with status %d",
                                                 F.col("f.reply_id"), F.col("f.name"), F.col("f.status"))))
        )
        passed = passed.filter(failed.scalar().isNull())
    return passed, rejected
