"""Weather spread over space and time: a temperature grid, rain events, and the weather at a user's own events."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import slot_index, slot_start
from meteoflow.operators.clusters import EARTH_RADIUS_KM, great_circle_km
from meteoflow.operators.components import connected_components
from meteoflow.operators.series import SLOT_SECONDS, neighbouring_names
from meteoflow.workspace import stored

RAINY = ["Rain", "Thunderstorm"]


def grid_points(stations: DataFrame, km: float) -> DataFrame:
    """Points of the grid of tenths of a degree within `km` of each of `stations` (name, lat, lon), with the distance d."""
    reach = math.degrees(km / EARTH_RADIUS_KM)
    # A circle of this radius spans more degrees of longitude the nearer it lies to a pole.
    ratio = F.try_divide(F.lit(math.sin(math.radians(reach))), F.cos(F.radians("lat")))
    across = F.when(F.abs("lat") + reach < 90, F.degrees(F.asin(ratio))).otherwise(180.0)

    def tenths(middle: str, half: Column) -> Column:
        return F.explode(F.sequence(F.ceil((F.col(middle) - half) * 10 - 1e-6).cast("int"), F.floor((F.col(middle) + half) * 10 + 1e-6).cast("int")))

    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat10") / 10, F.col("lon10") / 10)
    return (stations.select("*", across.alias("across"), tenths("lat", F.lit(reach)).alias("lat10")).filter(F.abs("lat10") <= 900)
            .select("*", tenths("lon", F.col("across")).alias("lon10"))
            .select("name", "lat10", "lon10", distance.alias("d")).filter(F.col("d") <= km))


def temperature_map(observations: DataFrame, places: DataFrame, km: float = 15.0, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Temperatures on a grid of tenths of a degree for every slot, from the stations within `km` of each point.

    A station is a distinct entry of `places` with finite coordinates; its temperature is the mean of the slot's finite
    readings under its name. Stations weigh 1 / (1 + d²) at a distance of d km. Points without a station have no row.
    """
    finite = [F.abs(c) < math.inf for c in ("lat", "lon")]
    stations = places.select("name", "lat", "lon").filter(finite[0] & finite[1]).distinct()
    means = (observations.filter(F.col("timestamp").isNotNull() & (F.abs("temp") < math.inf))
             .groupBy(F.col("district").alias("name"), slot_index(F.col("timestamp"), slot_seconds).alias("s"))
             .agg(F.avg(F.col("temp").cast("double")).alias("temp")))
    weight = 1 / (1 + F.col("d") * F.col("d"))
    return (means.join(grid_points(stations, km), "name").groupBy("lat10", "lon10", "s")
            .agg(F.count("*").alias("stations"), (F.sum(F.col("temp") * weight) / F.sum(weight)).alias("temp"))
            .select("lat10", "lon10", slot_start(F.col("s"), slot_seconds).alias("slot"), "stations", "temp"))


def rain_events(observations: DataFrame, places: DataFrame, km: float = 10.0, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Rain followed over places and time: its first slot and place, last slot, number of places, and of wet slots of places.

    A place is wet in a slot if at least half of its readings there report rain or a thunderstorm. Wet slots belong to one
    event if they follow each other at one place, or coincide at places within `km`, directly or in steps.
    """
    rainy = F.coalesce(F.col("weather_main").isin(RAINY), F.lit(False)).cast("int")
    slots = (observations.filter(F.col("timestamp").isNotNull())
             .join(places.select(F.col("name").alias("district")).distinct(), "district", "left_semi")
             .groupBy(F.col("district").alias("name"), slot_index(F.col("timestamp"), slot_seconds).alias("s"))
             .agg(F.sum(rainy).alias("rainy"), F.count("*").alias("n"))
             .filter(F.col("rainy") * 2 >= F.col("n")).select("name", "s", F.monotonically_increasing_id().alias("id")))
    # Slots that follow each other at one place are a run, told by the number of one of them. Only runs are linked.
    slots = stored(slots, "slots").withColumn("start", F.col("s") - F.row_number().over(Window.partitionBy("name").orderBy("s")))
    wet = stored(slots.select("name", "s", F.min("id").over(Window.partitionBy("name", "start")).alias("run")), "wet")
    pairs = neighbouring_names(places, km).filter("name < other")
    beside = stored(wet.join(pairs, "name").select("other", "s", F.col("run").alias("a"))
                    .join(wet.select(F.col("name").alias("other"), "s", F.col("run").alias("b")), ["other", "s"]).select("a", "b").distinct(), "beside")
    events = connected_components(beside).withColumnRenamed("node", "run")
    runs = wet.groupBy("run", "name").agg(F.min("s").alias("s"), F.max("s").alias("last"), F.count("*").alias("wet"))
    return (runs.join(events, "run", "left").groupBy(F.coalesce("component", "run").alias("event"))
            .agg(F.min(F.struct("s", "name")).alias("first"), F.max("last").alias("last"), F.count_distinct("name").alias("places"), F.sum("wet").alias("wet"))
            .select(slot_start(F.col("first.s"), slot_seconds).alias("first_slot"), F.col("first.name").alias("name"),
                    slot_start(F.col("last"), slot_seconds).alias("last_slot"), "places", "wet"))


def weather_at(events: DataFrame, stored_rows: DataFrame, max_age: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """`events` (with happened_at and place) with observed_at, temp and weather_main of the latest reading of the place.

    Readings after an event or more than `max_age` before it don't count; without one, or without a time or place, the
    three columns are null. Of readings of one instant, that with the least temp counts, then that with the least
    weather_main; nulls come last. Every row of `events` returns once.

    Events and readings are sorted together by place and span of `max_age`. Each span also sees the readings of the span
    before it, so no place needs a task of its own.
    """
    span = int(max_age.total_seconds())
    choice = F.min(F.struct(F.col("temp").isNull(), "temp", F.col("weather_main").isNull(), "weather_main"))
    readings = (stored_rows.filter(F.col("timestamp").isNotNull() & F.col("district").isNotNull())
                .groupBy(F.col("district").alias("place"), F.col("timestamp").alias("at")).agg(choice.alias("r"))
                .select("place", "at", F.struct("at", "r.temp", "r.weather_main").alias("reading")))
    s = slot_index(F.col("at"), span)
    seen = readings.select("place", F.explode(F.array(s, s + 1)).alias("s"), "at", "reading")
    event = F.struct(*[events[c] for c in events.columns]).alias("event")
    timed = F.col("happened_at").isNotNull() & F.col("place").isNotNull()
    asked = events.filter(timed).select("place", F.col("happened_at").alias("at"), event).select("place", s.alias("s"), "at", "event")
    both = asked.unionByName(seen, allowMissingColumns=True)
    order = Window.partitionBy("place", "s").orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = both.select("event", "at", F.last("reading", ignorenulls=True).over(order).alias("reading")).filter(F.col("event").isNotNull())
    fresh = F.when(F.col("at") <= F.col("reading.at") + F.lit(max_age), F.col("reading"))
    found = latest.select("event", fresh.alias("reading"))
    unknown = events.filter(~timed).select(event, F.lit(None).cast(found.schema["reading"].dataType).alias("reading"))
    return found.union(unknown).select("event.*", F.col("reading.at").alias("observed_at"), "reading.temp", "reading.weather_main")
