"""Planning the historical backfill from stored history.

The backfill walks back from each place's latest stored reading: 40 slots,
3 hours apart, the anchor itself excluded.  A place without history walks back
from five days before ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import MICROS_PER_DAY, MICROS_PER_HOUR, floor_hour

SLOTS = 40
STEP_HOURS = 3
LOOKBACK_DAYS = 5

# Default clock for planning: 2026-04-01 03:00 local time (UTC+7).
DEFAULT_AS_OF = dt.datetime(2026, 3, 31, 20, 0, tzinfo=dt.timezone.utc)


def as_of_column(as_of: dt.datetime) -> Column:
    """An aware datetime as a timestamp literal, independent of the session zone."""
    micros = round(as_of.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def latest_per_district(hist: DataFrame) -> DataFrame:
    """Greatest stored time per district (compared byte for byte)."""
    return hist.groupBy("district").agg(F.max("timestamp").alias("latest"))


def location_marks(places: DataFrame, marks: DataFrame) -> DataFrame:
    """Every place entry with its latest stored time, null when there is none."""
    return (places.join(marks, places["name"] == marks["district"], "left")
            .select(places["name"], places["lat"], places["lon"], marks["latest"]))


def anchor(mark: Column, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """The mark floored to the hour, else ``as_of`` floored to the hour minus the look-back."""
    default = F.timestamp_micros(F.unix_micros(floor_hour(as_of_column(as_of)))
                                 - F.lit(lookback_days * MICROS_PER_DAY))
    return F.coalesce(floor_hour(mark), default)


def backfill_anchor(places: DataFrame, marks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One anchor per distinct place name, and whether it comes from history."""
    names = places.select("name").distinct()
    joined = names.join(marks, names["name"] == marks["district"], "left")
    return joined.select("name", anchor(F.col("latest"), as_of).alias("anchor"),
                         F.col("latest").isNotNull().alias("from_history"))


def backfill_plan(places: DataFrame, marks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  slots: int = SLOTS, step_hours: int = STEP_HOURS) -> DataFrame:
    """Slots to fetch per place entry: anchor minus step times 1..slots.

    Each entry expands laterally into its slots, so the plan grows with the
    place list and never pairs places with each other.
    """
    marked = location_marks(places, marks).withColumn("anchor", anchor(F.col("latest"), as_of))
    step = step_hours * MICROS_PER_HOUR
    return (marked.select(F.col("name").alias("district"), "lat", "lon", "anchor",
                          F.explode(F.sequence(F.lit(1), F.lit(slots))).alias("slot_no"))
            .select("district", "lat", "lon", F.col("slot_no").cast("int").alias("slot_no"),
                    F.timestamp_micros(F.unix_micros("anchor") - F.col("slot_no") * F.lit(step)).alias("slot")))


def missing_slots(plan: DataFrame, hist: DataFrame) -> DataFrame:
    """Planned (district, slot) pairs that no stored row covers yet."""
    wanted = plan.select("district", "slot").distinct()
    stored = hist.select("district", F.col("timestamp").alias("slot"))
    return wanted.join(stored, ["district", "slot"], "left_anti")


def stale_places(places: DataFrame, marks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 max_age_hours: float = 6.0) -> DataFrame:
    """Configured place names with no stored reading in the ``max_age_hours`` before ``as_of``.

    hours_since is null for a place without any history.
    """
    names = places.select("name").distinct()
    joined = names.join(marks, names["name"] == marks["district"], "left")
    age = (F.unix_micros(as_of_column(as_of)) - F.unix_micros("latest")).cast("double") / F.lit(float(MICROS_PER_HOUR))
    return (joined.select("name", "latest", age.alias("hours_since"))
            .filter(F.col("hours_since").isNull() | (F.col("hours_since") > max_age_hours)))
