"""Evenly spaced series per place, and comparison with nearby places."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import slot_index, slot_start
from meteoflow.operators.clusters import great_circle_km, in_cells
from meteoflow.workspace import stored

SLOT_SECONDS = 3 * 3600
#: Slots of a place that are compared with its neighbours together.
BLOCK_SLOTS = 64
MEASURES = ["temp", "humidity", "pressure"]


def regular_series(observations: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """One row per district and slot from its first to its last observation, without gaps.

    n counts the slot's observations and the measures are their means. Empty slots are interpolated linearly
    between the means of the nearest slots before and after. Each gap is filled from its two ends, which the slot
    before it knows, so ordering runs over one row per slot that has observations.
    """
    slots = (observations.filter(F.col("timestamp").isNotNull())
             .groupBy("district", slot_index(F.col("timestamp"), slot_seconds).alias("s"))
             .agg(F.count("*").alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in MEASURES]))
    following = F.lead(F.struct("s", *MEASURES)).over(Window.partitionBy("district").orderBy("s"))
    steps = F.sequence(F.lit(0), F.coalesce(F.col("next.s") - F.col("s") - 1, F.lit(0)))
    filled = slots.withColumn("next", following).select("*", F.explode(steps).alias("k"))
    part = F.col("k") / (F.col("next.s") - F.col("s"))
    return filled.select(
        "district", slot_start(F.col("s") + F.col("k"), slot_seconds).alias("slot"),
        F.when(F.col("k") == 0, F.col("n")).otherwise(F.lit(0)).alias("n"),
        *[F.when(F.col("k") == 0, F.col(c)).otherwise(F.col(c) + (F.col(f"next.{c}") - F.col(c)) * part).alias(c) for c in MEASURES])


def neighbouring_names(places: DataFrame, km: float) -> DataFrame:
    """Pairs (name, other), in both directions, of distinct place names with entries at most `km` apart."""
    points = in_cells(places, km)
    # Places within the distance are at most two cells apart.
    shifts = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(s, "ijk", strict=True)])
                                 for s in itertools.product(range(-2, 3), repeat=3)]))
    moved = F.struct(*[(F.col(f"cell.{n}") + F.col(f"shift.{n}")).alias(n) for n in "ijk"])
    near = points.select("name", "lat", "lon", "cell", shifts.alias("shift")).select("name", "lat", "lon", moved.alias("cell"))
    others = points.select(F.col("name").alias("other"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "cell")
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    return near.join(others, "cell").filter((F.col("name") != F.col("other")) & (distance <= km)).select("name", "other").distinct()


def buddy_check(observations: DataFrame, places: DataFrame, km: float = 10.0, limit: float = 2.0, least: int = 3,
                slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Places whose mean temperature in a slot is over `limit` degrees from the median of their neighbours.

    Only slots in which `least` or more places within `km` report count. Names match byte for byte.
    """
    means = (observations.filter(F.col("timestamp").isNotNull()).join(places.select(F.col("name").alias("district")).distinct(), "district", "left_semi")
             .groupBy(F.col("district").alias("name"), slot_index(F.col("timestamp"), slot_seconds).alias("s"))
             .agg(F.avg(F.col("temp").cast("double")).alias("temp")))
    # A place's temperatures go to all its neighbours, so they travel as one row for each block of slots.
    block, steps = F.floor(F.col("s") / BLOCK_SLOTS).alias("block"), F.sequence(F.lit(0), F.lit(BLOCK_SLOTS - 1))
    entry = F.struct(F.pmod("s", F.lit(BLOCK_SLOTS)).cast("int").alias("k"), "temp")
    blocks = stored(means.groupBy("name", block).agg(F.map_from_entries(F.collect_list(entry)).alias("of"))
                    .select("name", "block", F.transform(steps, lambda k: F.map_contains_key("of", k)).alias("known"),
                            F.transform(steps, lambda k: F.col("of")[k]).alias("temps")), "blocks")
    around = (neighbouring_names(places, km).join(blocks.withColumnRenamed("name", "other"), "other")
              .groupBy("name", "block").agg(F.collect_list(F.struct("known", "temps")).alias("near")))

    def compared(k):
        return F.struct(k.alias("k"), F.col("temps")[k].alias("temp"), F.size(F.filter("near", lambda x: x["known"][k])).alias("neighbours"),
                        F.array_sort(F.filter(F.transform("near", lambda x: x["temps"][k]), lambda t: t.isNotNull())).alias("sorted"))

    middle = (F.get("sorted", F.floor((F.size("sorted") - 1) / 2).cast("int")) + F.get("sorted", F.floor(F.size("sorted") / 2).cast("int"))) / 2
    return (blocks.join(around, ["name", "block"]).select("name", "block", F.inline(F.transform(F.filter(steps, lambda k: F.col("known")[k]), compared)))
            .filter(F.col("neighbours") >= least).select("name", (F.col("block") * BLOCK_SLOTS + F.col("k")).alias("s"), "temp", "neighbours", middle.alias("neighbour_temp"))
            .filter(F.abs(F.col("temp") - F.col("neighbour_temp")) > limit)
            .select("name", slot_start(F.col("s"), slot_seconds).alias("slot"), "temp", "neighbours", "neighbour_temp"))
