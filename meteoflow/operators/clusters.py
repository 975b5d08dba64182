"""Groups of configured places lying close together.

Places are sorted into a grid over 3-D unit vectors. Its cells are so small that
all places of one cell are within the link distance of each other, so each is
linked to one of them only, and two cells need one link. Distances are measured
between places of neighbouring cells alone.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.components import connected_components
from meteoflow.workspace import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM):
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def in_cells(places: DataFrame, km: float) -> DataFrame:
    """Each located place (name, lat, lon) with its grid cell, whose diagonal is just under ``km``."""
    edge = 2 * math.sin(km / (2 * EARTH_RADIUS_KM)) / math.sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("lat"), F.radians("lon")
    vector = {"i": F.cos(lat) * F.cos(lon), "j": F.cos(lat) * F.sin(lon), "k": F.sin(lat)}
    cell = F.struct(*[F.floor(v / F.lit(edge)).cast("bigint").alias(n) for n, v in vector.items()])
    return (places.filter(F.col("name").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("name", "lat", "lon", cell.alias("cell")).distinct())


def place_links(places: DataFrame, km: float) -> DataFrame:
    """Links (a, b) between place names that join exactly the places chained by steps of at most ``km``."""
    points = in_cells(places, km)
    cells = points.groupBy("cell").agg(F.min("name").alias("head"))
    within = points.join(cells, "cell").select(F.col("head").alias("a"), F.col("name").alias("b"))
    # Places within the distance are at most two cells apart; half of the directions meet each pair once.
    shifts = [s for s in itertools.product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    shift = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(s, "ijk")]) for s in shifts]))
    moved = F.struct(*[(F.col(f"cell.{n}") + F.col(f"shift.{n}")).alias(n) for n in "ijk"])
    near = (cells.select(F.col("head").alias("a"), "cell", shift.alias("shift"))
            .select("a", F.col("cell").alias("cell_a"), moved.alias("cell_b"))
            .join(cells.select(F.col("head").alias("b"), F.col("cell").alias("cell_b")), "cell_b"))
    for end in "ab":
        near = near.join(points.select(F.col("cell").alias(f"cell_{end}"), F.col("lat").alias(f"lat_{end}"),
                                       F.col("lon").alias(f"lon_{end}")), f"cell_{end}")
    distance = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return within.unionByName(near.filter(distance <= km).select("a", "b")).distinct()


def place_clusters(places: DataFrame, km: float = 2.0) -> DataFrame:
    """Each located place name with its cluster (least member name) and cluster size."""
    ensure_checkpoint_dir(places.sparkSession)
    members = connected_components(place_links(places, km).checkpoint())
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return members.join(sizes, "component").select(F.col("node").alias("name"), F.col("component").alias("cluster"), "size")
