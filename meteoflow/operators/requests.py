"""Requests to the weather API, one row per call.

URLs carry no credential: the transport adds the key when it sends the
request, so a key never appears in a column, a plan or a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import epoch_seconds, shortest_decimal

DEFAULT_BASE = "https://api.wx-feed.invalid"
CURRENT_PATH = "/2.5/weather"
HISTORICAL_PATH = "/3.0/onecall/timemachine"


def _located(df: DataFrame, keep_incomplete: bool) -> DataFrame:
    return df if keep_incomplete else df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def current_requests(places: DataFrame, base: str = DEFAULT_BASE, keep_incomplete: bool = False) -> DataFrame:
    """One present-conditions request per place entry with both coordinates.

    With ``keep_incomplete`` entries missing a coordinate stay, with a null url.
    """
    url = F.concat(F.lit(f"{base}{CURRENT_PATH}?lat="), shortest_decimal(F.col("lat")),
                   F.lit("&lon="), shortest_decimal(F.col("lon")), F.lit("&units=metric"))
    return _located(places, keep_incomplete).select("name", url.alias("url"))


def historical_requests(plan: DataFrame, base: str = DEFAULT_BASE, keep_incomplete: bool = False) -> DataFrame:
    """One past-conditions request per planned slot with both coordinates."""
    url = F.concat(F.lit(f"{base}{HISTORICAL_PATH}?lat="), shortest_decimal(F.col("lat")),
                   F.lit("&lon="), shortest_decimal(F.col("lon")),
                   F.lit("&dt="), epoch_seconds(F.col("slot")).cast("string"), F.lit("&units=metric"))
    return _located(plan, keep_incomplete).select("district", "slot", url.alias("url"))
