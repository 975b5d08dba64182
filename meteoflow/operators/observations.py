"""The stored observation set shared by the analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.schemas import OBSERVATION_COLUMNS


def stored_rows(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """All rows of the merged and the raw table over the 16 observation columns.

    The merged table's ``date`` is dropped; duplicates stay.
    """
    return archive.select(*OBSERVATION_COLUMNS).unionByName(readings.select(*OBSERVATION_COLUMNS))


def observations(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct stored observations with a known time.

    Rows equal on all 16 columns (null equal to null) count once, wherever
    they are stored.  The null filter is applied before the distinct so that it
    reaches both Parquet scans.
    """
    return stored_rows(archive, readings).filter(F.col("timestamp").isNotNull()).distinct()


def history(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """(district, timestamp) of every stored row with a known time."""
    cols = ["district", "timestamp"]
    return (archive.select(*cols).unionByName(readings.select(*cols))
            .filter(F.col("timestamp").isNotNull()))
