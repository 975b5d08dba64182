"""The configured location list: a JSON array of {name, lat, lon} objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.schemas import LOCATION_SCHEMA


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Places from JSON array files, read with an explicit schema.

    Entries keep their exact text and repeats; a missing coordinate is null.
    """
    return spark.read.schema(LOCATION_SCHEMA).option("multiLine", "true").json(path)
