"""Readers for the stored tables.

A warehouse folder holds one Parquet table per name: ``places``, ``replies``,
``messages``, ``readings`` (the raw table) and ``archive`` (the merged table).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoflow.schemas import MERGED_SCHEMA, OBSERVATION_COLUMNS, RAW_SCHEMA


class Warehouse:
    """The tables under one root folder, read lazily with column pruning."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def places(self) -> DataFrame:
        return self.table("places")

    def replies(self) -> DataFrame:
        return self.table("replies")

    def topic(self) -> str:
        """Path of the messages table for streams, which take a folder or a pattern but no single file."""
        return f"{self.root}/messages.parque[t]"

    def messages(self) -> DataFrame:
        return self.table("messages")

    def readings(self) -> DataFrame:
        """The raw table; empty before the first ingest."""
        return read_raw_table(self.spark, self.path("readings")).select(*OBSERVATION_COLUMNS)

    def archive(self) -> DataFrame:
        """The merged table, with its ``date`` partition column; empty before the first merge."""
        return read_parquet_or_empty(self.spark, self.path("archive"), MERGED_SCHEMA)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a fixed schema; a missing folder reads as zero rows.

    With an explicit schema Spark reads a folder without data files as empty;
    only a path that does not exist raises, and that case is mapped to an empty
    frame of the same schema.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw observation table with its fixed 16-column schema."""
    return read_parquet_or_empty(spark, path, RAW_SCHEMA)
