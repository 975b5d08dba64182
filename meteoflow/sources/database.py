"""Stored history in a relational database, read over JDBC.

The backfill only needs the latest time per district, so the grouped maximum
is sent to the database as the query and only one row per district crosses
the wire.  A full scan can be split over ``partitions`` on a numeric or time
column.  Credentials go in ``properties`` (Spark redacts them in plans);
they are never part of a DataFrame column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_marks(spark: SparkSession, url: str, table: str = "weather_data",
               properties: dict[str, str] | None = None) -> DataFrame:
    """(district, latest) with the aggregation pushed to the database."""
    query = (f"SELECT district, MAX(timestamp) AS latest FROM {table} "
             "WHERE timestamp IS NOT NULL GROUP BY district")
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .options(**(properties or {})).load())


def read_history(spark: SparkSession, url: str, table: str, partition_column: str, lower: str, upper: str,
                 partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """(district, timestamp) rows, scanned in parallel ranges of ``partition_column``."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", str(partitions))
            .options(**(properties or {})).load().select("district", "timestamp"))


def write_history(history: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append (district, timestamp) rows to the database table in batches."""
    (history.select("district", "timestamp").write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", "10000").options(**(properties or {})).mode("append").save())
