"""Repair the merged table: configured place names, true local dates, no duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import jsonpath as J
from meteoflow.operators.normalize import successful
from meteoflow.plans.compaction import with_partition_date
from meteoflow.schemas import MERGED_SCHEMA


def payload_names(replies: DataFrame, places: DataFrame) -> DataFrame:
    """Names that the API uses and no place is configured by: (alias, name, names).

    `names` counts the configured names that go by the alias. It is ambiguous if there are several,
    or if the one `name` isn't configured any more; then `name` is null.
    """
    used = (successful(replies, "current").select("name", J.get_string(J.parse(F.col("body")), "$.name").alias("alias"))
            .distinct().filter(F.col("alias").isNotNull()))
    configured = places.select("name").distinct()
    unknown = used.join(configured.withColumnRenamed("name", "alias"), "alias", "left_anti")
    single = unknown.groupBy("alias").agg(F.min("name").alias("only"), F.count("*").alias("names"))
    return (single.join(configured, F.col("only") == F.col("name"), "left")
            .select("alias", F.when(F.col("names") == 1, F.col("name")).alias("name"), "names"))


def repaired_rows(merged: DataFrame, aliases: DataFrame) -> DataFrame:
    """The rows of the merged table under configured names and true dates, each distinct row once."""
    known = aliases.filter(F.col("name").isNotNull()).select("alias", "name")
    named = merged.join(known, F.col("district") == F.col("alias"), "left").withColumn("district", F.coalesce("name", "district"))
    return with_partition_date(named).distinct()


def repair_table(merged: DataFrame, replies: DataFrame, places: DataFrame, target: str, ambiguous_path: str) -> None:
    """Write the repaired table to the new folder `target`, one folder per date, and list the names left as they are.

    The table that `merged` reads isn't touched: a repair that is interrupted loses nothing, and is started again
    with another folder. Readers switch to `target` once this returns; a date without rows has no folder there.
    """
    aliases = payload_names(replies, places).persist()
    try:
        aliases.filter(F.col("name").isNull()).select("alias", "names").write.parquet(ambiguous_path)
        (repaired_rows(merged, aliases).select(*MERGED_SCHEMA.names).hint("rebalance", "date")
         .write.mode("errorifexists").partitionBy("date").parquet(target))
    finally:
        aliases.unpersist()
