"""A Parquet change log for aggregates kept in update mode.

Each micro-batch's updated rows are written under their batch id with
overwrite, so a batch replayed after a failure replaces its own output.  The
current result is, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """foreachBatch function that stores each batch's updates under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def current(spark: SparkSession, path: str, key: list[str], columns: list[str]) -> DataFrame:
    """The latest row per key over all stored batches."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in key]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return log.groupBy(*key).agg(latest).select(*key, *[F.col(f"v.{c}").alias(c) for c in values])
