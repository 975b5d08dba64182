"""Alerts for sudden temperature changes, whatever the order in which readings arrive.

A late reading can raise an alert for itself and for readings up to a span after it. Each batch
therefore looks again at the stored readings around its own, and appends the alerts not yet given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.timefmt import MICROS_PER_DAY, MICROS_PER_HOUR
from meteoflow.sources.tables import read_parquet_or_empty
from meteoflow.streaming.ingest import raw_rows

CHANGE = 5.0
SPAN_HOURS = 3
KEY = ["district", "timestamp", "temp"]
_READING = [T.StructField("district", T.StringType()), T.StructField("timestamp", T.TimestampType()), T.StructField("temp", T.FloatType())]
ALERTS = T.StructType([*_READING, T.StructField("batch_id", T.LongType())])
READINGS = T.StructType([*_READING, T.StructField("batch_id", T.LongType()), T.StructField("day", T.LongType())])


def _bucket(span_hours: int):
    return F.floor(F.unix_micros("timestamp") / F.lit(span_hours * MICROS_PER_HOUR))


def temperature_jumps(readings: DataFrame, change: float = CHANGE, span_hours: int = SPAN_HOURS) -> DataFrame:
    """Distinct (district, timestamp, temp) that differ by `change` or more from a reading up to a span earlier.

    The least and greatest earlier temperature decide, so readings are never paired. Time is cut into
    buckets of one span, and each instant also counts for the next bucket. Readings without a time or
    a temperature, or with one that is no number, raise nothing.
    """
    span = span_hours * MICROS_PER_HOUR
    number = F.col("temp").isNotNull() & ~F.isnan("temp")
    instants = (readings.filter(F.col("timestamp").isNotNull() & number).groupBy("district", "timestamp")
                .agg(F.collect_set("temp").alias("temps")))
    placed = instants.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("bucket", _bucket(span_hours) + F.col("later"))
    before = Window.partitionBy("district", "bucket").orderBy(F.unix_micros("timestamp")).rangeBetween(-span, -1)
    seen = placed.select("*", F.min(F.array_min("temps")).over(before).cast("double").alias("low"),
                         F.max(F.array_max("temps")).over(before).cast("double").alias("high"))
    value = F.col("temp").cast("double")
    return (seen.filter("later = 0").select("district", "timestamp", F.explode("temps").alias("temp"), "low", "high")
            .filter((value - F.col("low") >= change) | (F.col("high") - value >= change)).select(*KEY))


def start_jump_alerts(messages: DataFrame, path: str, checkpoint: str, change: float = CHANGE, span_hours: int = SPAN_HOURS):
    """Start the query that appends each alert once to `path`/alerts; returns the query.

    The readings are kept in `path`/readings by day, so a batch reads only days near its own. Both
    are written under the batch's id, so a batch that is run again replaces its own rows.
    """
    day = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_DAY)).alias("day")

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*KEY).filter(F.col("timestamp").isNotNull()).distinct()
        new.select("*", day).write.mode("overwrite").partitionBy("day").parquet(f"{path}/readings/batch_id={batch_id}")
        stored = read_parquet_or_empty(spark, f"{path}/readings", READINGS).filter(F.col("batch_id") <= batch_id)
        own = stored.filter(F.col("batch_id") == batch_id)
        # One number per calendar day; the list prunes the read of the stored readings.
        days = {r["day"] + k for r in own.select("day").distinct().collect() for k in (-1, 0, 1)}
        near = own.select(F.col("district").alias("place"), F.explode(F.array(*[_bucket(span_hours) + k for k in (-1, 0, 1)])).alias("bucket")).distinct()
        around = stored.filter(F.col("day").isin(sorted(days))).join(
            near, F.col("district").eqNullSafe(F.col("place")) & (_bucket(span_hours) == F.col("bucket")), "left_semi")
        given = alerts(spark, path).filter(F.col("batch_id") < batch_id).select(*[F.col(c).alias(f"given_{c}") for c in KEY])
        same = F.col("district").eqNullSafe(F.col("given_district")) & (F.col("timestamp") == F.col("given_timestamp")) & (F.col("temp") == F.col("given_temp"))
        (temperature_jumps(around, change, span_hours).join(given, same, "left_anti")
         .write.mode("overwrite").parquet(f"{path}/alerts/batch_id={batch_id}"))

    return (raw_rows(messages).writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts given so far, with the batch that gave them."""
    return read_parquet_or_empty(spark, f"{path}/alerts", ALERTS)
