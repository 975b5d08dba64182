"""Stateful streaming views of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import MICROS_PER_HOUR, parse_iso
from meteoflow.operators import messages as msg
from meteoflow.schemas import OBSERVATION_COLUMNS
from meteoflow.streaming.changelog import batch_writer
from meteoflow.streaming.ingest import raw_rows

WINDOW = "3 hours"
# Readings may be backfilled days after they were observed; keep their
# windows open for longer than the longest backfill delay.
LATE_DATA_WATERMARK = "12 days"


def window_stats(messages: DataFrame, watermark: str = LATE_DATA_WATERMARK) -> DataFrame:
    """Per district and 3-hour window on observation time: count, mean temperature, max wind."""
    rows = raw_rows(messages).filter(F.col("timestamp").isNotNull())
    return (rows.withWatermark("timestamp", watermark)
            .groupBy("district", F.window("timestamp", WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("temp").cast("double")).alias("mean_temp"),
                 F.max("wind_speed").alias("max_wind"))
            .select("district", F.col("w.start").alias("window_start"), "n", "mean_temp", "max_wind"))


def start_window_stats(messages: DataFrame, log_path: str, checkpoint: str):
    """Keep window statistics in update mode; state older than the watermark is dropped."""
    return (window_stats(messages).writeStream.outputMode("update")
            .foreachBatch(batch_writer(log_path)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_dedup(messages: DataFrame, path: str, checkpoint: str):
    """Emit each distinct decoded observation once, to an append-only table.

    Every seen row is kept in state, so a message re-sent at any later time is
    still recognised.  The state grows with the number of distinct
    observations, which suits the RocksDB state store.
    """
    rows = raw_rows(messages).dropDuplicates(OBSERVATION_COLUMNS)
    return (rows.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_per_district(messages: DataFrame) -> DataFrame:
    """Decoded rows and greatest observation time per district."""
    return (raw_rows(messages).groupBy("district")
            .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("latest")))


def start_latest_per_district(messages: DataFrame, log_path: str, checkpoint: str):
    """Maintain the streaming backfill marks in update mode."""
    return (latest_per_district(messages).writeStream.outputMode("update")
            .foreachBatch(batch_writer(log_path)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def arrival_monitor(messages: DataFrame, late_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per hour of message time: messages received, decoded, and carrying readings over an hour old.

    The state is one row per hour and all of it is kept, so messages count
    however late they are read.
    """
    rec = msg.with_record(messages.select("timestamp", "value"))
    observed = parse_iso(F.col("record.timestamp"))
    late = F.col("record").isNotNull() & observed.isNotNull() & (
        F.unix_micros("timestamp") - F.unix_micros(observed) > late_micros)
    return (rec.groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("received"), F.count("record").alias("decoded"),
                 F.count(F.when(late, 1)).alias("late"))
            .select(F.col("w.start").alias("hour_start"), "received", "decoded", "late"))


def start_arrival_monitor(messages: DataFrame, log_path: str, checkpoint: str):
    return (arrival_monitor(messages).writeStream.outputMode("update")
            .foreachBatch(batch_writer(log_path)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
