"""Compaction of the raw table into the date-partitioned merged table.

Each run gives every raw row its local date and rewrites only the touched date partitions:

* ``merge`` (default): a touched date keeps its old rows plus the new ones,
  each distinct row once, so no stored reading is lost and re-running a batch
  changes nothing;
* ``replace``: a date of the raw table holds only the raw table's rows, as a
  plain dynamic partition overwrite does.

When merging, the raw table is read as a file stream whose checkpoint records the consumed
files, so a restart resumes where it stopped and no raw file is merged twice
or deleted.  One compactor should run per merged table at a time: Parquet
commits each date separately, and Spark refuses a second active query on the
same checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import LOCAL_OFFSET, local_date
from meteoflow.schemas import MERGED_SCHEMA, OBSERVATION_COLUMNS, RAW_SCHEMA
from meteoflow.sources.tables import read_parquet_or_empty, read_raw_table
from meteoflow.workspace import distinct_rows

MODES = ("merge", "replace")
COUNT_SCHEMA = "n long"


def with_partition_date(raw: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Raw rows with ``date``, the local calendar date of their time (null for null)."""
    return raw.select(*OBSERVATION_COLUMNS).withColumn("date", local_date(F.col("timestamp"), offset))


def touched_dates(dated: DataFrame) -> list:
    """The distinct dates of a batch, null included.

    One row per calendar date, so the list stays small however many rows the
    batch holds; it prunes the read of the merged table to those partitions.
    """
    return [r["date"] for r in dated.select("date").distinct().collect()]


def date_filter(dates: list) -> Column:
    """Partition filter for the given dates; the null date matches the default partition."""
    known = [d for d in dates if d is not None]
    cond = F.col("date").isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("date").isNull()
    return cond


def partition_overwrite(dated: DataFrame, merged_path: str) -> None:
    """Replace the dates present in ``dated`` and leave all other dates alone.

    The rebalance hint lets adaptive execution split a large date over several
    tasks and files instead of one task per date.
    """
    (dated.select(*MERGED_SCHEMA.names).hint("rebalance", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(merged_path))


def _stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """A batch's merged rows stored by an earlier attempt, if their count was recorded after the write."""
    record = read_parquet_or_empty(spark, f"{path}-count", COUNT_SCHEMA).first()
    if record is None:
        return None
    rows = read_parquet_or_empty(spark, path, MERGED_SCHEMA)
    return rows if rows.count() == record["n"] else None


def merge_batch(batch: DataFrame, merged_path: str, offset: str = LOCAL_OFFSET, stage_path: str | None = None) -> None:
    """Merge one batch of raw rows into the touched date partitions.

    With ``stage_path`` the merged rows of the touched dates are first written
    there, then their count beside them, and the partitions are overwritten
    from that copy.  A batch that is run again after a failure during the
    overwrite reuses a copy whose count is right instead of re-reading
    partitions that may already have been replaced or removed.
    """
    spark = batch.sparkSession
    stored = _stored_rows(spark, stage_path) if stage_path else None
    if stored is None:
        batch = batch.persist()
        try:
            dated = with_partition_date(batch, offset)
            dates = touched_dates(dated)
            if not dates:
                return
            existing = read_merged(spark, merged_path).filter(date_filter(dates))
            dated = distinct_rows(existing.unionByName(dated), existing.count() + dated.count())
            if not stage_path:
                partition_overwrite(dated, merged_path)
                return
            dated.select(*MERGED_SCHEMA.names).write.mode("overwrite").parquet(stage_path)
            stored = spark.read.schema(MERGED_SCHEMA).parquet(stage_path)
            spark.createDataFrame([(stored.count(),)], COUNT_SCHEMA).write.mode("overwrite").parquet(f"{stage_path}-count")
        finally:
            batch.unpersist()
    partition_overwrite(stored, merged_path)


def raw_stream(spark: SparkSession, raw_path: str, max_files_per_batch: int | None = None) -> DataFrame | None:
    """The raw table as a file stream, or None when its folder does not exist."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    try:
        return reader.parquet(raw_path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def compact(spark: SparkSession, raw_path: str, merged_path: str, state_path: str, mode: str = "merge",
            max_files_per_batch: int | None = None, offset: str = LOCAL_OFFSET) -> None:
    """Merge every raw file not yet consumed, then stop.

    ``state_path`` holds the compactor's own stream checkpoint, separate from
    the ingest stream's, and each batch's merged rows of its touched dates
    (kept so that a replayed batch is repeatable; nothing here deletes them).
    A missing or empty raw folder writes nothing.  ``replace`` has no state: it
    overwrites each date of the whole raw table in one write.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "replace":
        rows = read_raw_table(spark, raw_path)
        if not rows.isEmpty():
            partition_overwrite(with_partition_date(rows, offset), merged_path)
        return
    raw = raw_stream(spark, raw_path, max_files_per_batch)
    if raw is None:
        return
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, merged_path, offset, f"{state_path}/batches/{batch_id}")

    query = (raw.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{state_path}/stream").trigger(availableNow=True).start())
    query.awaitTermination()


def read_merged(spark: SparkSession, merged_path: str) -> DataFrame:
    """The merged table; a missing folder reads as empty."""
    return read_parquet_or_empty(spark, merged_path, MERGED_SCHEMA)
