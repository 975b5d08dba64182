"""Folders for state and intermediate tables.

Checkpoints, written intermediate tables and stream state live under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  Each run takes a fresh subfolder; nothing here deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task groups, and the most parts rows are dealt out to. With up to 200 parts
#: (spark.shuffle.sort.bypassMergeThreshold), a task writes its rows for them without sorting them in memory.
TASK_ROWS = 1 << 17
MOST_PARTS = 200


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{shared_folder(spark)}/meteoflow/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it is not set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/meteoflow/rdd")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to a fresh folder and read back, so that its size is known to later joins."""
    path = run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def dealt_out(frame: DataFrame, rows: int, *columns: str) -> DataFrame:
    """The frame of about `rows` rows in parts by `columns`, for a grouping by these and maybe others.

    For keys that hardly repeat: grouping them where they are read only fills the reading tasks' memory.
    """
    return frame.repartition(min(rows // TASK_ROWS + 1, MOST_PARTS), *columns)


def distinct_rows(frame: DataFrame, rows: int) -> DataFrame:
    """The distinct rows of a wide frame of about `rows` rows, few of which repeat."""
    return dealt_out(frame, rows, *exact_columns(frame)).distinct()


def exact_columns(frame: DataFrame) -> list[str]:
    """The columns whose equal values are also stored alike, unlike 0.0 and -0.0."""
    return [name for name, kind in frame.dtypes if kind not in ("float", "double")]
