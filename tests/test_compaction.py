"""Compaction edge cases on made-up raw rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meteoflow import workspace
from meteoflow.plans import compaction
from meteoflow.schemas import RAW_SCHEMA
from meteoflow.workspace import run_folder

UTC = dt.timezone.utc


def _row(name, ts, temp=25.0):
    return (name, ts, "s", "s", temp, temp, 1000.0, 80, 10, 10000, 1.0, 10, "Clear", "clear sky", 800, 20.0)


def _write(spark, rows, path):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _dates(spark, merged):
    return {(r["date"], r["district"], r["temp"]) for r in compaction.read_merged(spark, merged).collect()}


def test_overlapping_loads_keep_all_rows(spark):
    work = run_folder(spark, "compaction-test")
    d1 = dt.datetime(2024, 1, 1, 16, 59, 59, tzinfo=UTC)   # local 2024-01-01
    d2 = dt.datetime(2024, 1, 1, 17, 0, 0, tzinfo=UTC)     # local 2024-01-02
    late = dt.datetime(2023, 12, 22, 3, 0, tzinfo=UTC)     # a reading ten days late
    for mode in ("merge", "replace"):
        raw, merged, state = f"{work}/{mode}/raw", f"{work}/{mode}/merged", f"{work}/{mode}/state"
        _write(spark, [_row("A", d1, 1.0), _row("A", d2, 2.0), _row("A", d2, 2.0), _row("A", None, 3.0)], raw)
        compaction.compact(spark, raw, merged, state, mode)
        _write(spark, [_row("A", d2, 4.0), _row("B", late, 5.0)], raw)
        compaction.compact(spark, raw, merged, state, mode)
        compaction.compact(spark, raw, merged, state, mode)
        got = _dates(spark, merged)
        jan1, jan2, dec22 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2023, 12, 22)
        if mode == "merge":
            assert got == {(jan1, "A", 1.0), (jan2, "A", 2.0), (jan2, "A", 4.0), (None, "A", 3.0), (dec22, "B", 5.0)}
            assert compaction.read_merged(spark, merged).count() == 5
        else:
            assert got == {(jan1, "A", 1.0), (jan2, "A", 2.0), (jan2, "A", 4.0), (None, "A", 3.0), (dec22, "B", 5.0)}
            assert compaction.read_merged(spark, merged).count() == 6
        folders = sorted(os.listdir(merged.replace("file:", "")))
        assert "date=__HIVE_DEFAULT_PARTITION__" in folders and "date=2023-12-22" in folders
        assert len([f for f in os.listdir(raw.replace("file:", "")) if f.endswith(".parquet")]) == 2


def test_missing_or_empty_raw_folder_writes_nothing(spark):
    work = run_folder(spark, "compaction-empty")
    compaction.compact(spark, f"{work}/missing", f"{work}/merged", f"{work}/state")
    assert not os.path.exists(f"{work}/merged".replace("file:", ""))
    os.makedirs(f"{work}/empty".replace("file:", ""))
    compaction.compact(spark, f"{work}/empty", f"{work}/merged", f"{work}/state2")
    assert compaction.read_merged(spark, f"{work}/merged").count() == 0


def test_partition_overwrite_replaces_only_present_dates(spark):
    work = run_folder(spark, "overwrite-test")
    merged = f"{work}/merged"
    old = [_row("A", dt.datetime(2024, 1, 1, 1, tzinfo=UTC), 1.0),
           _row("A", dt.datetime(2024, 1, 3, 1, tzinfo=UTC), 3.0)]
    compaction.partition_overwrite(compaction.with_partition_date(spark.createDataFrame(old, RAW_SCHEMA)), merged)
    new = [_row("A", dt.datetime(2024, 1, 1, 2, tzinfo=UTC), 9.0)]
    compaction.partition_overwrite(compaction.with_partition_date(spark.createDataFrame(new, RAW_SCHEMA)), merged)
    got = {(r["date"], r["temp"]) for r in compaction.read_merged(spark, merged).select("date", "temp").collect()}
    assert got == {(dt.date(2024, 1, 1), 9.0), (dt.date(2024, 1, 3), 3.0)}
    assert compaction.read_merged(spark, merged).filter(F.col("date").isNull()).count() == 0


def test_an_unfinished_copy_of_a_batch_is_not_reused(spark):
    """A stored copy without its count, or with fewer rows, comes from an interrupted write."""
    work = run_folder(spark, "compaction-interrupted")
    time = dt.datetime(2024, 1, 1, 3, tzinfo=UTC)
    for case, count in (("uncounted", None), ("short", 9)):
        merged, stage = f"{work}/{case}/merged", f"{work}/{case}/batch"
        compaction.merge_batch(spark.createDataFrame([_row(f"old{k}", time) for k in range(8)], RAW_SCHEMA), merged)
        compaction.read_merged(spark, merged).limit(2).write.parquet(stage)
        if count:
            spark.createDataFrame([(count,)], "n long").write.parquet(f"{stage}-count")
        compaction.merge_batch(spark.createDataFrame([_row("new", time)], RAW_SCHEMA), merged, stage_path=stage)
        assert compaction.read_merged(spark, merged).count() == 9


def test_large_merge_is_made_distinct_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 1000)
    raw = [_row(f"place {k % 20000}", dt.datetime(2026, 3, 1, tzinfo=UTC)) for k in range(20500)]
    _write(spark, raw, str(tmp_path / "raw"))
    compaction.compact(spark, str(tmp_path / "raw"), str(tmp_path / "merged"), str(tmp_path / "state"))
    merged = spark.read.parquet(str(tmp_path / "state" / "batches" / "0"))
    held = [r["count"] for r in merged.groupBy(F.input_file_name()).count().collect()]
    assert sum(held) == 20000 and max(held) < 1500
