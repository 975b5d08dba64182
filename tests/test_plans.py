"""Plan properties: Python only where it must be, one decode per message,
filters and column pruning at the scan, partition pruning in compaction."""

from __future__ import annotations

import inspect
import re

import pytest

from meteoflow.plans import compaction, jobs
from meteoflow.schemas import MERGED_SCHEMA
from meteoflow.sources.tables import Warehouse, read_parquet_or_empty
from meteoflow.workspace import run_folder

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas")
# Jobs whose Python step is the Avro codec, NFC normalization, a fetch or a learner.
WITH_PYTHON = {"avro_decode", "avro_encode", "decode_quarantine", "schema_id_audit", "parse_timestamp",
               "arrival_lag_stats", "late_messages", "approx_distinct_districts_daily", "flatten_record",
               "unknown_districts", "district_name_variants", "feed_name_mismatch"}
WRITES = {"stream_quarantine", "current_feed", "historical_backfill", "publish_messages", "stream_ingest",
          "stream_dedup",
          "stream_window_stats", "stream_latest_per_district", "stream_arrival_monitor",
          "rain_nowcast", "climate_kmeans", "temp_forecast", "place_clusters", "fetch_current", "fetch_historical"}
NATIVE = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WITH_PYTHON | WRITES)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(WITH_PYTHON))
def test_python_step_runs_once(spark, roots, name):
    plan = _plan(getattr(jobs, name)(spark, roots["sf0.001"]))
    assert len(re.findall(r"ArrowEvalPython \[", plan)) <= 2
    assert plan.count("_decode_bodies(") <= 1 and plan.count("_encode_bodies(") <= 1


def test_observation_scans_push_filters_and_prune_columns(spark, roots):
    plan = _plan(jobs.latest_per_district(spark, roots["sf0.001"]))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 2 and all("IsNotNull(timestamp)" in s for s in scans)
    assert all("ReadSchema: struct<district:string,timestamp:timestamp>" in s for s in scans)


def test_merge_reads_only_touched_partitions(spark, roots):
    root = roots["sf0.001"]
    work = run_folder(spark, "prune")
    merged = f"{work}/merged"
    Warehouse(spark, root).archive().write.partitionBy("date").parquet(merged)
    dated = compaction.with_partition_date(Warehouse(spark, root).readings())
    dates = compaction.touched_dates(dated)
    existing = read_parquet_or_empty(spark, merged, MERGED_SCHEMA).filter(compaction.date_filter(dates))
    plan = _plan(existing)
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [")[1].split("]")[0]
