"""Streaming jobs equal their batch counterparts, also across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import floor_instant
from meteoflow.operators.messages import decoded_rows
from meteoflow.plans import jobs
from meteoflow.sources.tables import Warehouse, read_raw_table
from meteoflow.sources.topic import read_topic
from meteoflow.streaming import changelog, ingest, monitors
from meteoflow.workspace import run_folder
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def split_topic(spark, roots):
    """The odd topic table rewritten as several files, so a stream sees many batches."""
    path = run_folder(spark, "split-topic")
    Warehouse(spark, roots["odd"]).messages().repartition(5).write.parquet(path)
    return path


def _batch_rows(spark, roots):
    return decoded_rows(Warehouse(spark, roots["odd"]).messages())


def test_ingest_equals_batch_decode_and_restart_adds_nothing(spark, roots, split_topic):
    work = run_folder(spark, "ingest-test")
    for _ in range(2):
        stream = read_topic(spark, split_topic, stream=True, max_files_per_batch=2)
        ingest.start_ingest(stream, f"{work}/raw", f"{work}/ck").awaitTermination()
    assert_same_rows(spark_rows(read_raw_table(spark, f"{work}/raw")), spark_rows(_batch_rows(spark, roots)),
                     "ingest")


def test_fail_fast_ingest_stops_on_bad_message(spark, roots):
    stream = read_topic(spark, Warehouse(spark, roots["odd"]).topic(), stream=True)
    work = run_folder(spark, "failfast")
    query = ingest.start_ingest(stream, f"{work}/raw", f"{work}/ck", mode=ingest.FAIL_FAST)
    with pytest.raises(Exception):
        query.awaitTermination()


def test_dedup_stream_equals_distinct(spark, roots, split_topic):
    work = run_folder(spark, "dedup-test")
    for _ in range(2):
        stream = read_topic(spark, split_topic, stream=True, max_files_per_batch=1)
        monitors.start_dedup(stream, f"{work}/out", f"{work}/ck").awaitTermination()
    assert_same_rows(spark_rows(read_raw_table(spark, f"{work}/out")),
                     spark_rows(_batch_rows(spark, roots).distinct()), "dedup")


def test_window_stats_equal_batch_aggregate(spark, roots, split_topic):
    work = run_folder(spark, "windows-test")
    stream = read_topic(spark, split_topic, stream=True, max_files_per_batch=1)
    monitors.start_window_stats(stream, f"{work}/log", f"{work}/ck").awaitTermination()
    got = changelog.current(spark, f"{work}/log", ["district", "window_start"],
                            ["district", "window_start", "n", "mean_temp", "max_wind"])
    rows = _batch_rows(spark, roots).filter(F.col("timestamp").isNotNull())
    want = (rows.groupBy("district", floor_instant(F.col("timestamp"), 3 * 3600).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("temp").cast("double")).alias("mean_temp"),
                 F.max("wind_speed").alias("max_wind")))
    assert_same_rows(spark_rows(got), spark_rows(want), "window stats")


def test_latest_per_district_stream(spark, roots, split_topic):
    work = run_folder(spark, "latest-test")
    stream = read_topic(spark, split_topic, stream=True, max_files_per_batch=2)
    monitors.start_latest_per_district(stream, f"{work}/log", f"{work}/ck").awaitTermination()
    got = changelog.current(spark, f"{work}/log", ["district"], ["district", "n", "latest"])
    want = _batch_rows(spark, roots).groupBy("district").agg(F.count(F.lit(1)).alias("n"),
                                                            F.max("timestamp").alias("latest"))
    assert_same_rows(spark_rows(got), spark_rows(want), "latest")


def test_arrival_monitor_counts(spark, roots):
    got = jobs.stream_arrival_monitor(spark, roots["odd"])
    total = got.agg(F.sum("received")).first()[0]
    assert total == Warehouse(spark, roots["odd"]).messages().count()
    decoded = Warehouse(spark, roots["odd"]).messages().transform(decoded_rows).count()
    assert got.agg(F.sum("decoded")).first()[0] == decoded


def test_topic_stored_as_a_folder_reads_like_one_file(spark, roots):
    root = run_folder(spark, "folder-warehouse")
    Warehouse(spark, roots["odd"]).messages().repartition(4).write.parquet(f"{root}/messages.parquet")
    assert_same_rows(spark_rows(jobs.read_topic(spark, root)), spark_rows(jobs.read_topic(spark, roots["odd"])), "topic")
    assert_same_rows(spark_rows(jobs.stream_ingest(spark, root)), spark_rows(jobs.stream_ingest(spark, roots["odd"])), "ingest")


def test_arrival_monitor_over_many_batches(spark, roots, split_topic):
    work = run_folder(spark, "arrivals-split")
    for _ in range(2):
        stream = read_topic(spark, split_topic, stream=True, max_files_per_batch=1)
        monitors.start_arrival_monitor(stream, f"{work}/log", f"{work}/ck").awaitTermination()
    got = changelog.current(spark, f"{work}/log", ["hour_start"], ["hour_start", "received", "decoded", "late"])
    want = jobs.stream_arrival_monitor(spark, roots["odd"])
    assert_same_rows(spark_rows(got), spark_rows(want), "arrivals over batches")


def test_quarantine_stream_equals_batch_quarantine(spark, roots, split_topic):
    from meteoflow.operators.messages import decode_quarantine

    work = run_folder(spark, "quarantine-test")
    for _ in range(2):
        stream = read_topic(spark, split_topic, stream=True, max_files_per_batch=2)
        ingest.start_quarantine(stream, f"{work}/out", f"{work}/ck").awaitTermination()
    want = decode_quarantine(Warehouse(spark, roots["odd"]).messages())
    assert_same_rows(spark_rows(spark.read.parquet(f"{work}/out")), spark_rows(want), "quarantine stream")
    assert_same_rows(spark_rows(jobs.stream_quarantine(spark, roots["odd"])), spark_rows(want), "quarantine job")
