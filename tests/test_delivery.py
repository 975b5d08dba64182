"""Delivery from the fetch log to the merged table, temperature alerts, bootstrap and repair."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import normalize
from meteoflow.operators.messages import decoded_rows
from meteoflow.plans import bootstrap, delivery, jobs, repair
from meteoflow.plans.compaction import read_merged, with_partition_date
from meteoflow.sources.tables import Warehouse
from meteoflow.sources.topic import FileTopic, read_topic
from meteoflow.streaming import jumps
from meteoflow.workspace import run_folder
from tests.compare import assert_same_rows, canonical, multiset, spark_rows


def expected_merge(archive, new):
    """The merged table after new readings: their dates hold each distinct row once."""
    dates = {r[-1] for r in new}
    rows = {tuple(map(canonical, r)) for r in [*new, *(a for a in archive if a[-1] in dates)]}
    return [*rows, *(tuple(map(canonical, a)) for a in archive if a[-1] not in dates)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_runs_continue_where_the_last_stopped(spark, roots, scale):
    """Three runs over a growing log, one of them repeated, give the table of a single merge."""
    w = Warehouse(spark, roots[scale])
    work = run_folder(spark, "delivery")
    w.archive().write.partitionBy("date").parquet(f"{work}/merged")
    topic = FileTopic(f"{work}/topic", "readings")
    for part in (0, 1, None, 2):
        if part is not None:
            w.replies().filter(F.col("reply_id") % 3 == part).write.mode("append").parquet(f"{work}/log")
        delivery.deliver(spark, delivery.reply_stream(spark, f"{work}/log"), topic, f"{work}/merged", f"{work}/state")
    new = spark_rows(with_partition_date(normalize.conforming_readings(w.replies())))
    found = multiset(spark_rows(read_merged(spark, f"{work}/merged")))
    assert found == multiset(expected_merge(spark_rows(w.archive()), new))
    rejected = spark.read.parquet(f"{work}/state/rejects").count()
    assert rejected + normalize.conforming_readings(w.replies()).count() == w.replies().count()


def brute_force_jumps(rows):
    """Every reading against all of its district in the three hours before."""
    rows = {r for r in rows if r[1] is not None and r[2] == r[2]}
    places = {}
    for r in rows:
        places.setdefault(r[0], []).append(r)
    span = dt.timedelta(hours=3)
    return [r for r in rows if any(r[1] - span <= o[1] < r[1] and abs(o[2] - r[2]) >= 5 for o in places[r[0]])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_do_not_depend_on_order_or_batches(spark, roots, scale):
    messages = Warehouse(spark, roots[scale]).messages()
    expected = brute_force_jumps([tuple(r) for r in decoded_rows(messages).select(*jumps.KEY).collect()])
    assert expected
    work = run_folder(spark, "jumps")
    for part in (2, 0, 1, 1):  # runs of two batches each, out of order; the last messages are sent twice
        messages.filter(F.pmod(F.xxhash64("offset"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(f"{work}/topic")
        jumps.start_jump_alerts(read_topic(spark, f"{work}/topic", stream=True, max_files_per_batch=1), work, f"{work}/checkpoint").awaitTermination()
    assert_same_rows([tuple(r) for r in jumps.alerts(spark, work).select(*jumps.KEY).collect()], expected)


def test_bootstrap_equals_a_daily_replay(spark, roots):
    """Day by day in plain Python: store polls, plan from the store, store the answers."""
    w = Warehouse(spark, roots["sf0.01"])
    names = {r.name for r in w.places().collect()}
    readings = normalize.conforming_readings(w.replies(), ("feed", "slot", "fetched_at")).collect()
    columns = [c for c in with_partition_date(w.readings()).columns if c != "date"]
    store, hour = set(), dt.timedelta(hours=1)
    for run in bootstrap.daily_runs():
        now = run.replace(tzinfo=None)
        store |= {r for r in readings if r.feed == "current" and r.fetched_at < now}
        marks = {}
        for r in store:
            marks[r.district] = max(r.timestamp, marks.get(r.district, r.timestamp))
        wanted = set()
        for name in names:
            anchor = marks.get(name, now - dt.timedelta(days=5)).replace(minute=0, second=0, microsecond=0)
            wanted |= {(name, anchor - 3 * k * hour) for k in range(1, 41)}
        store |= {r for r in readings if r.feed == "historical" and (r.district, r.slot) in wanted}
    expected = {tuple(r[c] for c in columns) + ((r.timestamp + 7 * hour).date(),) for r in store}
    assert_same_rows(spark_rows(jobs.bootstrap_store(spark, roots["sf0.01"])), expected)


def test_bootstrap_without_replies_or_time(spark, roots):
    w = Warehouse(spark, roots["sf0.001"])
    assert bootstrap.bootstrap_store(w.places(), w.replies().limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairing_twice_changes_nothing(spark, roots, scale):
    w = Warehouse(spark, roots[scale])
    once = jobs.repair_archive(spark, roots[scale])
    again = repair.repaired_rows(once, repair.payload_names(w.replies(), w.places()))
    assert multiset(spark_rows(once)) == multiset(spark_rows(again))
    assert w.archive().join(once, "district", "left_anti").count() > 0  # some names were replaced
