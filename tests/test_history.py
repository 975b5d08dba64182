"""Missing history and delivered changes against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from pyspark.sql import functions as F

from meteoflow import workspace
from meteoflow.operators import normalize
from meteoflow.operators.messages import decoded_rows
from meteoflow.operators.observations import stored_rows
from meteoflow.plans import history
from meteoflow.sources.tables import Warehouse
from meteoflow.sources.topic import FileTopic, read_topic

EPOCH = dt.datetime(1970, 1, 1)
HOURS_3 = dt.timedelta(hours=3)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fill_history(spark, roots, scale, tmp_path):
    w = Warehouse(spark, roots[scale])
    held = {(r.district, (r.timestamp - EPOCH) // HOURS_3) for r in stored_rows(w.archive(), w.readings()).select("district", "timestamp").collect() if r.timestamp}
    answers = Counter((r.name, r.slot) for r in w.replies().where("feed = 'historical'").select("name", "slot").collect())
    good = {(r.name, r.slot) for r in normalize.conform(normalize.normalize_historical(w.replies(), keep=("name", "slot"))).select("name", "slot").collect()}
    since, as_of = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 31, 20)
    expected = set()
    for name in {p.name for p in w.places().select("name").collect()} - {None}:
        for k in range((as_of - since) // HOURS_3 + 1):
            slot = since + k * HOURS_3
            if slot < as_of and (name, (slot - EPOCH) // HOURS_3) not in held:
                n = answers[name, slot]
                expected.add((name, slot, n, "filled" if (name, slot) in good else "failed" if n else "unanswered"))
    requests = history.missing_history(w.places(), stored_rows(w.archive(), w.readings()), w.replies())
    topic, filled = FileTopic(str(tmp_path / "topic"), "history"), sum(r[3] == "filled" for r in expected)
    for run in ("first", "second"):  # the second run has nothing new to publish
        found = [tuple(r) for r in history.fill_history(requests, w.replies(), topic, str(tmp_path / "state"), str(tmp_path / run)).collect()]
        assert len(found) == len(expected) and set(found) == expected
        assert decoded_rows(read_topic(spark, topic.path)).count() == filled
        assert spark.read.parquet(str(tmp_path / run)).count() == len(expected) - filled


def test_filled_slots_are_published_once(spark, roots, tmp_path):
    w = Warehouse(spark, roots["sf0.001"])
    requests = history.missing_history(w.places(), stored_rows(w.archive(), w.readings()).limit(0), w.replies())
    topic = FileTopic(str(tmp_path / "topic"), "history")
    filled = {(r.name, r.slot) for r in history.fill_history(requests, w.replies(), topic, str(tmp_path / "state"), str(tmp_path / "first")).where("outcome = 'filled'").collect()}
    history.fill_history(requests, w.replies(), topic, str(tmp_path / "state"), str(tmp_path / "second"))
    assert filled and decoded_rows(read_topic(spark, topic.path)).count() == len(filled)


def test_no_task_holds_the_slots_of_all_names(spark, roots, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 1000)
    w = Warehouse(spark, roots["sf0.001"])
    places = spark.range(100).select(F.concat(F.lit("place "), "id").alias("name"))
    requests = history.missing_history(places, stored_rows(w.archive(), w.readings()).limit(0), w.replies().limit(0))
    held = [r["count"] for r in requests.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 100 * 719 and max(held) < 2000


def test_changes_applied_to_the_old_table_give_the_new_one(spark, tmp_path):
    old = [("a", 1), ("a", 1), ("b", None), ("b", None), (None, None), ("c", 3)]
    new = [("a", 1), ("b", None), ("b", None), ("b", None), ("d", 4), ("c", 3)]
    before, after = (spark.createDataFrame(rows, "district string, humidity int") for rows in (old, new))
    changes = history.table_changes(before, after)
    for _ in range(2):
        found = {(r.district, r.humidity): r.change for r in history.deliver_changes(changes, str(tmp_path / "target"), "1").collect()}
    assert found == {("a", 1): -1, ("b", None): 1, (None, None): -1, ("d", 4): 1}
    assert history.read_changes(spark, str(tmp_path / "target")).count() == 4
    assert history.table_changes(after, after).count() == 0
    assert history.table_changes(before.limit(0), after.limit(0)).count() == 0


def test_changes_of_wide_tables_are_grouped_in_parts(spark, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 1000)
    after = spark.range(20000).selectExpr("cast(id as string) as district", "cast(-0.0 as float) as temp")
    before = after.where("district < '5'").withColumn("temp", F.lit(0.0).cast("float"))
    changes = history.table_changes(before, after)
    held = [r["count"] for r in changes.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == after.where("district >= '5'").count() and max(held) < 1500
