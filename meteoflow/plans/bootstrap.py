"""Build up a store from nothing by replaying recorded polls and daily backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators import backfill, normalize
from meteoflow.plans.compaction import with_partition_date
from meteoflow.workspace import run_folder, stored

#: Daily runs at 03:00 local time (UTC+7).
FIRST_RUN = dt.datetime(2026, 3, 16, 20, 0, tzinfo=dt.timezone.utc)
LAST_RUN = dt.datetime(2026, 3, 31, 20, 0, tzinfo=dt.timezone.utc)


def daily_runs(first: dt.datetime = FIRST_RUN, last: dt.datetime = LAST_RUN) -> list[dt.datetime]:
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def bootstrap_store(places: DataFrame, replies: DataFrame, runs: list[dt.datetime] | None = None,
                    rejects_path: str | None = None) -> DataFrame:
    """The store after the given runs, by default one at the current time.

    Each run stores the readings of the polls that were answered before it, plans past slots from
    what is stored by then, and stores the readings of the answers to them. All a run needs from those
    before it is the latest stored time of each place, so only that is carried along. Returns each distinct
    reading once, under its configured name, with its local date. Answers that gave no reading
    are written to `rejects_path` with the reason; their slots are skipped.
    """
    runs = sorted(runs or [dt.datetime.now(dt.timezone.utc)])
    spark = replies.sparkSession
    folder = run_folder(spark, "bootstrap")
    readings = stored(normalize.conforming_readings(replies, ("feed", "name", "slot", "fetched_at")), "readings")
    polled = readings.filter((F.col("feed") == "current") & (F.col("fetched_at") < backfill.as_of_column(runs[-1])))
    answers = readings.filter(F.col("feed") == "historical")
    newest = answers.groupBy(F.col("name").alias("district"), "slot").agg(F.max("timestamp").alias("latest"))
    # Polls by the first run that stores them, so that each run reads a row per place.
    number = F.size(F.filter(F.array(*map(backfill.as_of_column, runs)), lambda run: run <= F.col("fetched_at")))
    polls = stored(polled.groupBy(F.col("name").alias("district"), number.alias("run")).agg(F.max("timestamp").alias("latest")), "polls")

    marks = None
    for k, run in enumerate(runs):
        known = polls.filter(F.col("run") == k).select("district", "latest")
        marks = backfill.latest_per_district((known if marks is None else known.unionByName(marks)).withColumnRenamed("latest", "timestamp"))
        marks = stored(marks, "marks")
        plan = backfill.backfill_plan(places, marks, run).select("district", "slot").distinct()
        plan.write.parquet(f"{folder}/plan/run={k}")
        found = spark.read.parquet(f"{folder}/plan/run={k}").join(newest, ["district", "slot"]).select("district", "latest")
        marks = marks.unionByName(found)
    planned = spark.read.parquet(f"{folder}/plan").select(F.col("district").alias("name"), "slot").distinct()
    if rejects_path:
        asked = replies.filter(F.col("feed") == "historical").join(planned, ["name", "slot"], "left_semi")
        normalize.rejects(asked).write.parquet(rejects_path)
    return with_partition_date(polled.unionByName(answers.join(planned, ["name", "slot"], "left_semi"))).distinct()
