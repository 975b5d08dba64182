"""Keep the stored history whole: ask for every missing past slot, and hand on what a merge changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import slot_index, slot_start
from meteoflow.operators import normalize
from meteoflow.operators.backfill import DEFAULT_AS_OF
from meteoflow.operators.series import SLOT_SECONDS
from meteoflow.plans.feeds import encode_conforming
from meteoflow.sources.tables import read_parquet_or_empty
from meteoflow.sources.topic import FileTopic, KafkaTopic
from meteoflow.workspace import dealt_out, distinct_rows, exact_columns, stored

DEFAULT_SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
REQUEST = ["name", "slot"]


def missing_history(places: DataFrame, stored_rows: DataFrame, replies: DataFrame, since: dt.datetime = DEFAULT_SINCE,
                    as_of: dt.datetime = DEFAULT_AS_OF, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Every slot from `since` to before `as_of` in which a configured name has no stored row, as a request for past conditions.

    Returns name, slot, attempts (answers so far) and outcome: `filled` if an answer gives a reading, `failed` if none
    does, `unanswered` without any. Marked rows of all tables are grouped once, so nothing is joined. The slots of
    all names are more rows than any table holds, so names are dealt out before they get their slots.
    """
    first, last = -(-int(since.timestamp()) // slot_seconds), -(-int(as_of.timestamp()) // slot_seconds) - 1
    slots = F.explode(F.sequence(F.lit(first), F.lit(last))) if first <= last else F.explode(F.array().cast("array<int>"))
    rows = places.count() * max(last - first + 1, 0)
    wanted = (dealt_out(places.select("name").filter(F.col("name").isNotNull()), rows, "name").distinct().select("name", slots.alias("s"))
              .select("name", slot_start(F.col("s"), slot_seconds).alias("slot"), F.lit("wanted").alias("mark")))
    held = stored_rows.filter(F.col("timestamp").isNotNull()).select(
        F.col("district").alias("name"), slot_start(slot_index(F.col("timestamp"), slot_seconds), slot_seconds).alias("slot"), F.lit("held").alias("mark"))
    answers = replies.filter(F.col("feed") == "historical").select(*REQUEST, F.lit("answer").alias("mark"))
    good = normalize.conform(normalize.normalize_historical(replies, keep=("name", "slot"))).select(*REQUEST, F.lit("good").alias("mark"))
    marked = dealt_out(wanted.unionByName(held).unionByName(answers).unionByName(good), rows + stored_rows.count(), *REQUEST)
    found = marked.groupBy(*REQUEST).agg(
        *[F.count_if(F.col("mark") == m).alias(m) for m in ("wanted", "held", "answer", "good")])
    outcome = F.when(F.col("good") > 0, "filled").when(F.col("answer") > 0, "failed").otherwise("unanswered")
    return found.filter("wanted > 0 and held = 0").select(*REQUEST, F.col("answer").alias("attempts"), outcome.alias("outcome"))


def fill_history(requests: DataFrame, replies: DataFrame, topic: FileTopic | KafkaTopic, state: str, again: str) -> DataFrame:
    """Publish the readings that fill `requests` (of missing_history) and write the others to a new folder `again`, to be sent anew.

    `state` is a lasting folder, used by one run at a time. It remembers filled requests, which later runs don't
    publish again. A run that is interrupted may publish twice; the merge keeps equal readings once.
    """
    requests = stored(requests, "requests")
    done = read_parquet_or_empty(requests.sparkSession, f"{state}/filled", requests.select(REQUEST).schema)
    new = stored(requests.filter("outcome = 'filled'").select(REQUEST).join(done, REQUEST, "left_anti"), "filled")
    good = normalize.conform(normalize.normalize_historical(replies, keep=("name", "slot", "fetched_at")))
    # Of several answers that fill a slot, the latest counts.
    latest = (good.join(new, REQUEST, "left_semi").groupBy(*REQUEST)
              .agg(F.max_by(F.struct(*good.columns), F.struct("fetched_at", "reply_id")).alias("reading")).select("reading.*"))
    topic.send(encode_conforming(latest).select("value"))
    requests.filter("outcome <> 'filled'").write.parquet(again)
    new.write.mode("append").parquet(f"{state}/filled")
    return requests


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that occur more or less often in `after` than in `before`, with `change`, the difference in copies.

    Nulls are equal. Both tables have the same columns.
    """
    marked = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    return (dealt_out(marked, before.count() + after.count(), *exact_columns(before)).groupBy(*before.columns)
            .agg(F.sum("change").alias("change")).filter("change <> 0"))


def deliver_changes(changes: DataFrame, target: str, merge: str) -> DataFrame:
    """Add the changes of one merge to those under `target`, and read that merge's changes back.

    Delivering a merge again has no effect, as each changed row counts once per merge; see read_changes.
    """
    changes.withColumn("merge", F.lit(merge)).write.mode("append").parquet(target)
    return read_changes(changes.sparkSession, target).filter(F.col("merge") == merge).drop("merge")


def read_changes(spark: SparkSession, target: str) -> DataFrame:
    """All delivered changes with the `merge` they belong to."""
    changes = spark.read.parquet(target)
    return distinct_rows(changes, changes.count())
