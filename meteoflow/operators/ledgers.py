"""Accounts of what became of every request and every accepted reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import local_date, parse_iso, slot_index, slot_start
from meteoflow.operators import messages as msg
from meteoflow.operators import normalize

RUN_SECONDS = 3 * 3600
#: Where an enveloped past-conditions body holds its reading.
ENVELOPE = "$.data[0]"


def delivery_audit(replies: DataFrame, messages: DataFrame, readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Per feed and local date: accepted readings, those not published, and those published but not stored.

    A reading is told by its district and instant. The rows of all stores are marked and grouped
    once, so nothing is joined. Repeats in any store don't change the counts.
    """
    accepted = normalize.union_feeds(normalize.conform(normalize.normalize_current(replies)),
                                     normalize.conform(normalize.normalize_historical(replies)))
    sent = msg.only_decoded(msg.with_record(messages.select("value"))).select("record.district", "record.timestamp")
    marked = [accepted.select("district", parse_iso(F.col("timestamp")).alias("timestamp"), F.col("feed").alias("mark"))]
    marked.append(sent.select("district", parse_iso(F.col("timestamp")).alias("timestamp"), F.lit("sent").alias("mark")))
    marked += [t.select("district", "timestamp", F.lit("stored").alias("mark")) for t in (readings, archive)]
    rows = marked[0].unionByName(marked[1]).unionByName(marked[2]).unionByName(marked[3]).filter(F.col("timestamp").isNotNull())

    def has(mark: str):
        return F.max(F.col("mark") == mark).alias(mark)

    found = rows.groupBy("district", "timestamp").agg(has("current"), has("historical"), has("sent"), has("stored"))
    feeds = F.explode(F.filter(F.array(F.when(F.col("current"), "current"), F.when(F.col("historical"), "historical")), lambda f: f.isNotNull()))
    return (found.select(feeds.alias("feed"), local_date(F.col("timestamp")).alias("date"), "sent", "stored").groupBy("feed", "date")
            .agg(F.count("*").alias("accepted"), F.count_if(~F.col("sent")).alias("unpublished"),
                 F.count_if(F.col("sent") & ~F.col("stored")).alias("unstored")))


def answered_replies(replies: DataFrame) -> DataFrame:
    """reply_id, name, feed, slot, fetched_at, temp, dew_point and weather_main of every reply that gives a reading."""
    keep = ("name", "feed", "slot", "fetched_at")
    columns = ["reply_id", *keep, "temp", "dew_point", "weather_main"]
    return (normalize.conform(normalize.normalize_current(replies, keep=keep)).select(columns)
            .unionByName(normalize.conform(normalize.normalize_historical(replies, keep=keep)).select(columns)))


def recovered_replies(replies: DataFrame) -> DataFrame:
    """Readings of past conditions that came in an envelope, with the reply's name, feed and slot."""
    return normalize.conform(normalize.normalize_historical(replies, ENVELOPE, keep=("name", "feed", "slot")))


def settle_failed_requests(replies: DataFrame) -> DataFrame:
    """Every request (name, feed, slot) that gave no reading, with what can be done about it.

    outcome: `recovered` if an answer holds the reading in an envelope, `refetch` for other past slots,
    `lost` for polls, as present conditions can't be asked for later. One grouping of marked rows
    settles all replies of a request; one that gave a reading has no row.
    """
    request = ["name", "feed", "slot"]
    sent = replies.select(*request, F.struct("fetched_at", "reply_id", "status").alias("reply"), F.lit("sent").alias("mark"))
    marks = sent
    for found, mark in ((answered_replies(replies), "answered"), (recovered_replies(replies), "recovered")):
        marks = marks.unionByName(found.select(*request, F.lit(mark).alias("mark")), allowMissingColumns=True)
    settled = marks.groupBy(*request).agg(
        F.count_if(F.col("mark") == "sent").alias("attempts"), F.max("reply").alias("last"),
        F.max(F.col("mark") == "answered").alias("answered"), F.max(F.col("mark") == "recovered").alias("recovered"))
    outcome = F.when(F.col("feed") == "current", "lost").when(F.col("recovered"), "recovered").otherwise("refetch")
    return settled.filter(~F.col("answered")).select(*request, "attempts", F.col("last.status").alias("last_status"), outcome.alias("outcome"))


def feed_agreement(replies: DataFrame) -> DataFrame:
    """Per place: how far the two feeds differ at the slots that both report.

    Of several answers to a request the latest that gives a reading counts.
    """
    latest = (answered_replies(replies).groupBy("name", "slot", "feed")
              .agg(F.max_by(F.struct(F.col("temp").cast("double").alias("temp"), F.col("dew_point").cast("double").alias("dew_point"), "weather_main"),
                            F.struct("fetched_at", "reply_id")).alias("r")))

    def of(feed: str):
        return F.max(F.when(F.col("feed") == feed, F.col("r"))).alias(feed)

    pairs = latest.groupBy("name", "slot").agg(of("current"), of("historical")).filter("current is not null and historical is not null")
    return pairs.groupBy("name").agg(
        F.count("*").alias("pairs"), F.avg("current.temp").alias("current_temp"), F.avg("historical.temp").alias("historical_temp"),
        F.avg(F.abs(F.col("current.temp") - F.col("historical.temp"))).alias("temp_diff"),
        F.avg(F.abs(F.col("current.dew_point") - F.col("historical.dew_point"))).alias("dew_point_diff"),
        F.count_if(F.col("current.weather_main") == F.col("historical.weather_main")).alias("same_condition"))


def poll_ledger(places: DataFrame, replies: DataFrame, run_seconds: int = RUN_SECONDS) -> DataFrame:
    """One row per configured name and run of the current feed: attempts, the response and the outcome.

    Runs are whole multiples of `run_seconds`, from the first to the last with a reply. The response
    is the latest reply that gives a reading; without one, the outcome is `failed`, or `unanswered` if nothing came.
    """
    polls = replies.filter(F.col("feed") == "current")
    run = slot_index(F.col("slot"), run_seconds)
    sent = polls.select("name", run.alias("run"), F.lit(1).alias("attempt"))
    good = (normalize.conform(normalize.normalize_current(polls, keep=("name", "slot", "fetched_at")))
            .select("name", run.alias("run"), F.struct("fetched_at", "reply_id").alias("response")))
    found = sent.unionByName(good, allowMissingColumns=True).groupBy("name", "run").agg(
        F.count("attempt").alias("attempts"), F.max("response").alias("response"))
    first, last = (polls.select(end(run)).scalar() for end in (F.min, F.max))
    wanted = places.select("name").distinct().select("name", F.explode(F.sequence(first, last)).alias("run"))
    outcome = F.when(F.col("response").isNotNull(), "answered").when(F.col("attempts") > 0, "failed").otherwise("unanswered")
    return wanted.join(found, ["name", "run"], "left").select(
        "name", slot_start(F.col("run"), run_seconds).alias("run"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("response.reply_id").alias("reply_id"), outcome.alias("outcome"))
