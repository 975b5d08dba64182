"""The two producer feeds: current conditions and the historical backfill.

Both fetch through a transport, store the responses once, normalize and
validate them, quarantine the rejects with a reason, and publish the
conforming records as framed Avro messages in one batch write.  ``send`` is that
write: it takes the messages as a frame with a ``value`` column, for example
``functools.partial(publish_kafka, servers=..., topic=...)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import avro, backfill, normalize
from meteoflow.operators.requests import current_requests, historical_requests
from meteoflow.schemas import OBSERVATION_COLUMNS, REPLY_SCHEMA

DEFAULT_TOPIC = "wx_observations"


@dataclass
class FeedOutput:
    messages: DataFrame  # reply_id, value
    rejects: DataFrame  # reply_id, feed, reason


def encode_conforming(conforming: DataFrame, schema_id: int = avro.DEFAULT_SCHEMA_ID) -> DataFrame:
    """(reply_id, value) framed messages for conforming wire records."""
    return conforming.select("reply_id", avro.encode(F.struct(*OBSERVATION_COLUMNS), schema_id).alias("value"))


def current_messages(responses: DataFrame, schema_id: int = avro.DEFAULT_SCHEMA_ID) -> FeedOutput:
    """Messages and rejects of the current feed from its stored responses."""
    conforming = normalize.conform(normalize.normalize_current(responses))
    return FeedOutput(encode_conforming(conforming, schema_id), normalize.rejects(responses))


def historical_messages(responses: DataFrame, root: str = "$",
                        schema_id: int = avro.DEFAULT_SCHEMA_ID) -> FeedOutput:
    """Messages and rejects of the backfill from its stored responses."""
    conforming = normalize.conform(normalize.normalize_historical(responses, root))
    return FeedOutput(encode_conforming(conforming, schema_id), normalize.rejects(responses, root))


def _store(responses: DataFrame, path: str) -> DataFrame:
    """Write the responses once, numbered, in the fetch-log layout; later steps read them back.

    Ids are assigned while writing, so they are fixed from then on even if
    the fetch itself would be repeated by a retried task.
    """
    if "reply_id" not in responses.columns:
        responses = responses.withColumn("reply_id", F.monotonically_increasing_id())
    responses.select(*REPLY_SCHEMA.names).write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.parquet(path)


def _finish(spark: SparkSession, out: FeedOutput, work: str, send: Callable[[DataFrame], None]) -> DataFrame:
    out.rejects.write.mode("errorifexists").parquet(f"{work}/rejects")
    out.messages.write.mode("errorifexists").parquet(f"{work}/messages")
    sent = spark.read.parquet(f"{work}/messages")
    send(sent.select("value"))
    return sent


def run_current_feed(spark: SparkSession, places: DataFrame, transport, work: str,
                     send: Callable[[DataFrame], None], abort_on_failure: bool = False,
                     run_slot: dt.datetime | None = None) -> DataFrame:
    """One poll: request every place, publish what conforms; returns (reply_id, value).

    With ``abort_on_failure`` any failed request fails the run before
    anything is published, as the original poller did.
    """
    run = F.current_timestamp() if run_slot is None else backfill.as_of_column(run_slot)
    requests = (current_requests(places, keep_incomplete=True)
                .withColumn("feed", F.lit("current")).withColumn("slot", run))
    responses = _store(transport.fetch(requests), f"{work}/responses")
    if abort_on_failure:
        passed, _ = normalize.response_filter(responses, abort=True)
        passed.write.format("noop").mode("overwrite").save()
    return _finish(spark, current_messages(responses), work, send)


def run_historical_backfill(spark: SparkSession, places: DataFrame, marks: DataFrame, transport, work: str,
                            send: Callable[[DataFrame], None], as_of: dt.datetime | None = None,
                            root: str = "$") -> DataFrame:
    """Plan the slots from stored history, fetch, publish what conforms; failed slots are skipped.

    Places without history are planned back from ``as_of``, by default the current time.
    """
    plan = backfill.backfill_plan(places, marks, as_of or dt.datetime.now(dt.timezone.utc))
    requests = (historical_requests(plan, keep_incomplete=True).withColumnRenamed("district", "name")
                .withColumn("feed", F.lit("historical")))
    responses = _store(transport.fetch(requests), f"{work}/responses")
    return _finish(spark, historical_messages(responses, root), work, send)
