"""Batch jobs over a warehouse folder.

Every job takes a session and the folder holding the tables (``places``,
``replies``, ``messages``, ``readings``, ``archive``) and builds its plan from
the operators.  Read-only jobs return the frame without running it (some
checkpoint an intermediate that several branches read).  Jobs that write
(feeds, publishing, streams) run their writes into a new folder under the
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import iso_local, local_date
from meteoflow.functions.weather import dew_point as dew_point_of
from meteoflow.operators import analytics, avro, backfill, clusters, ledgers, messages as msg, models, normalize, quality, series, spread
from meteoflow.operators import replies as rep
from meteoflow.operators.observations import history, observations, stored_rows
from meteoflow.operators.requests import DEFAULT_BASE
from meteoflow.operators.requests import current_requests as build_current
from meteoflow.operators.requests import historical_requests as build_historical
from meteoflow.plans import bootstrap, feeds, repair
from meteoflow.plans import history as past
from meteoflow.plans.compaction import read_merged
from meteoflow.schemas import OBSERVATION_COLUMNS
from meteoflow.sources.fetch import ReplayTransport, one_per_request
from meteoflow.sources.tables import Warehouse
from meteoflow.sources.tables import read_raw_table as read_raw_folder
from meteoflow.sources.topic import FileTopic, publish
from meteoflow.sources.topic import read_topic as read_topic_folder
from meteoflow.streaming import changelog, ingest, jumps, monitors
from meteoflow.workspace import run_folder


def _obs(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return observations(w.archive(), w.readings())


def _marks(w: Warehouse) -> DataFrame:
    return backfill.latest_per_district(history(w.archive(), w.readings()))


# Observation analytics -----------------------------------------------------

def latest_reading_per_district(spark: SparkSession, root: str) -> DataFrame:
    """Most recent observation of every district; all rows tied at the latest instant."""
    obs = _obs(spark, root)
    latest = obs.groupBy("district").agg(F.max("timestamp").alias("timestamp"))
    return obs.join(latest, ["district", "timestamp"], "left_semi").select(*OBSERVATION_COLUMNS)


def daily_district_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per district and local date: readings, temperature range and means, rainy readings."""
    return analytics.daily_district_summary(_obs(spark, root))


def monthly_condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per district and local month: readings of each condition group and their share."""
    return analytics.monthly_condition_counts(_obs(spark, root))


def condition_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Readings per local date, condition group and description, with subtotals."""
    return analytics.condition_rollup(_obs(spark, root))


def day_length(spark: SparkSession, root: str) -> DataFrame:
    """Daylight minutes for each reported sunrise and sunset pair of a district."""
    return analytics.day_length(_obs(spark, root))


def rolling_24h_temperature(spark: SparkSession, root: str) -> DataFrame:
    """For every observation, its district's count and mean temperature over the preceding 24 hours."""
    return analytics.rolling_mean(_obs(spark, root))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Observations three or more sample deviations from their district's mean temperature."""
    return analytics.temperature_anomalies(_obs(spark, root))


def rain_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of rainy readings per district with no dry reading and no gap over 6 hours."""
    return analytics.rain_spells(_obs(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and humidity per district and local hour of day."""
    return analytics.hourly_profile(_obs(spark, root))


def district_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Configured places reporting per local date, and their share of all places."""
    return analytics.district_coverage_daily(_obs(spark, root), Warehouse(spark, root).places())


def approx_temp_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per district."""
    return analytics.approx_temp_quantiles(_obs(spark, root))


# Scalar functions over whole tables ----------------------------------------

def dew_point(spark: SparkSession, root: str) -> DataFrame:
    """Dew point from temperature and humidity for every raw reading (Magnus formula)."""
    r = Warehouse(spark, root).readings()
    return r.select("temp", "humidity", dew_point_of(F.col("temp"), F.col("humidity")).alias("dew_point"))


def iso_format(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw time as local ISO-8601 text, as the wire record carries it."""
    ts = Warehouse(spark, root).readings().select("timestamp").filter(F.col("timestamp").isNotNull()).distinct()
    return ts.select("timestamp", iso_local(F.col("timestamp")).alias("iso"))


def partition_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw time with the local date that partitions the merged table."""
    ts = Warehouse(spark, root).readings().select("timestamp").distinct()
    return ts.select("timestamp", local_date(F.col("timestamp")).alias("date"))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct time text of the decodable messages with the instant it denotes."""
    return msg.parsed_times(Warehouse(spark, root).messages())


def epoch_to_local(spark: SparkSession, root: str) -> DataFrame:
    """Past-conditions reply times as epoch seconds, instants and local wall-clock times."""
    return rep.epoch_to_local(Warehouse(spark, root).replies())


def to_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Each reply's slot as whole epoch seconds."""
    return rep.slot_epochs(Warehouse(spark, root).replies())


def json_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed values pulled from successful reply bodies without failing on bad JSON."""
    return rep.json_extract(Warehouse(spark, root).replies())


# Backfill planning ---------------------------------------------------------

def latest_per_district(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored time per district: the marks that drive the backfill."""
    return _marks(Warehouse(spark, root))


def location_marks(spark: SparkSession, root: str) -> DataFrame:
    """Every configured place entry with its latest stored time, null without history."""
    w = Warehouse(spark, root)
    return backfill.location_marks(w.places(), _marks(w))


def backfill_anchor(spark: SparkSession, root: str, as_of: dt.datetime = backfill.DEFAULT_AS_OF) -> DataFrame:
    """Per place name, the instant the backfill walks back from."""
    w = Warehouse(spark, root)
    return backfill.backfill_anchor(w.places(), _marks(w), as_of)


def backfill_plan(spark: SparkSession, root: str, as_of: dt.datetime = backfill.DEFAULT_AS_OF) -> DataFrame:
    """Past slots to fetch: 40 per place entry, 3 hours apart, back from its anchor."""
    w = Warehouse(spark, root)
    return backfill.backfill_plan(w.places(), _marks(w), as_of)


def backfill_gap_slots(spark: SparkSession, root: str, as_of: dt.datetime = backfill.DEFAULT_AS_OF) -> DataFrame:
    """Planned backfill slots that no stored reading covers yet."""
    w = Warehouse(spark, root)
    plan = backfill.backfill_plan(w.places(), _marks(w), as_of)
    return backfill.missing_slots(plan, history(w.archive(), w.readings()))


def current_requests(spark: SparkSession, root: str, base: str = DEFAULT_BASE) -> DataFrame:
    """One present-conditions request URL per place entry with coordinates."""
    return build_current(Warehouse(spark, root).places(), base)


def historical_requests(spark: SparkSession, root: str, as_of: dt.datetime = backfill.DEFAULT_AS_OF,
                        base: str = DEFAULT_BASE) -> DataFrame:
    """One past-conditions request URL per planned slot with coordinates."""
    return build_historical(backfill_plan(spark, root, as_of), base)


# Replies -------------------------------------------------------------------

def response_filter(spark: SparkSession, root: str) -> DataFrame:
    """Replies with status 200 (the skip mode of the historical feed)."""
    passed, _ = normalize.response_filter(Warehouse(spark, root).replies())
    return passed


def normalize_current(spark: SparkSession, root: str) -> DataFrame:
    """Successful current replies as the 16 observation fields, stamped with fetch time."""
    return normalize.normalize_current(Warehouse(spark, root).replies())


def normalize_historical(spark: SparkSession, root: str, root_path: str = "$") -> DataFrame:
    """Successful past-conditions replies as the 16 observation fields."""
    return normalize.normalize_historical(Warehouse(spark, root).replies(), root_path)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Normalized records of both feeds that fit the wire schema, decimals as 32-bit floats."""
    r = Warehouse(spark, root).replies()
    both = normalize.normalize_current(r).unionByName(normalize.normalize_historical(r))
    return normalize.conform(both)


def reply_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every reply that yields no conforming record, with the first reason."""
    return normalize.rejects(Warehouse(spark, root).replies())


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Conforming records of both feeds as the one stream sent to the topic."""
    r = Warehouse(spark, root).replies()
    return normalize.union_feeds(normalize.conform(normalize.normalize_current(r)),
                                 normalize.conform(normalize.normalize_historical(r)))


def latest_reply_per_request(spark: SparkSession, root: str) -> DataFrame:
    """The most recent reply per place, feed and slot."""
    return rep.latest_reply_per_request(Warehouse(spark, root).replies())


def reply_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replies per feed, local date and HTTP status."""
    return rep.reply_status_summary(Warehouse(spark, root).replies())


# Raw and merged table checks -----------------------------------------------

def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw row once."""
    return quality.dedup_rows(Warehouse(spark, root).readings())


def replay_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Replayed raw rows per district and local date."""
    return quality.replay_report(Warehouse(spark, root).readings())


def unknown_districts(spark: SparkSession, root: str) -> DataFrame:
    """Stored district names that match no configured place."""
    w = Warehouse(spark, root)
    return quality.unknown_districts(w.readings(), w.archive(), w.places())


def district_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Canonical place names spelled in two or more raw ways."""
    w = Warehouse(spark, root)
    return quality.district_name_variants(w.places(), w.readings(), w.archive())


def dew_point_check(spark: SparkSession, root: str, limit: float = 0.05) -> DataFrame:
    """Per district: stored dew points that disagree with the formula."""
    return quality.dew_point_check(Warehouse(spark, root).readings(), limit)


def slot_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing 3-hour slots in each district's stored history."""
    w = Warehouse(spark, root)
    return quality.slot_coverage_gaps(history(w.archive(), w.readings()))


def already_archived_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per date the raw table touches: raw rows, those already merged, merged rows."""
    w = Warehouse(spark, root)
    return quality.already_archived(w.readings(), w.archive())


def district_volume(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per district with share and rank."""
    return quality.district_volume(Warehouse(spark, root).readings())


def approx_top_districts(spark: SparkSession, root: str) -> DataFrame:
    """The districts producing the most raw rows (at most 20, each at least 1%)."""
    return quality.top_districts(Warehouse(spark, root).readings())


def observation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """District and time pairs stored with different values."""
    w = Warehouse(spark, root)
    return quality.observation_conflicts(w.readings(), w.archive())


def raw_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw table (zero skips a merge)."""
    return Warehouse(spark, root).readings().select(F.count(F.lit(1)).alias("n"))


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    """Local dates a merge of the raw table will touch."""
    return Warehouse(spark, root).readings().select(local_date(F.col("timestamp")).alias("date")).distinct()


# Topic ---------------------------------------------------------------------

def message_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each message split into magic byte, schema id and Avro body."""
    return msg.message_headers(Warehouse(spark, root).messages())


def avro_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each message decoded to the 16 wire fields, all null when it does not decode."""
    return msg.decode_messages(Warehouse(spark, root).messages())


def avro_encode(spark: SparkSession, root: str, schema_id: int = avro.DEFAULT_SCHEMA_ID) -> DataFrame:
    """Framed messages for raw rows whose 16 fields are all present, duplicates included."""
    r = Warehouse(spark, root).readings()
    wire = r.filter(normalize.all_present()).withColumn("timestamp", iso_local(F.col("timestamp")))
    return wire.select(avro.encode(F.struct(*OBSERVATION_COLUMNS), schema_id).alias("value"))


def decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that do not decode, with the reason."""
    return msg.decode_quarantine(Warehouse(spark, root).messages())


def schema_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Messages and decodable messages per magic byte and schema id."""
    return msg.schema_id_audit(Warehouse(spark, root).messages())


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of offsets missing from each topic partition."""
    return msg.offset_gaps(Warehouse(spark, root).messages())


def arrival_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily freshness of the topic: lag from observation to production."""
    return msg.arrival_lag_stats(Warehouse(spark, root).messages())


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages produced more than a day after the reading they carry."""
    return msg.late_messages(Warehouse(spark, root).messages())


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message values sent more than once, with first and last send time."""
    return msg.duplicate_messages(Warehouse(spark, root).messages())


def approx_distinct_districts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per local date: decodable messages and an estimate of distinct districts."""
    return msg.approx_distinct_districts_daily(Warehouse(spark, root).messages())


# Feeds, fetching and the topic ---------------------------------------------

HISTORICAL_KEYS = {"name": "name", "slot": "slot"}


def _to_topic(work: str) -> Callable[[DataFrame], None]:
    return partial(publish, path=f"{work}/topic", topic=feeds.DEFAULT_TOPIC)


def current_feed(spark: SparkSession, root: str) -> DataFrame:
    """The current poll over the recorded fetch log, published to a new file-backed topic."""
    w = Warehouse(spark, root)
    work = run_folder(spark, "current-feed")
    transport = ReplayTransport(w.replies(), "current")
    return feeds.run_current_feed(spark, w.places(), transport, work, _to_topic(work))


def historical_backfill(spark: SparkSession, root: str, as_of: dt.datetime = backfill.DEFAULT_AS_OF) -> DataFrame:
    """The daily backfill over the recorded fetch log, published to a new file-backed topic."""
    w = Warehouse(spark, root)
    work = run_folder(spark, "historical-backfill")
    transport = ReplayTransport(w.replies(), "historical", HISTORICAL_KEYS)
    return feeds.run_historical_backfill(spark, w.places(), _marks(w), transport, work, _to_topic(work), as_of=as_of)


def fetch_current(spark: SparkSession, root: str) -> DataFrame:
    """One response to the present-conditions request of every place, from the recorded log; null where none came."""
    w = Warehouse(spark, root)
    requests = build_current(w.places(), keep_incomplete=True)
    return one_per_request(ReplayTransport(w.replies(), "current").fetch(requests), ["name"])


def fetch_historical(spark: SparkSession, root: str, as_of: dt.datetime = backfill.DEFAULT_AS_OF) -> DataFrame:
    """One response to every planned (place, slot) request, from the recorded log; null where none came."""
    w = Warehouse(spark, root)
    plan = backfill.backfill_plan(w.places(), _marks(w), as_of)
    transport = ReplayTransport(w.replies(), "historical", HISTORICAL_KEYS)
    requests = build_historical(plan, keep_incomplete=True).withColumnRenamed("district", "name")
    return one_per_request(transport.fetch(requests), ["name", "slot"])


def publish_messages(spark: SparkSession, root: str, topic: str = feeds.DEFAULT_TOPIC) -> DataFrame:
    """Publish complete raw rows as framed messages to a new file-backed topic; returns its contents."""
    r = Warehouse(spark, root).readings()
    work = run_folder(spark, "publish")
    wire = r.withColumn("timestamp", iso_local(F.col("timestamp")))
    complete = normalize.all_present()
    wire.filter(~complete).select(*OBSERVATION_COLUMNS, normalize.first_null_reason().alias("reason")) \
        .write.parquet(f"{work}/rejects")
    values = wire.filter(complete).select(avro.encode(F.struct(*OBSERVATION_COLUMNS)).alias("value"))
    publish(values, f"{work}/topic", topic)
    return read_topic_folder(spark, f"{work}/topic").select("topic", "key", "value")


def read_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw table with its fixed schema; a missing folder reads as empty."""
    return read_raw_folder(spark, Warehouse(spark, root).path("readings"))


def read_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the topic table as stored, from the earliest offset."""
    return read_topic_folder(spark, Warehouse(spark, root).topic())


# Streams over the topic ----------------------------------------------------

def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_folder(spark, Warehouse(spark, root).topic(), stream=True)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Drain the topic into a new raw table (and its quarantine); returns the raw table."""
    work = run_folder(spark, "ingest")
    ingest.start_ingest(_topic_stream(spark, root), f"{work}/raw", f"{work}/checkpoints/raw").awaitTermination()
    ingest.start_quarantine(_topic_stream(spark, root), f"{work}/quarantine",
                            f"{work}/checkpoints/quarantine").awaitTermination()
    return read_raw_folder(spark, f"{work}/raw")


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into a table holding each distinct decoded row once."""
    work = run_folder(spark, "dedup")
    monitors.start_dedup(_topic_stream(spark, root), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_raw_folder(spark, f"{work}/out")


def stream_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stream 3-hour window statistics per district on observation time."""
    work = run_folder(spark, "window-stats")
    monitors.start_window_stats(_topic_stream(spark, root), f"{work}/log", f"{work}/checkpoint").awaitTermination()
    return changelog.current(spark, f"{work}/log", ["district", "window_start"],
                             ["district", "window_start", "n", "mean_temp", "max_wind"])


def stream_latest_per_district(spark: SparkSession, root: str) -> DataFrame:
    """Stream the latest observation time and row count per district."""
    work = run_folder(spark, "latest")
    monitors.start_latest_per_district(_topic_stream(spark, root), f"{work}/log",
                                       f"{work}/checkpoint").awaitTermination()
    return changelog.current(spark, f"{work}/log", ["district"], ["district", "n", "latest"])


def stream_arrival_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Stream hourly counts of received, decoded and late messages."""
    work = run_folder(spark, "arrivals")
    monitors.start_arrival_monitor(_topic_stream(spark, root), f"{work}/log", f"{work}/checkpoint").awaitTermination()
    return changelog.current(spark, f"{work}/log", ["hour_start"], ["hour_start", "received", "decoded", "late"])


# Models and place groups ---------------------------------------------------

def temp_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted temperature for observations after the cutoff, from earlier ones."""
    return models.temp_forecast(_obs(spark, root))


def rain_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Probability of rain for observations after the cutoff, from earlier ones."""
    return models.rain_nowcast(_obs(spark, root))


def climate_kmeans(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Districts grouped by their daily temperature and humidity cycle."""
    return models.climate_groups(_obs(spark, root), k)


def place_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Configured places linked within 2 km, chained into clusters."""
    return clusters.place_clusters(Warehouse(spark, root).places())


# Feed monitoring -----------------------------------------------------------

def feed_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current replies whose payload name differs from the configured name."""
    return rep.feed_name_mismatch(Warehouse(spark, root).replies())


def reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from slot to reply per feed and local slot date."""
    return rep.reply_latency(Warehouse(spark, root).replies())


def stale_places(spark: SparkSession, root: str, as_of: dt.datetime = backfill.DEFAULT_AS_OF,
                 max_age_hours: float = 6.0) -> DataFrame:
    """Place names without a stored reading in the hours before a given instant."""
    w = Warehouse(spark, root)
    return backfill.stale_places(w.places(), _marks(w), as_of, max_age_hours)


# Record-level steps of the feeds and the ingest ------------------------------

def flatten_record(spark: SparkSession, root: str) -> DataFrame:
    """The 16 top-level fields of every decodable message, time still as text."""
    rec = msg.only_decoded(msg.with_record(Warehouse(spark, root).messages().select(*msg.KEY, "value")), *msg.KEY)
    return rec.select(*msg.KEY, "record.*")


def ingest_time(spark: SparkSession, root: str) -> DataFrame:
    """The local ISO-8601 stamp each current reply's reading carries: its fetch time."""
    r = Warehouse(spark, root).replies().filter(F.col("feed") == "current")
    return r.select("reply_id", "fetched_at", iso_local(F.col("fetched_at")).alias("timestamp"))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stream the undecodable messages of the topic into a quarantine table; returns it."""
    work = run_folder(spark, "quarantine")
    ingest.start_quarantine(_topic_stream(spark, root), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/out")


# Accounts of requests and deliveries ----------------------------------------

def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and local date: accepted readings, those never published, and those never stored."""
    w = Warehouse(spark, root)
    return ledgers.delivery_audit(w.replies(), w.messages(), w.readings(), w.archive())


def settle_failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that gave no reading, settled; recovered readings go to a new file-backed topic.

    The slots to fetch again and the replies that stay failed are written beside the topic.
    """
    replies = Warehouse(spark, root).replies()
    work = run_folder(spark, "settle")
    ledgers.settle_failed_requests(replies).write.parquet(f"{work}/settled")
    settled = spark.read.parquet(f"{work}/settled")
    request = ["name", "feed", "slot"]
    recovered = ledgers.recovered_replies(replies).join(settled.filter("outcome = 'recovered'"), request, "left_semi")
    _to_topic(work)(feeds.encode_conforming(recovered).select("value"))
    settled.filter("outcome = 'refetch'").select(F.col("name").alias("district"), "slot").write.parquet(f"{work}/refetch")
    failed = replies.join(settled.filter("outcome <> 'recovered'"), request, "left_semi")
    normalize.rejects(failed).write.parquet(f"{work}/rejects")
    return settled


def feed_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per place: how far backfilled readings differ from polled ones at the same slots."""
    return ledgers.feed_agreement(Warehouse(spark, root).replies())


def poll_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One response per configured place and run of the current feed, also where none came.

    Failed and unanswered polls are written to a new folder, to be sent again.
    """
    w = Warehouse(spark, root)
    work = run_folder(spark, "polls")
    ledgers.poll_ledger(w.places(), w.replies()).write.parquet(f"{work}/ledger")
    ledger = spark.read.parquet(f"{work}/ledger")
    ledger.filter("outcome <> 'answered'").select("name", "run").write.parquet(f"{work}/resend")
    return ledger


# Series and comparisons over places -----------------------------------------

def regular_series(spark: SparkSession, root: str) -> DataFrame:
    """A gapless 3-hour series of temperature, humidity and pressure per district."""
    return series.regular_series(_obs(spark, root))


def buddy_check(spark: SparkSession, root: str, limit: float = 2.0) -> DataFrame:
    """Places whose temperature differs from that of their neighbours at the same time."""
    return series.buddy_check(_obs(spark, root), Warehouse(spark, root).places(), limit=limit)


def stream_temp_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Stream alerts for readings 5 degrees or more from another of the preceding 3 hours."""
    work = run_folder(spark, "jumps")
    jumps.start_jump_alerts(_topic_stream(spark, root), work, f"{work}/checkpoint").awaitTermination()
    return jumps.alerts(spark, work).select(*jumps.KEY)


def fill_history(spark: SparkSession, root: str) -> DataFrame:
    """Every missing past slot as a request with its outcome; readings that fill one go to a new file-backed topic."""
    w = Warehouse(spark, root)
    work = run_folder(spark, "history")
    requests = past.missing_history(w.places(), stored_rows(w.archive(), w.readings()), w.replies())
    return past.fill_history(requests, w.replies(), FileTopic(f"{work}/topic", feeds.DEFAULT_TOPIC), f"{work}/state", f"{work}/again")


# Space and time --------------------------------------------------------------

def temperature_map(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures interpolated onto a grid of tenths of a degree, for every 3-hour slot."""
    return spread.temperature_map(_obs(spark, root), Warehouse(spark, root).places())


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Rain followed over nearby places and consecutive 3-hour slots."""
    return spread.rain_events(_obs(spark, root), Warehouse(spark, root).places())


# Whole stores ----------------------------------------------------------------

def bootstrap_store(spark: SparkSession, root: str) -> DataFrame:
    """The store that daily polls and backfills build up from nothing over the recorded period."""
    w = Warehouse(spark, root)
    return bootstrap.bootstrap_store(w.places(), w.replies(), bootstrap.daily_runs(), f"{run_folder(spark, 'bootstrap')}/rejects")


def repair_archive(spark: SparkSession, root: str) -> DataFrame:
    """The merged table repaired into a new folder: configured names, true dates, no duplicates."""
    w = Warehouse(spark, root)
    work = run_folder(spark, "repair")
    repair.repair_table(w.archive(), w.replies(), w.places(), f"{work}/merged", f"{work}/ambiguous")
    return read_merged(spark, f"{work}/merged")
