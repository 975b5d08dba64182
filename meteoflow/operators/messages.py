"""Operators over topic messages (Spark's Kafka source layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import MICROS_PER_DAY, MICROS_PER_HOUR, local_date, parse_iso
from meteoflow.operators import avro
from meteoflow.schemas import OBSERVATION_COLUMNS

KEY = ["topic", "partition", "offset"]


def message_headers(messages: DataFrame) -> DataFrame:
    """Each message split into magic byte, schema id and Avro body."""
    v = F.col("value")
    return messages.select(*KEY, avro.magic(v).alias("magic"), avro.schema_id(v).alias("schema_id"),
                           avro.body(v).alias("body"))


def with_record(messages: DataFrame) -> DataFrame:
    """Messages with their decoded record (null when undecodable).

    Only the columns later steps need should be selected before this, since
    the decoder is a Python step that Spark cannot prune through.
    """
    return messages.withColumn("record", avro.decode(F.col("value")))


def only_decoded(with_rec: DataFrame, *columns: str) -> DataFrame:
    """The given columns and ``record`` of the messages that decode.

    A generator over the one-element array drops the null records: filtering
    on ``record`` instead would let the optimizer copy the decoder call into a
    pushed-down predicate and decode every message twice.
    """
    return with_rec.select(*columns, F.explode(F.array_compact(F.array("record"))).alias("record"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message with its 16 fields, all null when it does not decode."""
    return with_record(messages.select(*KEY, "value")).select(*KEY, "record.*")


def decoded_rows(messages: DataFrame) -> DataFrame:
    """Flat raw rows of the decodable messages, timestamp parsed (permissive)."""
    rec = only_decoded(with_record(messages.select("value"))).select("record.*")
    return rec.withColumn("timestamp", parse_iso(F.col("timestamp"))).select(*OBSERVATION_COLUMNS)


def decode_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with the reason: 'null', 'short' or 'body'."""
    v = F.col("value")
    reason = (F.when(v.isNull(), "null").when(F.length(v) < avro.HEADER_BYTES + 1, "short")
              .otherwise("body"))
    return (with_record(messages.select(*KEY, "value")).filter(F.col("record").isNull())
            .select(*KEY, reason.alias("reason")))


def schema_id_audit(messages: DataFrame) -> DataFrame:
    """Messages and decodable messages per (magic byte, schema id)."""
    v = F.col("value")
    return (with_record(messages.select("value"))
            .groupBy(avro.magic(v).alias("magic"), avro.schema_id(v).alias("schema_id"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("record").alias("decodable")))


def parsed_times(messages: DataFrame) -> DataFrame:
    """Distinct timestamp texts of decodable messages with the instant they denote."""
    texts = (only_decoded(with_record(messages.select("value")))
             .select(F.col("record.timestamp").alias("text")).distinct())
    return texts.select("text", parse_iso(F.col("text")).alias("parsed"))


def _observed(messages: DataFrame, *extra: str) -> DataFrame:
    """Decodable messages whose time text parses, with the observation instant."""
    rec = only_decoded(with_record(messages.select(*extra, "timestamp", "value")), *extra, "timestamp")
    return (rec.withColumn("observed", parse_iso(F.col("record.timestamp")))
            .filter(F.col("observed").isNotNull()))


def _lag_micros():
    return F.unix_micros("timestamp") - F.unix_micros("observed")


def arrival_lag_stats(messages: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Daily freshness of the topic by local date of production."""
    lag = _lag_micros().cast("double") / F.lit(1e6)
    return (_observed(messages).withColumn("lag", lag)
            .groupBy(local_date(F.col("timestamp")).alias("date"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("lag").alias("mean_lag_s"),
                 F.max("lag").alias("max_lag_s"), F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_n")))


def late_messages(messages: DataFrame, min_lag_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Messages produced more than ``min_lag_micros`` after their observation."""
    obs = _observed(messages, *KEY)
    return (obs.filter(_lag_micros() > min_lag_micros)
            .select(*KEY, F.col("record.district").alias("district"), "observed",
                    F.col("timestamp").alias("produced"),
                    (_lag_micros().cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("lag_hours")))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Values sent more than once, header included, with first and last send time."""
    return (messages.filter(F.col("value").isNotNull()).groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at"))
            .filter(F.col("copies") >= 2))


def approx_distinct_districts_daily(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per local observation date: messages, and a HyperLogLog++ estimate of districts."""
    obs = _observed(messages)
    return (obs.groupBy(local_date(F.col("observed")).alias("date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct(F.col("record.district"), rsd).alias("districts")))


def offset_gaps(messages: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Runs of absent offsets inside each topic partition.

    A topic partition can hold a third of all messages, so offsets are split
    into fixed ranges: gaps inside a range come from a window over that range
    alone, and gaps between ranges from the per-range minimum and maximum,
    one row per range.
    """
    offsets = (messages.select(*KEY).distinct()
               .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket_size))))
    inside = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    within = (offsets.withColumn("next", F.lead("offset").over(inside))
              .select("topic", "partition", "offset", "next"))
    ranges = offsets.groupBy("topic", "partition", "bucket").agg(F.min("offset").alias("lo"),
                                                                 F.max("offset").alias("hi"))
    across = Window.partitionBy("topic", "partition").orderBy("bucket")
    between = (ranges.withColumn("next", F.lead("lo").over(across))
               .select("topic", "partition", F.col("hi").alias("offset"), "next"))
    edges = within.unionByName(between).filter(F.col("next") - F.col("offset") > 1)
    return edges.select("topic", "partition", (F.col("offset") + 1).alias("first_missing"),
                        (F.col("next") - 1).alias("last_missing"),
                        (F.col("next") - F.col("offset") - 1).alias("missing"))
