"""Topic to raw table: the stateless ingest stream.

Messages are read from the earliest offset, the 5-byte header is dropped
unchecked, the body is decoded with the fixed wire schema and the flat rows
are appended to the raw Parquet table.  The file sink and the checkpoint give
exactly-once output, so a restart with the same checkpoint adds no row and
loses none.  Late and out-of-order messages are kept as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import parse_iso
from meteoflow.operators import messages as msg
from meteoflow.schemas import OBSERVATION_COLUMNS

PERMISSIVE = "permissive"
FAIL_FAST = "failfast"


def raw_rows(messages: DataFrame, mode: str = PERMISSIVE, keep_produced: bool = False) -> DataFrame:
    """Decoded flat rows of a message stream or batch.

    Permissive mode drops undecodable messages (see :func:`quarantine`);
    fail-fast mode stops the query at the first one.  ``keep_produced`` adds
    the message's produce time as ``produced``.
    """
    extra = [F.col("timestamp").alias("produced")] if keep_produced else []
    rec = msg.with_record(messages.select(*msg.KEY, "value", *extra))
    if mode == FAIL_FAST:
        error = F.raise_error(F.format_string("undecodable message at %s/%d/%d", F.col("topic"),
                                              F.col("partition"), F.col("offset")))
        rec = rec.select(*[c for c in ("produced",) if keep_produced],
                         F.when(F.col("record").isNotNull(), F.col("record")).otherwise(error).alias("record"))
    kept = ["produced"] if keep_produced else []
    rows = msg.only_decoded(rec, *kept).select(*kept, "record.*")
    return rows.withColumn("timestamp", parse_iso(F.col("timestamp"))).select(*OBSERVATION_COLUMNS, *kept)


def quarantine(messages: DataFrame) -> DataFrame:
    """Undecodable messages with topic, partition, offset and reason."""
    return msg.decode_quarantine(messages)


def start_ingest(messages: DataFrame, raw_path: str, checkpoint: str, mode: str = PERMISSIVE,
                 available_now: bool = True):
    """Start the ingest query appending to the raw table; returns the query."""
    writer = (raw_rows(messages, mode).writeStream.format("parquet").outputMode("append")
              .option("path", raw_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_quarantine(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start the query that appends undecodable messages to a quarantine table."""
    writer = (quarantine(messages).writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
