"""From the fetch log to the merged table, in runs that continue where the last one stopped.

Three streams hand over to each other: replies become messages of a topic, messages become rows of the
raw table, and raw rows are merged into the date-partitioned table. Each has a lasting checkpoint in
the state folder. A run takes what is new and stops. If it is interrupted while it sends, the next one may send the
same messages again; the merge keeps identical readings once, so the merged table doesn't depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import iso_local
from meteoflow.operators import avro, normalize
from meteoflow.plans.compaction import compact
from meteoflow.schemas import OBSERVATION_COLUMNS, REPLY_SCHEMA
from meteoflow.sources.topic import FileTopic, KafkaTopic
from meteoflow.streaming.ingest import start_ingest, start_quarantine


def reply_stream(spark: SparkSession, path: str, max_files_per_batch: int | None = None) -> DataFrame:
    """The fetch log as a stream; `path` is a folder or a pattern."""
    reader = spark.readStream.schema(REPLY_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(path)


def publish_replies(replies: DataFrame, topic: FileTopic | KafkaTopic, state: str) -> None:
    """Send the readings of all new replies, under their configured names, and store the others with a reason."""

    def send(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rejected = normalize.rejects(batch, configured_name=True)
            rejected.write.mode("overwrite").parquet(f"{state}/rejects/batch_id={batch_id}")
            wire = normalize.conforming_readings(batch).withColumn("timestamp", iso_local(F.col("timestamp")))
            topic.send(wire.select(avro.encode(F.struct(*OBSERVATION_COLUMNS)).alias("value")))
        finally:
            batch.unpersist()

    (replies.writeStream.foreachBatch(send).option("checkpointLocation", f"{state}/publish")
     .trigger(availableNow=True).start().awaitTermination())


def deliver(spark: SparkSession, replies: DataFrame, topic: FileTopic | KafkaTopic, merged: str, state: str) -> None:
    """Bring every reply not yet delivered into the merged table at `merged`.

    `replies` is a stream of the fetch log. `state` is a lasting folder, used by one run at a time: it holds the
    checkpoints, the raw table, rejected replies and undecodable messages. Of a date with new
    readings, the merged table keeps each distinct row once; other dates stay as they are.
    """
    publish_replies(replies, topic, state)
    start_ingest(topic.stream(spark), f"{state}/raw", f"{state}/ingest").awaitTermination()
    start_quarantine(topic.stream(spark), f"{state}/undecodable", f"{state}/quarantine").awaitTermination()
    compact(spark, f"{state}/raw", merged, f"{state}/merge")
