"""The observation topic.

Messages use Spark's Kafka source layout.  With Spark's Kafka package on the
class path the topic is a Kafka topic; without it, a folder of Parquet files
in the same layout serves as a file-backed topic for replay and tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.schemas import MESSAGE_SCHEMA
from meteoflow.sources.tables import read_parquet_or_empty


def read_topic(spark: SparkSession, path: str, stream: bool = False,
               max_files_per_batch: int | None = None) -> DataFrame:
    """All messages of a file-backed topic, from the earliest, as a batch or a stream.

    Missing offsets are not an error: every stored message is read as it is.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(MESSAGE_SCHEMA)
    if stream and max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = True) -> DataFrame:
    """A Kafka topic from its earliest offset, tolerating lost offsets."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false").load())


def as_messages(values: DataFrame, topic: str, partitions: int = 3, first_offset: int = 0) -> DataFrame:
    """Unkeyed messages in the topic layout for a frame with a ``value`` column.

    A broker assigns partitions and offsets; the file-backed topic spreads rows
    over ``partitions`` by task and numbers them with increasing ids
    from ``first_offset``.
    """
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(values: DataFrame, path: str, topic: str) -> None:
    """Append messages to a file-backed topic in one batch write, after its highest offset."""
    last = read_parquet_or_empty(values.sparkSession, path, MESSAGE_SCHEMA).agg(F.max("offset")).first()[0]
    as_messages(values, topic, first_offset=0 if last is None else last + 1).write.mode("append").parquet(path)


def publish_kafka(values: DataFrame, servers: str, topic: str) -> None:
    """Send values to Kafka; the sink batches and pools producers itself."""
    (values.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


@dataclass
class FileTopic:
    """A topic kept as a folder of Parquet files."""

    path: str
    name: str

    def send(self, values: DataFrame) -> None:
        publish(values, self.path, self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        """All messages as a stream; a topic that nothing was sent to is created empty."""
        try:
            return read_topic(spark, self.path, stream=True)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("append").parquet(self.path)
            return read_topic(spark, self.path, stream=True)


@dataclass
class KafkaTopic:
    """A topic of a Kafka broker."""

    servers: str
    name: str

    def send(self, values: DataFrame) -> None:
        publish_kafka(values, self.servers, self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_kafka(spark, self.servers, self.name)
