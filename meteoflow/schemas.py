"""Schemas of the tables and records the jobs exchange."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Fields of the wire record, in the order the Avro encoding writes them, with
# their Avro types.
WEATHER_FIELDS: list[tuple[str, str]] = [
    ("district", "string"),
    ("timestamp", "string"),
    ("sunrise", "string"),
    ("sunset", "string"),
    ("temp", "float"),
    ("feels_like", "float"),
    ("pressure", "float"),
    ("humidity", "int"),
    ("clouds", "int"),
    ("visibility", "int"),
    ("wind_speed", "float"),
    ("wind_deg", "int"),
    ("weather_main", "string"),
    ("weather_description", "string"),
    ("weather_id", "int"),
    ("dew_point", "float"),
]

OBSERVATION_COLUMNS: list[str] = [name for name, _ in WEATHER_FIELDS]
FLOAT_COLUMNS = [n for n, t in WEATHER_FIELDS if t == "float"]
INT_COLUMNS = [n for n, t in WEATHER_FIELDS if t == "int"]
STRING_COLUMNS = [n for n, t in WEATHER_FIELDS if t == "string"]

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "float": T.FloatType()}

# The Avro record schema as the producers register it.
WEATHER_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Weather",
        "fields": [{"name": n, "type": t} for n, t in WEATHER_FIELDS],
    }
)

# The decoded wire record: every field as on the wire, timestamp still text.
WIRE_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in WEATHER_FIELDS])

# The raw table written by the stream: the wire record with a parsed timestamp.
RAW_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampType() if n == "timestamp" else _SPARK_TYPES[t], True)
        for n, t in WEATHER_FIELDS
    ]
)

# The merged table: the raw columns plus the partition column.
MERGED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("date", T.DateType(), True)])

# Spark's Kafka source layout, also used for the file-backed topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
    ]
)

# One row per HTTP request to the weather API.
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("slot", T.TimestampType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)
