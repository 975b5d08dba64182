"""Typed, failure-free reads from JSON text.

A body is parsed once into a VARIANT.  Each read checks the JSON type of the
value at a path, so an integer field holding ``70.5`` or a string field holding
a number reads as null instead of being coerced, and invalid JSON nulls every
read without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(body: Column) -> Column:
    """VARIANT of the JSON text, or null when it is not valid JSON.

    Of a repeated key the last value counts. Spark takes that from a setting of the session, which is turned on here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(body)


def json_type(v: Column, path: str) -> Column:
    """Variant type name of the value at ``path`` (e.g. STRING, BIGINT)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def get_string(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def get_int(v: Column, path: str) -> Column:
    """A JSON integer that fits 32 bits; null for fractions and other types."""
    return F.when(json_type(v, path).isin(_INTEGER_TYPES), F.try_variant_get(v, path, "int"))


def get_long(v: Column, path: str) -> Column:
    return F.when(json_type(v, path).isin(_INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))


def get_double(v: Column, path: str) -> Column:
    """Any JSON number as a double."""
    t = json_type(v, path)
    numeric = t.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | F.startswith(t, F.lit("DECIMAL"))
    return F.when(numeric, F.try_variant_get(v, path, "double"))


def array_length(v: Column, path: str) -> Column:
    return F.when(F.startswith(json_type(v, path), F.lit("ARRAY")),
                  F.array_size(F.try_variant_get(v, path, "array<variant>")))


def join_path(root: str, key: str) -> str:
    """Path of ``key`` below ``root`` ('$' is the document itself)."""
    return f"{root}.{key}" if root != "$" else f"$.{key}"
