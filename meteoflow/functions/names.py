"""Place-name normalization.

Spark has no native Unicode normalization, so NFC runs in an Arrow-batched
Python function.  Callers apply it to distinct names only, which keeps the
Python step small however many rows carry each name.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf


@arrow_udf(T.StringType())
def _nfc(names: pa.Array) -> pa.Array:
    return pa.array([None if s is None else unicodedata.normalize("NFC", s) for s in names.to_pylist()],
                    pa.string())


def nfc(name: Column) -> Column:
    """Unicode NFC normal form of the text."""
    return _nfc(name)


def collapse_spaces(text: Column) -> Column:
    """Trim white space at both ends and replace inner runs by one space."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), "^ | $", "")


def canonical_name(name: Column) -> Column:
    """NFC, then lower case, then white space collapsed."""
    return collapse_spaces(F.lower(nfc(name)))


def nfc_trimmed(name: Column) -> Column:
    """NFC with leading and trailing white space removed."""
    return F.regexp_replace(nfc(name), r"(?U)^\s+|\s+$", "")
