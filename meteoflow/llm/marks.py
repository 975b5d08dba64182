"""A bitmap of fixed size that marks 64-bit keys, to tell in every task which rows later steps may need.

Keys that share a bit are marked together, so a marked key still has to be compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_BITS = 1 << 26


def no_marks() -> np.ndarray:
    return np.zeros(MARK_BITS // 64, np.uint64)


def mark(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of keys; null keys have no mark. Its words are combined before they reach the driver."""
    bit = F.col(column).bitwiseAND(MARK_BITS - 1)
    words = (keys.where(F.col(column).isNotNull()).groupBy(F.shiftright(bit, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("bits")).toPandas())
    marks = np.zeros(MARK_BITS // 64, np.int64)
    marks[words["word"]] = words["bits"]
    return marks.view(np.uint64)


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is marked."""
    bit = keys & np.uint64(MARK_BITS - 1)
    return (marks[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
