"""Screen the sets that share a key by their sketches, so that only like ones go on together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets of a bucket that are screened at a time.
BUCKET_SETS = 4096


def reach(sketches: np.ndarray, most: int) -> np.ndarray:
    """For each sketch, the first one that it reaches over steps of at most `most` different bits.

    A sketch is compared only with those that nothing has reached yet, so groups of near copies cost little.
    """
    first = np.arange(len(sketches))
    left = first.copy()
    while len(left):
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            near = np.bitwise_count(sketches[left] ^ sketches[queue.pop()]).sum(axis=1) <= most
            first[left[near]] = start
            queue += left[near].tolist()
            left = left[~near]
    return first


def screen_buckets(members: DataFrame, most: int) -> DataFrame:
    """Edges (a, b) that join the sets of each bucket whose sketches differ in at most `most` bits, directly or in steps.

    `members` has key, set_id and sketch. Large buckets are dealt in blocks, of which every two meet.
    """
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BUCKET_SETS).cast("int").alias("blocks"))
    dealt = (members.join(sizes, "key").select("*", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("own"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    # Small buckets share groups.
    group = F.when(F.col("blocks") == 1, F.pmod("key", F.lit(4096))).otherwise(F.col("key")).alias("bin")

    def screened(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("set_id", "ascending")]).combine_chunks()
        key, ids = rows["key"].to_numpy(), rows["set_id"].to_numpy()
        sketch = rows["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).view(np.uint64)
        edges = [*np.flatnonzero(np.append(True, key[1:] != key[:-1])).tolist(), len(key)]
        found = np.concatenate([a + reach(sketch[a:b], most) for a, b in zip(edges[:-1], edges[1:], strict=True)])
        joined = ids[found] != ids
        return pa.table({"a": ids[found][joined], "b": ids[joined]})

    return (dealt.select(group, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "set_id", "sketch")
            .groupBy("bin", "i", "j").applyInArrow(screened, "a long, b long").distinct())
