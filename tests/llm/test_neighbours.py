"""Neighbours found through the index against a brute-force search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from meteoflow.llm.neighbours import nearest_neighbours


def brute_force(rows, every, k):
    ids = np.array([r[0] for r in rows])
    points = np.array([r[1] for r in rows], float)
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        distance = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        out[int(ids[i])] = [(int(ids[j]), distance[j]) for j in np.lexsort((ids, distance)) if j != i][:k]
    return out


def found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_finds_nine_tenths_of_stored_neighbours(spark, roots):
    table = spark.read.parquet(f"{roots['sf0.1']}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    want, got = brute_force(rows, 20, 10), found(nearest_neighbours(table, every=20))
    assert want.keys() == got.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    truth = {(q, i): d for q, near in brute_force(rows, 20, len(rows)).items() for i, d in near}
    assert all(truth[q, i] == d for q, near in got.items() for i, d in near)


def test_odd_rows_take_no_part_and_ties_go_to_the_smaller_id(spark):
    good = [(k, [float(k % 3), 1.0, 2.0, float(k % 2)]) for k in range(1, 13)]
    odd = [(0, None), (None, [1.0] * 4), (20, [0.0] * 4), (21, [1.0, None, 1.0, 1.0]), (22, [float("nan")] * 4), (23, [float("inf")] * 4), (24, [1.0]), good[3]]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    assert found(nearest_neighbours(table, every=6, recall=1.0)) == brute_force(good, 6, 10)
    assert nearest_neighbours(table.limit(0)).collect() == []
    one = spark.createDataFrame(good[:1], "vec_id long, embedding array<double>")
    assert nearest_neighbours(one, every=1).collect() == []
