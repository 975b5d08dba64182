"""Raked shares against plain iterative fitting, and sampled tokens against their targets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from meteoflow.llm.mixing import mix_documents, rake


def test_rake_equals_plain_fitting(spark):
    table = np.array([[5.0, 1, 9], [2, 7, 1]])
    rows = [(f"a{i}", f"b{j}", int(n)) for (i, j), n in np.ndenumerate(table)]
    goals = {"a": {"a0": 0.3, "a1": 0.7}, "b": {"b0": 0.5, "b1": 0.25, "b2": 0.25}}
    for _ in range(200):
        table *= (np.array([0.3, 0.7]) / table.sum(axis=1))[:, None]
        table *= np.array([0.5, 0.25, 0.25]) / table.sum(axis=0)
    cells = spark.createDataFrame(rows, "a string, b string, tokens long")
    targets = {d: spark.createDataFrame(list(g.items()), "value string, share double") for d, g in goals.items()}
    for r in rake(cells, targets, tolerance=1e-6).collect():
        assert abs(r["weight"] - table[int(r["a"][1]), int(r["b"][1])]) < 1e-5


def test_weighted_sample_meets_the_targets(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 != 0, "hot").when(F.col("id") % 2 == 0, "cold").alias("source"),
                                      F.lit("x").alias("tokens"), F.lit(1).alias("mix"))
    targets = {"source": spark.createDataFrame([("hot", 0.4), ("cold", 0.35), (None, 0.25)], "value string, share double")}
    taken = mix_documents(docs, {"source": F.col("source")}, F.lit(10), targets=targets, keep=0.5).groupBy("source").agg(
        F.sum(F.col("mix.tokens") * F.col("mix.weight")).alias("n"), F.max("mix.probability").alias("p")).collect()
    got = {r["source"]: r["n"] / 150_000 for r in taken}
    assert abs(got["hot"] - 0.4) < 0.02 and abs(got["cold"] - 0.35) < 0.01 and abs(got[None] - 0.25) < 0.01
    assert {r["source"]: r["p"] for r in taken}["cold"] == 1.0  # scarce: all taken, weighted up


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a")], "doc_id long, text string, source string")
    dims = {"source": F.col("source")}
    assert mix_documents(docs, dims, F.length("text"), keep=1.0).count() == 3
    assert mix_documents(docs.limit(0), dims, F.length("text")).collect() == []
