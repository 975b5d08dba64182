"""The window network: its gradient, its effect on shuffled text, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meteoflow.llm.fluency import BUCKETS, CLASSES, OFFSETS, PADDING, WindowNetwork, fit_fluency, padded, pseudo_likelihood
from meteoflow.llm.shingles import text_words


def test_gradient_equals_differences():
    rng = np.random.default_rng(3)
    network = WindowNetwork()
    row, places = padded(rng.integers(0, 250, 40), np.array([0, 13, 13, 40]))
    step = network.gradient(row, places)

    def mean(flat):
        return float(WindowNetwork(flat).forward(row, places)[2].astype(float).mean())

    for k in np.argsort(-np.abs(step))[:200:20]:
        moved = np.zeros_like(network.flat)
        moved[k] = 0.01
        assert abs((mean(network.flat + moved) - mean(network.flat - moved)) / 0.02 - step[k]) < 1e-4


def test_text_in_order_scores_above_shuffled_text(spark):
    rng = random.Random(2)
    phrases = ["one two three four five", "red green blue", "up down left right", "north east south west"]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(300)]
    model = fit_fluency(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4))
    held_out = [" ".join(rng.choices(phrases, k=30)) for _ in range(20)]
    pairs = [(t, " ".join(rng.sample(t.split(), len(t.split())))) for t in held_out]
    docs = spark.createDataFrame(pairs, "good string, bad string")
    rows = docs.select(*[pseudo_likelihood(model, F.col(c)).alias(c) for c in docs.columns]).collect()
    assert all(r["good"]["log_likelihood"] > 0.7 * r["bad"]["log_likelihood"] for r in rows)
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("é " * 100_000,), ("one",)], "text string")
    got = [tuple(r[0]) for r in odd.select(pseudo_likelihood(model, F.col("text"))).collect()]
    assert got[:3] == [(0, 0.0)] * 3 and got[3][0] == 100_000 and got[4][1] < 0


def test_every_text_teaches(spark):
    for text in ("one two three four five " * 40, "red green blue " * 60, "up down left right " * 50):
        docs = spark.createDataFrame([(text,)], "text string")
        (score,) = docs.select(pseudo_likelihood(fit_fluency(docs), F.col("text"))).first()
        assert score["log_likelihood"] > -0.9 * np.log(256) * score["n_words"]


def test_empty_corpus(spark):
    model = fit_fluency(spark.createDataFrame([], "text string"))
    (score,) = spark.createDataFrame([("a b",)], "text string").select(pseudo_likelihood(model, F.col("text"))).first()
    assert score["n_words"] == 2 and abs(score["log_likelihood"] + 2 * np.log(256)) < 1e-4


def test_scores_equal_a_plain_loop(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(2_000)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(2_000)], k=50)) for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = fit_fluency(docs)
    network = WindowNetwork(model.parameters)
    for text, score in docs.select("text", pseudo_likelihood(model, F.col("text"))).limit(5).collect():
        hashes = next(text_words(pa.array([text])))[0]
        classes = [PADDING] * 2 + model.vocabulary.classes(hashes).tolist() + [PADDING] * 2
        total = 0.0
        for at, word in enumerate(hashes.tolist(), 2):
            hidden = np.tanh(network.bias + sum(network.context[k][classes[at + o]] for k, o in enumerate(OFFSETS)))
            weights = np.exp((hidden @ network.out + network.out_bias).astype(float))
            total += np.log(weights[classes[at]] / weights.sum())
            if classes[at] >= CLASSES - BUCKETS:
                total += model.vocabulary.entry_logs[word % len(model.vocabulary.entry_logs)]
        assert abs(total - score["log_likelihood"]) < 1e-3 * abs(total)


def test_frequent_words_score_above_unknown_ones_of_their_class(spark):
    common = [f"common{k}" for k in range(192)]
    texts = [" ".join([*common * 3, "seldom", "seldom"]), "once"]
    model = fit_fluency(spark.createDataFrame([(t,) for t in texts], "text string"))

    def place(word):
        hashes = next(text_words(pa.array([word])))[0]
        classes = model.vocabulary.classes(hashes)
        return int(classes[0]), float(model.vocabulary.shares(hashes, classes)[0]), int(hashes[0]) % len(model.vocabulary.entry_logs)

    of_class, share, entry = place("seldom")
    unknown = [p for p in (place(f"unknown{k}") for k in range(2_000)) if p[0] == of_class and p[2] != entry]
    assert unknown and all(p[1] < share for p in unknown)
