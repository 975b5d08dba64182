"""The similarity join equals a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import types as T

from meteoflow.llm import similar

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("key", T.StringType()), T.StructField("set_id", T.StringType())])


def shingled(text, width):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = [shingled(r[1], width) for r in rows]
    root, degree = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                degree[i], degree[j] = degree[i] + 1, degree[j] + 1
                root[find(i)] = find(j)
    lowest = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            lowest[find(i)] = min(row[0], lowest.get(find(i), row[0]))
    return sorted(((r[0], len(s), lowest.get(find(i)), d) for i, (r, s, d) in enumerate(zip(rows, sets, degree))), key=str)


def made_up_documents(seed):
    """Invented texts with chains of edited copies, repeats and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=3)) for _ in range(60)]
    texts = []
    for size in [1, 2, 3, 5, 8, 12, 20, 40, 80, 200, 600]:
        for _ in range(6):
            text = rng.choices(words, k=size)
            for _ in range(rng.choice([1, 2, 8])):
                texts.append(" ".join(text).upper() if rng.random() < .1 else "\n".join(text))
                text = list(text)
                for _ in range(max(1, size // 60)):
                    text[rng.randrange(size)] = rng.choice(words)
                if rng.random() < .3:
                    text.append(rng.choice(words))
    texts += [None, "", " \t\n", texts[3], texts[40], "x" * 300_000]
    rows = [(i, t, "k", "s") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[5], (None, "one lone text with no id at all", None, None), (None, texts[60], None, None), (7, "repeated id with another text", "", "")]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_equals_brute_force(spark, width, percent, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 4)  # several blocks a cluster
    rows = made_up_documents(percent)
    got = similar.similar_documents(spark.createDataFrame(rows, DOCS).repartition(5), width=width, percent=percent)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows, width, percent)


def test_empty_table(spark):
    assert similar.similar_documents(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("sets", [1, 10**4, 10**12])
@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_key_at_every_size(sets, percent):
    """Pairs at the very limit of similarity share a key under either way of keying."""
    rng = np.random.default_rng(percent)
    edges = []
    for low in similar.band_edges(percent, 100):
        edges.append(low)
        if low > 3000:
            break
    for small in [1, 2, 4, 5, 7, 9, 10, 30, 64, 100, 333, 1000, 2000]:
        k = max(i for i, low in enumerate(edges) if low <= small)
        band = similar.allocate(edges[k], edges[k + 1], percent, 100, sets)
        for _ in range(20):
            large = int(rng.integers(small, small * 100 // percent + 1))
            common = -(-percent * (small + large) // (100 + percent))
            if common > small:
                continue
            tokens = rng.integers(0, 2**63, small + large - common).astype(np.uint64)
            a, b = tokens[:small], tokens[small - common:]
            assert np.intersect1d(similar.join_keys(a, band), similar.join_keys(b, band)).size


def test_both_ways_of_keying_are_used():
    assert similar.allocate(100, 112, 90, 100, 100).spare >= 0
    assert similar.allocate(9, 12, 80, 100, 100).spare < 0


def test_keys_take_five_bytes():
    tokens = np.random.default_rng(5).integers(0, 2**63, 105).astype(np.uint64)
    for band in (similar.allocate(100, 112, 90, 100, 100), similar.Band(100, 112, 9, -1)):
        keys = similar.join_keys(tokens, band)
        assert len(keys) >= 9 and not (keys % np.uint64(1 << 24)).any()


def test_keys_of_a_set_share_rows():
    """A set with many keys takes at most one row for each way, and no key is lost."""
    keys = np.random.default_rng(6).integers(0, 2**64, 1000, np.uint64) & similar.KEY_BYTES
    rows = similar.packed_keys(keys, np.repeat([7, 3], 500)).to_pylist()
    assert len(rows) <= 2 << similar.WAY_BITS
    found = sorted((r["set_id"], (r["way"] << 32) + k % 2**32) for r in rows for k in r["keys"])
    assert found == sorted((7 if i < 500 else 3, k >> 26) for i, k in enumerate(keys.tolist()))
