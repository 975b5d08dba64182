"""Near duplicates by MinHash equal a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from meteoflow.llm import buckets, near, sketches
from tests.llm.test_similar import DOCS, brute_force, made_up_documents


@pytest.mark.parametrize(("width", "percent"), [(4, 80), (3, 90)])
def test_equals_brute_force(spark, width, percent, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_SETS", 3)  # several blocks a bucket and a cluster
    monkeypatch.setattr(near, "BLOCK_SETS", 4)
    rows = made_up_documents(percent)
    got = near.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(5), width=width, percent=percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == sorted((r[:3] for r in brute_force(rows, width, percent)), key=str)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chain_of_copies(spark):
    """The ends are joined only over the texts between them."""
    words = [f"w{k}" for k in range(103)]
    chain = [" ".join(words[k : k + 83]) for k in range(0, 21, 5)]  # neighbours share 75 of 85 shingles
    rows = [(k, text, None, None) for k, text in enumerate(chain)]
    got = near.near_duplicates(spark.createDataFrame(rows, DOCS), width=4).collect()
    assert {r.component_id for r in got} == {0}


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("similarity", [0.95, 0.8, 0.3])
def test_sketches_tell_similarity(similarity):
    """The bits in which two sketches differ lie about where the similarity puts them."""
    rng = np.random.default_rng(5)
    tokens = rng.integers(0, 1 << 63, 2000).astype(np.uint64)
    alone = round(2000 * (1 - similarity) / 2)
    a, b = tokens[alone:], tokens[: len(tokens) - alone]
    apart = int(np.bitwise_count((sketches.odd_sketch(sketches.samples(a)) ^ sketches.odd_sketch(sketches.samples(b))).view(np.uint64)).sum())
    assert (apart <= sketches.most_bits(0.8)) == (similarity >= 0.8)
    found = 1 + sketches.BITS * np.log(1 - 2 * apart / sketches.BITS) / 4 / sketches.SAMPLES if apart < 250 else 0
    assert abs(found - similarity) < 0.12
