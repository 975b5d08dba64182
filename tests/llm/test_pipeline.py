"""Each stage of the corpus pipeline on small tables with nulls, repeated rows and further columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import near_copies, personal_data

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the stages use for columns of their own.
FURTHER = ["id", "rows", "first", "doc", "quality", "mix", "new", "component_id"]


def sentence(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(10_000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [(1, sentence(1)), (2, sentence(1) + " more"), (3, sentence(3)), (3, sentence(3)), (4, sentence(4)), (4, sentence(5)),
             (None, sentence(6)), (7, None), (8, ""), (None, None)]
    return [(k, t, "en" if k else None, "web" if k else None, None if t is None else len(t)) for k, t in texts]


def test_one_of_each_group_of_near_copies_stays(spark, rows):
    kept = near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    left = sorted((tuple(r) for r in kept), key=str)
    assert left == sorted([rows[0], rows[2], *rows[4:]], key=str)


def test_surrogates_depend_on_a_secret_key(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Write to anna.jones@example.org", "en", "web", 31)], SCHEMA)  # made up for the test
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    drawn = {personal_data(spark, docs, "").first()["text"] for _ in range(2)}
    assert len(drawn) == 2 and not any("anna.jones" in t for t in drawn)
    monkeypatch.setenv("SURROGATE_KEY", "made up for the test")
    assert len({personal_data(spark, docs, "").first()["text"] for _ in range(2)}) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_of_odd_and_empty_tables(spark, rows, name, stage):
    docs = spark.createDataFrame([(*r, *FURTHER) for r in rows], SCHEMA + "".join(f", {c} string" for c in FURTHER))
    for table in (docs, docs.limit(0)):
        result = stage(spark, table, "")
        assert result.columns == docs.columns
        found = result.collect()
        assert all(tuple(r)[5:] == tuple(FURTHER) for r in found) and len(found) <= table.count()
