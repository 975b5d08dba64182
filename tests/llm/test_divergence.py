"""The audit of sources equals its SQL, and the transducer numbers terms as sorting does."""

from __future__ import annotations

import random

from meteoflow.llm.divergence import Ordinals, source_divergence, terms_of
from meteoflow.llm.transducer import Transducer
from tests.compare import assert_same_rows, spark_rows
from tests.llm.sql_check import DOCS, expected_rows, made_up_documents


def made_up_terms(seed=3):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices("abcé", k=rng.randrange(1, 7))).encode() for _ in range(2000)})


def test_transducer_gives_places_in_byte_order():
    terms = made_up_terms()
    kept = terms[::2]
    machine = Transducer.load(Transducer(kept).dump())
    assert machine.size == len(kept)
    assert machine.ordinals(terms + [b"", b"abcabcabcabc"]).tolist() == [k // 2 if k % 2 == 0 else -1 for k in range(len(terms))] + [-1, -1]


def test_transducer_is_minimal():
    """Ten beginnings and ten endings share their states: 3 of them, not 100 paths."""
    terms = sorted(bytes([a, b]) for a in range(97, 107) for b in range(97, 107))
    assert len(Transducer(terms).ends) == 3
    assert Transducer([]).ordinals([b"a"]).tolist() == [-1]


def test_vocabulary_in_several_parts():
    terms = made_up_terms()
    parts = [("en", terms[a], a, Transducer(terms[a : a + 100]).dump()) for a in range(0, len(terms), 100)]
    asked = [*terms, b"!", b"zzz"]
    random.Random(1).shuffle(asked)
    found, order = Ordinals(parts).find("en", asked)
    places = {t: k for k, t in enumerate(terms)}
    assert found.tolist() == [places.get(t, -1) for t in order] and sorted(order) == sorted(asked)
    assert Ordinals(parts).find("fr", [b"a"])[0].tolist() == [-1]


def test_terms():
    assert [t.decode() for t in terms_of("It's ÉA-éa\u00a01x")] == ["it", "s", "Éa", "éa\u00a0", "x"]


def test_equals_sql_on_odd_rows(spark):
    rows = made_up_documents(400)
    found = source_divergence(spark.createDataFrame(rows, DOCS).repartition(5))
    assert_same_rows(spark_rows(found), expected_rows("diverging_sources", rows))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).collect() == []
