"""Run an operator's expected-result SQL over rows that a test builds."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import types as T

import meteoflow.llm

DOCS = T.StructType([T.StructField(n, T.LongType() if n == "doc_id" else T.StringType())
                     for n in ("doc_id", "text", "lang", "source", "term", "value", "n", "phrase", "set_id", "key")])


def expected_rows(name: str, rows: list[tuple]) -> list[tuple]:
    documents = pa.table({f.name: pa.array([r[k] for r in rows], pa.int64() if f.name == "doc_id" else pa.string())
                          for k, f in enumerate(DOCS.fields)})
    con = duckdb.connect()
    con.register("documents", documents)
    sql = (Path(meteoflow.llm.__file__).parent / "sql" / f"{name}.sql").read_text()
    return con.execute(sql).fetchall()


def made_up_documents(count: int, seed: int = 1) -> list[tuple]:
    """Invented texts over few words, with nulls, repeats, odd white space and one long text; further columns clash in name."""
    rng = random.Random(seed)
    words = ["the", "Of", "TO", "éa", "Éa", "a1b", "x", "ça-va", "it's", " ", "ß", "zz", "日本"]
    rows = []
    for k in range(count):
        text = "".join(rng.choice(words[: rng.choice([3, 8, 13])]) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randrange(60)))
        rows.append((k, text, rng.choice(["en", "en", "fr", None, "und", ""]), rng.choice(["a", "b", None, "é"]), *["clash"] * 6))
    rows += [(count, None, "en", "only null", *[None] * 6), (count + 1, "", "xx", "y", *[None] * 6), (count + 2, "", "xx", "z", *[None] * 6),
             (count + 3, "of the zz " * 1_000, "en", "a", *[None] * 6), rows[0], rows[0]]
    return rows
