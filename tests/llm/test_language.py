"""Language identification on documents that it has not learned from, and on odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteoflow.llm.language import fit_language, predict_language


def test_held_out_documents(spark, roots):
    docs = spark.read.parquet(f"{roots['sf0.01']}/documents.parquet")
    fold = F.col("doc_id") % 5
    model = fit_language(docs.where(fold != 0), examples=400)
    rows = docs.where((fold == 0) & F.col("lang").isNotNull()).select("lang", predict_language(model, F.col("text")).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in rows) >= 0.97 * len(rows)


def test_odd_texts_and_labels(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("no label", None), (None, "en"), ("123", "de"), ("", None)]
    docs = spark.createDataFrame(rows * 3, "text string, lang string").withColumn("score", F.lit(1))
    for model, known in ((fit_language(docs), True), (fit_language(docs.limit(0)), False)):
        got = docs.select("text", predict_language(model, F.col("text")).alias("found")).collect()
        for text, (lang, score) in got:
            assert 0 <= score <= 1
            assert (lang in ("en", "de")) == (known and any(c.isalpha() for c in text or ""))
            assert lang != "und" or score == 0
        assert docs.limit(0).select(predict_language(model, F.col("text"))).collect() == []


def test_a_language_of_copies_is_learned_once(spark):
    copies = spark.range(20_000).select(F.lit("der Hund und die Katze").alias("text"), F.lit("de").alias("lang"))
    others = spark.range(500).select(F.concat(F.lit("the cat and the dog number "), "id").alias("text"), F.lit("en").alias("lang"))
    model = fit_language(copies.union(others), examples=100)
    assert model.languages == ["de", "en"] and len(model.landmarks) < 100
    found = copies.limit(1).union(others.limit(1)).select("lang", predict_language(model, F.col("text"))["lang"].alias("found")).collect()
    assert all(r["lang"] == r["found"] for r in found)
