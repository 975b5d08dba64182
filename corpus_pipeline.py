"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents (doc_id, text, lang, source, n_chars) that the stage
before it has kept, and the folder of tables. All but the last return documents of the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.bpe import encode_texts, read_ranks
from meteoflow.llm.jobs import mixed_documents, surrogate_key
from meteoflow.llm.personal import with_surrogates
from meteoflow.llm.quality import apply_line_rules
from meteoflow.llm.similar import similar_documents
from meteoflow.workspace import run_folder, stored


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents with another text, and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a source repeats across documents, and the documents that fail the rules."""
    judged = apply_line_rules(docs.withColumnRenamed("quality", "own quality")).where("quality.kept")
    cleaned = judged.withColumn("text", F.col("quality.clean_text")).drop("quality")
    return _with_text(cleaned.withColumnRenamed("own quality", "quality"), F.col("text"), docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of copies and near copies.

    Rows that repeat a kept doc_id stay if their texts differ. Rows without a doc_id all stay.
    """
    groups = similar_documents(docs).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
    # Stored, so that Spark knows their size and moves the texts only if they are many.
    kept = docs.select(F.struct("*").alias("doc")).join(stored(groups.where("first"), "kept"), F.col("doc.doc_id") == F.col("doc_id"))
    once = kept.where("rows = 1").select("doc.*")
    repeated = kept.where("rows > 1").select("doc.*").dropDuplicates(["doc_id", "text"])
    return once.union(repeated).union(docs.where("doc_id is null"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates, keyed by SURROGATE_KEY in the environment.

    Without it each run draws a key of its own, so that nobody can restore the data, and surrogates differ from run to run.
    """
    return _with_text(docs, with_surrogates(F.col("text"), surrogate_key())["text"], docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to flattened shares of sources, languages and topics."""
    mixed = mixed_documents(docs.withColumnRenamed("mix", "own mix")).drop("mix")
    return mixed.withColumnRenamed("own mix", "mix").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, by the byte-level vocabulary in TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "source", "lang", encode_texts(ranks, F.col("text")).alias("token_ids"))


STAGES = [("quality_rules", quality_rules), ("near_copies", near_copies), ("personal_data", personal_data), ("mixing", mixing), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under `sf_dir`, each reading what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    work = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
