"""Corpus jobs over a folder of tables: `documents`, `pages` and `embeddings`, one Parquet table each."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.bpe import decode_tokens, encode_texts, read_ranks
from meteoflow.llm.divergence import source_divergence
from meteoflow.llm.fluency import fit_fluency, pseudo_likelihood
from meteoflow.llm.language import fit_language, predict_language
from meteoflow.llm.mixing import mix_documents
from meteoflow.llm.near import near_duplicates
from meteoflow.llm.neighbours import nearest_neighbours
from meteoflow.llm.personal import with_surrogates
from meteoflow.llm.phrases import collocations
from meteoflow.llm.quality import apply_line_rules
from meteoflow.llm.secrets import KINDS, PATTERN_KINDS, secret_spans
from meteoflow.llm.similar import similar_documents
from meteoflow.llm.warc import read_bundles, write_bundles
from meteoflow.workspace import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of texts that share 90 % of their three-word shingles."""
    return similar_documents(_table(spark, root, "documents"), width=3, percent=90)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    judged = apply_line_rules(_table(spark, root, "documents"), clean=False)
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in WARC bundles, then list the records as the bundles hold them."""
    folder = run_folder(spark, "warc")
    index = write_bundles(_table(spark, root, "pages"), folder)
    return read_bundles(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level BPE tokens, and digest of the text decoded from them.

    `tokenizers` is the folder of rank files, by default that in TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = _table(spark, root, "documents").select("doc_id", encode_texts(ranks, F.col("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(decode_tokens(ranks, F.col("ids")), 256).alias("decoded_sha256"))


def secrets_in_texts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = _table(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))

    def listed(*kinds: str) -> Column:
        return F.array_join(F.transform(F.filter("spans", lambda s: s["kind"].isin(*kinds)),
                                        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(listed(*PATTERN_KINDS), 256).alias("base_sha256"), listed(*KINDS).alias("spans"))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit_language(docs.where(fold != 0))
    return (docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), predict_language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(_table(spark, root, "embeddings"))


def fluency_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's words fit their surroundings, by a network learned from the corpus."""
    docs = _table(spark, root, "documents")
    scored = docs.select("doc_id", pseudo_likelihood(fit_fluency(docs), F.col("text")).alias("score"))
    return scored.select("doc_id", "score.n_words", "score.log_likelihood", F.try_divide("score.log_likelihood", "score.n_words").alias("mean_log_likelihood"))


def text_topic(text: Column) -> Column:
    """A coarse topic by what a text holds: legal notices, contact data, credentials or none of these."""
    lower = F.lower(text)
    return (F.when(lower.contains("license"), "legal").when(text.contains("@"), "contact")
            .when(lower.contains("password") | lower.contains("token"), "accounts").otherwise("general"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents sampled to flattened shares of tokens by source, language and topic; see mix_documents."""
    dims = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_topic(F.col("text"))}
    return mix_documents(docs, dims, F.size(F.split("text", " ")))


def sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that the mix takes, with their attributes, probability and weight."""
    return mixed_documents(_table(spark, root, "documents")).select("doc_id", "mix.*")


def surrogate_key() -> str:
    """The secret key of surrogates: SURROGATE_KEY in the environment, or else a random one."""
    return os.environ.get("SURROGATE_KEY") or token_hex(32)


def documents_with_surrogates(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and where the surrogates stand. `key` is by default surrogate_key()."""
    docs = _table(spark, root, "documents")
    return docs.select("doc_id", with_surrogates(F.col("text"), key or surrogate_key()).alias("new")).select("doc_id", "new.text", "new.spans")


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each one off."""
    return source_divergence(_table(spark, root, "documents"))


def surprising_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most surprisingly."""
    return collocations(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies (80 % of their four-word shingles), one of which is kept."""
    return near_duplicates(_table(spark, root, "documents"), width=4)
