"""The tree-reduced BPE equals the public tokenizer library, and decodes to the same bytes."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from meteoflow.llm import bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n  x", "it's they'll WE'RE", "a" * 200_000, "ab" * 5000 + " \x1c\x85 é", "<|endoftext|>", "𝔘𝔫𝔦 ①²½ 🌧🌧 ok", "    ", "x  "]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_joined_halves_equal_the_library(ranks, library):
    encoder = bpe.Encoder(ranks)
    rng = random.Random(1)
    for _ in range(3000):
        parts = rng.choice(["aeiouthnsr .éñ'", ["a", "ab", "the", "tion", "é", "   ", "\n"], "ab", "日本語のx", "=-_"])
        text = "".join(rng.choices(parts, k=rng.randint(1, 200)))
        assert np.frombuffer(encoder.encode_text(text), np.int32).tolist() == library.encode_ordinary(text)


def test_columns_encode_and_decode_whole_texts(spark, roots, ranks, library):
    stored = spark.read.parquet(f"{roots['odd']}/documents.parquet").select("text")
    docs = spark.createDataFrame([(t,) for t in ODD], "text string").union(stored)
    coded = docs.select("text", bpe.encode_texts(ranks, docs["text"]).alias("ids"))
    for text, ids, data in coded.select("*", bpe.decode_tokens(ranks, coded["ids"]).alias("data")).collect():
        assert ids == library.encode_ordinary(text or "")
        assert data == (text or "").encode()


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(bpe.encode_texts(ranks, docs["text"])).collect() == []
