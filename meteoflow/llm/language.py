"""Language identification by a string kernel.

A text's features are its blended spectrum: which character n-grams of one to three characters it
has, as bits of a hashed presence vector. The kernel of two texts is the share of n-grams that they
have in common. Ridge regression on the kernel values with a few landmark texts (the Nyström
approximation) separates each language from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS, ORDERS = 1 << 14, 3
#: Texts that are scored at once.
BATCH = 256


def presence(texts: list[str | None]) -> np.ndarray:
    """A row of 0 and 1 for each text: its hashed n-grams, lower-cased."""
    out = np.zeros((len(texts), BITS), np.float32)
    for row, text in zip(out, texts, strict=True):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for order in range(1, ORDERS + 1):
            grams = grams[: len(codes) - order + 1] * np.uint32(0x9E3779B1) + codes[order - 1 :] + np.uint32(order)
            row[(grams * np.uint32(0x85EBCA6B)) >> np.uint32(18)] = 1
    return out


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Normalised presence kernel of every row of `a` with every row of `b`."""
    scale = np.sqrt(np.maximum(a.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(b.sum(axis=1), 1))
    return a @ b.T / scale


@dataclass
class LanguageModel:
    """Landmarks as packed presence rows, and a column of weights for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Score of each presence row for each language: 1 for it, 0 for the rest."""
        marks = np.unpackbits(self.landmarks, axis=1).astype(np.float32)
        return kernel(rows, marks) @ self.weights


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_language(labelled: DataFrame, *, text_column: str = "text", lang_column: str = "lang",
                 examples: int = 3000, landmarks: int = 192, ridge: float = 1e-3) -> LanguageModel:
    """Learn the languages of `labelled` rows; those without a label or a letter are left out.

    About `examples` different texts are taken, as many of each language as far as it has them,
    chosen by a hash of the text; copies count once. Only their presence bits, 2 kB each, reach the driver.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, BITS // 8), np.uint8), np.zeros((0, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, examples / len(counts) / n)]), F.col("lang"))

    def packed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                part = frame.slice(at, BATCH)
                bits = np.packbits(presence(part["text"].to_pylist()).astype(bool), axis=1)
                yield pa.record_batch({"lang": part["lang"], "bits": pa.array([b.tobytes() for b in bits], pa.binary())})

    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    sample: pd.DataFrame = chosen.mapInArrow(packed, "lang string, bits binary").distinct().toPandas().sort_values(["lang", "bits"], ignore_index=True)
    if sample.empty:
        return LanguageModel([], np.zeros((0, BITS // 8), np.uint8), np.zeros((0, 0), np.float32))
    languages = sorted(sample["lang"].unique())
    bits = np.stack([np.frombuffer(b, np.uint8) for b in sample["bits"]])
    marks = bits[sample.groupby("lang").cumcount().to_numpy() < -(-landmarks // len(languages))]
    unpacked = np.unpackbits(marks, axis=1).astype(np.float32)
    near = np.concatenate([kernel(np.unpackbits(bits[at : at + BATCH], axis=1).astype(np.float32), unpacked) for at in range(0, len(bits), BATCH)])
    near = near.astype(np.float64)
    wanted = (sample["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(np.float64)
    balance = (wanted / wanted.sum(axis=0)).sum(axis=1)[:, None]  # each language weighs the same
    system = near.T @ (near * balance) + ridge * kernel(unpacked, unpacked) + 1e-8 * np.eye(len(marks))
    return LanguageModel(languages, marks, np.linalg.solve(system, near.T @ (wanted * balance)).astype(np.float32))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """(lang, score) of each whole text: the best language, and its score between 0 and 1.

    A text that is null or has no letter is `und` with a score of 0, as is any if nothing was learned.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            languages, best = [], []
            for at in range(0, len(texts), BATCH):
                part = texts.slice(at, BATCH).to_pylist()
                known = np.array([any(map(str.isalpha, t or "")) for t in part]) & bool(model.languages)
                scores = model.scores(presence(part)) if known.any() else np.zeros((len(part), 1))
                languages += [model.languages[k] if ok else "und" for k, ok in zip(scores.argmax(axis=1), known)]
                best += np.where(known, scores.max(axis=1).clip(0, 1), 0).astype(float).tolist()
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(best, pa.float64())], ["lang", "score"])

    return predicted(text)
