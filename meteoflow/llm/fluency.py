"""Score documents by masked pseudo-likelihood with a small window network.

The network predicts the class of each word from the two words on either side of it. A word's probability
is that of its class times the word's share of the class in the whole corpus. A document's score is the sum
of the log-probabilities of its words, each given the others around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.shingles import text_words
from meteoflow.workspace import run_folder

#: Classes of words: the most frequent ones have their own, the others share the last BUCKETS by hash.
CLASSES, BUCKETS = 256, 64
HIDDEN = 32
#: Places of the context words. Beyond a text's ends stands the padding class.
OFFSETS = (-2, -1, 1, 2)
PADDING = CLASSES
#: Shapes of the parameters: context vectors by place and class, hidden bias, output weights and bias.
SHAPES = ((len(OFFSETS), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
CHUNK = 8192
#: Output weights stay within this bound, so that no exponential overflows.
LIMIT = 1.5
#: The word counts of shared classes are kept in at most this many entries, by hash.
MOST_ENTRIES = 1 << 24


@dataclass
class Vocabulary:
    """The classes of words, and how often each class and each word within it occurs.

    `frequent` are the sorted hashes of the words with a class of their own, `class_logs` the logs of the
    classes' shares of all words. `entry_logs` has, by the last bits of a word's hash, the log of the word's
    share of its class. One more occurrence than counted is assumed for each, so that unknown words have a share too.
    """

    frequent: np.ndarray
    class_logs: np.ndarray
    entry_logs: np.ndarray

    @classmethod
    def counted(cls, words: np.ndarray, counts: np.ndarray, entries: np.ndarray) -> Vocabulary:
        """From the frequent words with their counts, and the counts of all other words by entry."""
        order = np.argsort(words)
        classes = np.zeros(CLASSES)
        classes[: len(words)] = counts[order]
        shared = entries.reshape(-1, BUCKETS).sum(axis=0)
        classes[CLASSES - BUCKETS :] = shared
        shares = np.log((entries + 1) / np.tile(shared + len(entries) // BUCKETS, len(entries) // BUCKETS))
        return cls(words[order], np.log((classes + 1) / (classes + 1).sum()), shares.astype(np.float32))

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        bucket = (CLASSES - BUCKETS + (hashes & np.uint64(BUCKETS - 1))).astype(np.int64)
        if not len(self.frequent):
            return bucket
        at = np.searchsorted(self.frequent, hashes).clip(max=len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, at, bucket)

    def shares(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log of each word's share of its class."""
        return np.where(classes < CLASSES - BUCKETS, 0, self.entry_logs[hashes & np.uint64(len(self.entry_logs) - 1)])


def padded(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of several texts in one row with padding around each, and where the words stand in it."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = np.arange(len(classes)) + 2 * text + 2
    row = np.full(len(classes) + 2 * len(bounds) + 2, PADDING)
    row[places] = classes
    return row, places


class WindowNetwork:
    """The network, its parameters in one flat vector."""

    def __init__(self, flat: np.ndarray | None = None):
        sizes = [int(np.prod(shape)) for shape in SHAPES]
        self.flat = np.random.default_rng(5).normal(0, 0.05, sum(sizes)).astype(np.float32) if flat is None else flat.astype(np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.context, self.bias, self.out, self.out_bias = (p.reshape(s) for p, s in zip(parts, SHAPES, strict=True))

    @classmethod
    def untrained(cls, class_logs: np.ndarray) -> WindowNetwork:
        """A network that predicts each class by its share of all words, whatever stands around."""
        network = cls()
        network.out[:] = 0
        network.out_bias[:] = class_logs
        return network

    def forward(self, row: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """At some places of a row of words: hidden values, weights of all classes, and log-probability of the word."""
        hidden = self.context[0][row[places + OFFSETS[0]]]
        for k, offset in enumerate(OFFSETS[1:], 1):
            hidden += self.context[k][row[places + offset]]
        hidden += self.bias
        np.tanh(hidden, out=hidden)
        weights = hidden @ self.out
        weights += self.out_bias
        own = weights[np.arange(len(places)), row[places]]
        np.exp(weights, out=weights)
        return hidden, weights, own - np.log(weights.sum(axis=1))

    def word_logs(self, row: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the class of each word at `places`."""
        parts = [np.empty(0, np.float32)]
        for at in range(0, len(places), 256):  # so few fit the processor's cache
            parts.append(self.forward(row, places[at : at + 256])[2])
        return np.concatenate(parts)

    def gradient(self, row: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Gradient of the mean log-probability of the words at `places`."""
        hidden, error, _ = self.forward(row, places)
        error *= (-1 / len(places)) / error.sum(axis=1, keepdims=True)
        error[np.arange(len(places)), row[places]] += 1 / len(places)
        back = (error @ self.out.T) * (1 - hidden * hidden)
        cells, size = np.arange(HIDDEN), (CLASSES + 1) * HIDDEN
        context = [np.bincount((row[places + offset, None] * HIDDEN + cells).ravel(), back.ravel(), size) for offset in OFFSETS]
        return np.concatenate([*context, back.sum(axis=0), (hidden.T @ error).ravel(), error.sum(axis=0)], dtype=np.float32)

    def train(self, row: np.ndarray, places: np.ndarray, squares: np.ndarray, rate: float = 0.1, batch: int = 256) -> None:
        """One pass over the words in random order; `squares` holds the squared gradients so far (Adagrad)."""
        order = np.random.default_rng(len(places)).permutation(places)
        for at in range(0, len(order), batch):
            step = self.gradient(row, order[at : at + batch])
            squares += step * step
            step *= rate
            step /= np.sqrt(squares + np.float32(1e-8))
            self.flat += step
            np.clip(self.out, -LIMIT, LIMIT, out=self.out)


@dataclass
class FluencyModel:
    vocabulary: Vocabulary
    parameters: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its hash, occurs in all of `texts` (text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.empty(0, np.uint64), *(words for words, _ in text_words(batch["text"]))]
            words, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts.astype(np.int64)})

    return texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_vocabulary(words: DataFrame) -> Vocabulary:
    """Classes of the words and their shares, from the occurrences of all words (word, n).

    The number of entries grows with the number of different words, to MOST_ENTRIES. Words that share an
    entry share its probability.
    """
    top = words.orderBy(F.desc("n"), "word").limit(CLASSES - BUCKETS).toPandas()
    size = min(MOST_ENTRIES, max(BUCKETS, 1 << words.count().bit_length()))
    found = words.groupBy(F.col("word").bitwiseAND(size - 1).alias("entry")).agg(F.sum("n").alias("n")).toArrow()
    entries = np.zeros(size)
    entries[found["entry"].to_numpy()] = found["n"].to_numpy()
    hashes, counts = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    np.subtract.at(entries, hashes & (size - 1), counts)
    return Vocabulary.counted(hashes.view(np.uint64), counts, entries)


def fit_fluency(docs: DataFrame, *, text_column: str = "text", rounds: int = 1) -> FluencyModel:
    """Learn the vocabulary and the network from the whole texts of all documents.

    The network starts from the classes' shares of all words. In each round every partition trains it on its
    texts, and the results are averaged by their number of words. A text that is repeated teaches each time.
    Null and empty texts teach nothing; without any word, all classes are as likely.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "fluency")
    texts = docs.select(F.col(text_column).alias("text"))
    count_words(texts).write.parquet(f"{work}/words")
    vocabulary = count_vocabulary(spark.read.parquet(f"{work}/words"))

    network = WindowNetwork.untrained(vocabulary.class_logs)
    for _ in range(rounds):
        start = network.flat

        def trained(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, squares, seen = WindowNetwork(start.copy()), np.zeros_like(start), 0
            for batch in batches:
                for hashes, bounds in text_words(batch["text"]):
                    row, places = padded(vocabulary.classes(hashes), bounds)
                    own.train(row, places, squares)
                    seen += len(places)
            if seen:
                chunks = [own.flat[at : at + CHUNK].tobytes() for at in range(0, len(own.flat), CHUNK)]
                yield pa.record_batch({"chunk": pa.array(range(len(chunks)), pa.int32()), "n": pa.array([seen] * len(chunks), pa.int64()), "part": pa.array(chunks, pa.binary())})

        def averaged(rows: pa.Table) -> pa.Table:
            parts = np.stack([np.frombuffer(p.as_py(), np.float32) for p in rows["part"]])
            mean = np.average(parts, axis=0, weights=rows["n"].to_numpy()).astype(np.float32)
            return pa.table({"chunk": rows["chunk"][:1], "part": pa.array([mean.tobytes()], pa.binary())})

        parts = texts.mapInArrow(trained, "chunk int, n long, part binary").groupBy("chunk").applyInArrow(averaged, "chunk int, part binary").collect()
        if not parts:
            break
        network = WindowNetwork(np.concatenate([np.frombuffer(r["part"], np.float32) for r in sorted(parts)]))
    return FluencyModel(vocabulary, network.flat)


def pseudo_likelihood(model: FluencyModel, text: Column) -> Column:
    """(n_words, log_likelihood) of each whole text; 0 words and 0.0 for one that is null or has none."""

    @F.arrow_udf("struct<n_words: long, log_likelihood: double>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = WindowNetwork(model.parameters)
        for texts in batches:
            counts, sums = [np.empty(0, np.int64)], [np.empty(0)]
            for hashes, bounds in text_words(texts):
                classes = model.vocabulary.classes(hashes)
                logs = network.word_logs(*padded(classes, bounds)) + model.vocabulary.shares(hashes, classes)
                total = np.cumsum(np.append(0.0, logs))
                counts.append(np.diff(bounds))
                sums.append(total[bounds[1:]] - total[bounds[:-1]])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(sums))], ["n_words", "log_likelihood"])

    return scored(text)
