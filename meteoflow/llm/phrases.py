"""Mine phrases whose words stand together far more often than by chance, by partitioning the corpus (SON).

The texts are read in shards that fit in memory. A phrase that occurs `least` times in the corpus
reaches its proportional share of them in at least one shard, so the phrases that are frequent in some
shard hold all frequent ones. These candidates are then counted exactly over the whole corpus.

A phrase scores at most 1000 n / f if its first or last word occurs f times. So the best phrases begin and
end with rare words, and only such phrases leave their shard, unless a language has too few good ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.marks import mark, marked
from meteoflow.llm.shingles import SLICE_BYTES, STEP, STEP_INVERSE, mix, powers, utf8
from meteoflow.workspace import stored

#: Longest phrase in words.
LONGEST = 5
#: A word is rare with up to so many times the occurrences that a phrase needs.
RARE = 40
#: In languages of fewer words, all words count as rare.
SMALL_LANGUAGE = 1 << 23
#: Words of one shard.
SHARD_WORDS = 1 << 21
#: Phrases that a task writes out at a time.
SENT_PHRASES = 1 << 14

_BYTES = np.arange(256, dtype=np.uint64)
#: Bytes between words, and those that also end a piece: . , ; : ! ? and line breaks.
_ENDS = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_INSIDE = ~_ENDS & ~np.isin(_BYTES, list(b" \t"))
_VALUES = mix(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint64(32), _BYTES) + np.uint64(1))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Shard(NamedTuple):
    """The words of some texts, one after the other."""

    langs: list[str]
    lang: np.ndarray  # of each word, as a place in `langs`
    hashes: np.ndarray
    joined: np.ndarray  # whether a word continues the piece of the word before
    data: bytes  # the texts in lower case, unless left out
    first: np.ndarray  # where each word starts in `data`, and ends
    end: np.ndarray


def _words(data: np.ndarray, bounds: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, whether it continues a piece, text, start and end of every word in `data`; `bounds` are the texts' offsets."""
    inside = _INSIDE[data]
    follows = np.zeros(len(data) + 1, bool)
    follows[1:-1] = inside[1:] & inside[:-1]
    follows[bounds] = False
    first = np.flatnonzero(inside & ~follows[:-1])
    end = np.flatnonzero(inside & ~follows[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=total[1:])
    text = np.searchsorted(bounds, first, "right") - 1
    pieces = np.cumsum(_ENDS[data], dtype=np.int32)[first]
    joined = np.zeros(len(first), bool)
    joined[1:] = (pieces[1:] == pieces[:-1]) & (text[1:] == text[:-1])
    return mix((total[end] - total[first]) * down[first]), joined, text, first, end


def read_shards(batches: Iterator[pa.RecordBatch], keep_text: bool = False) -> Iterator[Shard]:
    """The documents (lang, text) of a partition in shards of about SHARD_WORDS words."""
    up = down = np.empty(0, np.uint64)
    langs: dict[str, int] = {}
    held: list[tuple] = []
    words = size = 0

    def made() -> Shard:
        lang, hashes, joined, data, first, end = zip(*held, strict=True)
        return Shard(list(langs), *map(np.concatenate, (lang, hashes, joined)), b"".join(data), *map(np.concatenate, (first, end)))

    for batch in batches:
        data, offsets = utf8(batch["text"])
        codes = np.array([langs.setdefault(x, len(langs)) for x in batch["lang"].to_pylist()], np.int32)
        at = 0
        while at < len(codes):
            last = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            piece = data[offsets[at] : offsets[last]]
            if len(up) < len(piece):
                up, down = (powers(base, max(SLICE_BYTES, len(piece))) for base in (STEP, STEP_INVERSE))
            hashes, joined, text, first, end = _words(piece, offsets[at : last + 1] - offsets[at], up, down)
            own = piece.tobytes().translate(_LOWER) if keep_text else b""
            where = (first + size, end + size) if keep_text else (first[:0], end[:0])
            held.append((codes[at:last][text], hashes, joined, own, *where))
            words, size, at = words + len(hashes), size + len(own), last
            if words >= SHARD_WORDS:
                shard = made()
                held, words, size = [], 0, 0  # before the shard is used, so that its words are held once
                yield shard
                del shard
    if held:
        shard, held = made(), []
        yield shard


def _seeds(langs: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)


def _first_hashes(shard: Shard) -> np.ndarray:
    """The hash of each word as a phrase of its language."""
    return mix(np.concatenate((_seeds(shard.langs), [np.uint64(0)]))[shard.lang] * np.uint64(STEP) + shard.hashes)


def grow(shard: Shard, choose: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> None:
    """Hash the shard's phrases of 1 to LONGEST words, each only if both phrases that are a word shorter were chosen.

    `choose` gets the length, the places where phrases begin and their hashes, and tells which it chooses.
    """
    at, hashes = np.arange(len(shard.hashes)), _first_hashes(shard)
    for length in range(1, LONGEST + 1):
        if length > 1:
            hashes = mix(hashes * np.uint64(STEP) + shard.hashes[at + length - 1])
        chosen = choose(length, at, hashes)
        if length == LONGEST:
            return
        at, hashes = at[chosen], hashes[chosen]
        follows = np.zeros(len(at), bool)
        follows[:-1] = (at[1:] == at[:-1] + 1) & shard.joined[np.minimum(at[:-1] + length, len(shard.joined) - 1)] & (at[:-1] + length < len(shard.joined))
        at, hashes = at[follows], hashes[follows]


def word_totals(docs: DataFrame) -> DataFrame:
    """(lang, n): the words of each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            yield pa.record_batch({"lang": pa.array(shard.langs, pa.string()), "n": np.bincount(shard.lang, minlength=len(shard.langs))})

    return docs.mapInArrow(counted, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, key, n): the occurrences of every word, by its hash."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            keys, place, counts = np.unique(_first_hashes(shard), return_index=True, return_counts=True)
            names = pa.array(shard.langs, pa.string())
            for k in range(0, len(keys), SENT_PHRASES):
                own = slice(k, k + SENT_PHRASES)
                yield pa.record_batch({"lang": names.take(pa.array(shard.lang[place[own]])), "key": keys[own].view(np.int64), "n": counts[own]})

    return docs.mapInArrow(counted, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def shard_limits(least: int, totals: dict[str, int]) -> Callable[[str, int], int]:
    """Tells for each shard of a task, by language and words, how often a phrase may occur there without being reported.

    The sum over all shards stays below `least`. A task's last shard is small and gets what rounding has left over.
    """
    read, given = Counter(), Counter()

    def share(lang: str, words: int) -> int:
        return -(-least * words // max(totals[lang], 1)) - 1

    def may_miss(lang: str, words: int) -> int:
        if not words:
            return 0
        read[lang] += words
        most = min(share(lang, read[lang]) - given[lang], max(1, share(lang, words)))
        given[lang] += most
        return most

    return may_miss


def mine_shards(docs: DataFrame, lengths: tuple[int, ...], least: int, totals: dict[str, int], marks, rare=None) -> DataFrame:
    """(lang, key, over): the hashed phrases that are frequent in some shard, of the given lengths.

    In a shard that holds a part of a language's words, the limit is about that part of `least`. What
    all shards may leave out of a phrase stays below `least`.
    `over` tells by how much a phrase passes what it may have unseen. A row without a key states this
    limit less one, the most that a phrase not reported for this shard can have there.
    `marks` has the shorter phrases that can be parts. With `rare`, only phrases that begin and end with words marked there are reported.
    """

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_miss = shard_limits(least, totals)
        for shard in read_shards(batches):
            own = np.bincount(shard.lang, minlength=len(shard.langs)).tolist()
            unseen = np.array([may_miss(x, n) for x, n in zip(shard.langs, own, strict=True)], np.int64)
            ends = None if rare is None else marked(rare.value, _first_hashes(shard))
            found: list[tuple] = []

            def choose(length: int, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                if length < lengths[0]:
                    return marked(marks.value, hashes)
                if length > lengths[-1]:
                    return np.zeros(len(at), bool)
                order = np.argsort(hashes)
                ranked = hashes[order]
                edges = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.empty(0, np.int64)
                counts = np.diff(np.append(edges, len(ranked)))
                first = at[order[edges]]
                lang = shard.lang[first]
                over = counts - unseen[lang]
                often = over > 0
                sent = often if ends is None else often & ends[first] & ends[first + length - 1]
                found.append((lang[sent], ranked[edges][sent], over[sent]))
                chosen = np.empty(len(at), bool)
                chosen[order] = np.repeat(often, counts)
                return chosen

            grow(shard, choose)
            names = pa.array(shard.langs, pa.string())
            yield pa.record_batch({"lang": names, "key": pa.nulls(len(names), pa.int64()), "over": unseen})
            for lang, keys, over in found:
                yield pa.record_batch({"lang": names.take(pa.array(lang)), "key": keys.view(np.int64), "over": over})
            del shard, found  # before the next one is read

    return docs.mapInArrow(mined, "lang string, key long, over long")


def likely_phrases(mined: DataFrame, least: int) -> DataFrame:
    """The mined phrases that may occur `least` times, from what their shards count and could leave out."""
    unseen = mined.where("key is null").groupBy("lang").agg(F.sum("over").alias("unseen"))
    return (mined.where("key is not null").groupBy("lang", "key").agg(F.sum("over").alias("over"))
            .join(unseen, "lang").where(F.col("over") + F.col("unseen") >= least))


def _only(words: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The word that all places of a group have, or null if they differ or some have none (0)."""
    low, high = (reduce.reduceat(words, edges) if len(edges) else words for reduce in (np.minimum, np.maximum))
    return pa.array(low.view(np.int64), mask=(low != high) | (low == 0))


def count_marked(docs: DataFrame, marks) -> DataFrame:
    """(lang, phrase, size, f, inside): every marked phrase, its occurrences, and whether a longer phrase has as many and holds it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches, keep_text=True):
            names = pa.array(shard.langs, pa.string())
            joined = np.append(shard.joined, False)
            found: list[tuple] = []

            def choose(length: int, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                chosen = marked(marks.value, hashes)
                order = np.argsort(hashes[chosen])
                places, ranked = at[chosen][order], hashes[chosen][order]
                edges = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.empty(0, np.int64)
                before = np.where(joined[places], shard.hashes[places - 1], np.uint64(0))
                after = np.where(joined[places + length], shard.hashes[np.minimum(places + length, len(shard.hashes) - 1)], np.uint64(0))
                found.append((length, places[edges], np.diff(np.append(edges, len(ranked))), _only(before, edges), _only(after, edges)))
                return np.ones(len(at), bool)

            grow(shard, choose)
            parts = ((length, *(x[k : k + SENT_PHRASES] for x in columns)) for length, *columns in found for k in range(0, len(columns[0]), SENT_PHRASES))
            for length, at, counts, before, after in parts:
                words = [[shard.data[a:b] for a, b in zip(shard.first[at + k].tolist(), shard.end[at + k].tolist(), strict=True)] for k in range(length)]
                phrases = pa.array(map(b" ".join, zip(*words, strict=True)), pa.binary()).cast(pa.string())
                yield pa.record_batch({"lang": names.take(pa.array(shard.lang[at])), "phrase": phrases, "size": np.full(len(at), length, np.int32),
                                       "n": counts, "before": before, "after": after})
            del shard, found, parts

    def alike(word: str) -> Column:
        return (F.count(word) == F.count("*")) & (F.min(word) == F.max(word))

    return (docs.mapInArrow(counted, "lang string, phrase string, size int, n long, before long, after long").groupBy("lang", "phrase", "size")
            .agg(F.sum("n").alias("f"), (alike("before") | alike("after")).alias("inside"))
            .withColumn("inside", F.coalesce("inside", F.lit(False)) & (F.col("size") < LONGEST)))


def phrase_keys(phrases: DataFrame) -> DataFrame:
    """(key): the hashes of phrases (lang, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            joined = np.append(shard.joined, False)
            found: list[np.ndarray] = []

            def choose(length: int, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                found.append(hashes[~joined[at] & ~joined[at + length]])
                return np.ones(len(at), bool)

            grow(shard, choose)
            yield pa.record_batch({"key": np.concatenate(found).view(np.int64)})

    return phrases.mapInArrow(hashed, "key long")


def best_phrases(texts: DataFrame, totals: DataFrame, least: int, top: int, whole: list[str]) -> DataFrame:
    """The `top` phrases of each language that begin and end with rare words, or with any in the languages `whole`."""
    context = texts.sparkSession.sparkContext
    sizes = {r["lang"]: r["n"] for r in totals.collect()}
    # Small partitions are read together, so that shards are full and their limits high.
    docs = texts.coalesce(max(context.defaultParallelism, sum(sizes.values()) // SHARD_WORDS))
    words = stored(word_counts(docs).where(F.col("n") >= least), "words")
    rare = words.where((F.col("n") <= RARE * least) | F.col("lang").isin(whole))
    mined = stored(mine_shards(docs, tuple(range(2, LONGEST + 1)), least, sizes, context.broadcast(mark(words, "key")), context.broadcast(mark(rare, "key"))), "mined")
    likely = context.broadcast(mark(likely_phrases(mined, least), "key"))
    phrases = stored(count_marked(docs, likely).where((F.col("size") > 1) & (F.col("f") >= least) & ~F.col("inside")), "phrases")
    cuts = phrases.join(totals, "lang").select("lang", "phrase", "size", F.col("f").alias("a"), "n", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - size)").alias("tail"))
    parts = cuts.select("lang", F.explode(F.array("head", "tail")).alias("text")).distinct()
    counts = stored(count_marked(docs, context.broadcast(mark(phrase_keys(parts), "key"))), "parts").select("lang", "phrase", "f")
    scored = (cuts.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
              .withColumn("score", F.expr("(cast(1000 * a as decimal(18, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations(docs: DataFrame, *, least: int = 100, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The phrases of 2 to 5 words that stand together most surprisingly in each language.

    Texts are lower-cased (A-Z) and split into pieces at . , ; : ! ? and line breaks, and into words
    at spaces and tabs. A phrase lies within a piece and occurs `least` times or more; overlaps
    count. Cut in two parts that occur l and r times, a phrase of a occurrences among n words scores
    1000 a n / (l r), rounded down; its weakest cut counts, the first of equal ones. Phrases that
    only occur inside one longer phrase are left out.
    Returns each language's first `top`: lang, rank, phrase, a, l, r, n, score. Ties go to larger a,
    then to the smaller phrase in byte order. Null texts have no words; a null language is `und`.
    Repeated rows count as documents of their own; an empty table gives no rows. Other columns are ignored.

    The driver holds one number per language and a bitmap of fixed size.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    totals = stored(word_totals(texts), "totals")
    whole = [r["lang"] for r in totals.where(F.col("n") < SMALL_LANGUAGE).collect()]
    found = stored(best_phrases(texts, totals, least, top, whole), "best")
    # A phrase that begins or ends with a more frequent word scores less than these.
    sure = found.where(F.col("score") * (RARE * least + 1) > 1000 * F.col("n")).groupBy("lang").count().where(F.col("count") >= top)
    late = [r["lang"] for r in totals.where(~F.col("lang").isin(whole)).join(sure, "lang", "left_anti").collect()]
    if not late:
        return found
    again = F.col("lang").isin(late)
    return found.where(~again).union(best_phrases(texts.where(again), totals.where(again), least, top, late))
