"""Audit how the words of each source differ from those of other sources, and from its whole language."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.llm.transducer import Transducer
from meteoflow.sources.tables import read_parquet_or_empty
from meteoflow.workspace import run_folder, stored

#: Bytes outside terms become spaces, A-Z lower case. All bytes of non-ASCII characters belong to terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: A task sends its counts on when it holds so many.
HELD_COUNTS = 1 << 19
#: Terms of one transducer, and size of the transducers that tasks hold at a time; beyond it the texts are read again.
PART_TERMS, HELD_BYTES = 1 << 18, 1 << 27
#: Terms that are compared at a time over all sources of a language.
BLOCK_TERMS = 1024

COUNTS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("ordinal", T.LongType()), T.StructField("n", T.LongType())])
NAMES = T.StructType([T.StructField("lang", T.StringType()), T.StructField("ordinal", T.LongType()), T.StructField("term", T.StringType())])


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, lower-cased, and non-ASCII characters."""
    return text.encode().translate(TERM_BYTES).split()


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, str], list[bytes]]]:
    """((lang, source), terms) of each document; texts become Python values one at a time."""
    for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
        yield (lang.as_py(), source.as_py()), terms_of(text.as_py())


def document_counts(docs: DataFrame) -> DataFrame:
    """(lang, term, docs): in how many documents of a language each term stands, in parts to be summed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter] = defaultdict(Counter)

        def sent() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                yield pa.record_batch({"lang": pa.repeat(lang, len(counts)), "term": pa.array(counts, pa.binary()).cast(pa.string()),
                                       "docs": pa.array(counts.values(), pa.int64())})
            held.clear()

        for batch in batches:
            for (lang, _), terms in _rows(batch):
                held[lang].update(set(terms))
                if sum(map(len, held.values())) >= HELD_COUNTS:
                    yield from sent()
        yield from sent()

    return docs.mapInArrow(counted, "lang string, term string, docs long")


def build_transducers(terms: DataFrame) -> DataFrame:
    """(lang, first, size, data): transducers of up to PART_TERMS terms each, over (lang, term) in byte order."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, part = None, []

        def made() -> Iterator[pa.RecordBatch]:
            if part:
                yield pa.record_batch({"lang": [lang], "first": [part[0]], "size": [len(part)], "data": [Transducer(part).dump()]})

        for batch in batches:
            for own, term in zip(batch["lang"].to_pylist(), batch["term"].cast(pa.binary()).to_pylist(), strict=True):
                if own != lang or len(part) == PART_TERMS:
                    yield from made()
                    lang, part = own, []
                part.append(term)
        yield from made()

    return terms.orderBy("lang", "term").mapInArrow(built, "lang string, first binary, size long, data binary")


class Ordinals:
    """The transducers of some ranges of the vocabulary, by language."""

    def __init__(self, parts: list[tuple[str, bytes, int, bytes]]):
        """From (lang, first term, ordinal of that term, data)."""
        self.parts: defaultdict[str, list] = defaultdict(list)
        for lang, first, offset, data in sorted(parts):
            self.parts[lang].append((first, offset, Transducer.load(data)))

    def find(self, lang: str, terms: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """The ordinals of the terms, -1 for those not kept, and the terms in the same order."""
        parts = self.parts.get(lang, [])
        if len(parts) > 1:
            terms = sorted(terms)
        elif not parts:
            return np.full(len(terms), -1, np.int64), terms
        edges = [0, *(bisect_left(terms, first) for first, _, _ in parts[1:]), len(terms)]
        found = np.full(len(terms), -1, np.int64)
        for (_, offset, part), a, b in zip(parts, edges[:-1], edges[1:], strict=True):
            own = part.ordinals(terms[a:b])
            found[a:b] = np.where(own < 0, -1, own + offset)
        return found, terms


def held_parts(parts: DataFrame) -> Iterator[Ordinals]:
    """The transducers with their places in the vocabulary, in groups of up to HELD_BYTES."""
    listed = sorted(parts.select("lang", "first", "size", F.length("data").alias("bytes")).collect())
    offsets: Counter = Counter()
    group, held = [], 0
    for k, (lang, first, size, length) in enumerate(listed):
        group.append((lang, bytes(first), offsets[lang]))
        offsets[lang] += size
        held += length
        if k + 1 == len(listed) or held + listed[k + 1]["bytes"] > HELD_BYTES:
            data = {(r["lang"], bytes(r["first"])): bytes(r["data"]) for r in parts.where(
                F.struct("lang", "first").between(_key(group[0]), _key(group[-1]))).collect()}
            yield Ordinals([(*part, data[part[:2]]) for part in group])
            group, held = [], 0


def _key(part: tuple[str, bytes, int]) -> Column:
    return F.struct(F.lit(part[0]), F.lit(part[1]))


def recount(docs: DataFrame, held: Callable[[], Ordinals]) -> DataFrame:
    """(lang, source, ordinal, n): occurrences of the held terms in the documents of each source, in parts to be summed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[tuple, Counter] = defaultdict(Counter)

        def sent() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in counts.items():
                ordinals, terms = held().find(lang, list(own))
                kept = ordinals >= 0
                n = np.fromiter(map(own.__getitem__, terms), np.int64, len(terms))[kept]
                yield pa.record_batch({"lang": pa.repeat(lang, len(n)), "source": pa.repeat(source, len(n)), "ordinal": ordinals[kept], "n": n})
            counts.clear()

        for batch in batches:
            for group, terms in _rows(batch):
                counts[group].update(terms)
                if sum(map(len, counts.values())) >= HELD_COUNTS:
                    yield from sent()
        yield from sent()

    return docs.mapInArrow(counted, COUNTS)


def numbered(terms: DataFrame, held: Callable[[], Ordinals]) -> DataFrame:
    """(lang, ordinal, term) of the held ones among the terms."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = defaultdict(list)
            for lang, term in zip(batch["lang"].to_pylist(), batch["term"].cast(pa.binary()).to_pylist(), strict=True):
                own[lang].append(term)
            for lang, part in own.items():
                ordinals, part = held().find(lang, part)
                rows = pa.record_batch({"lang": pa.repeat(lang, len(part)), "ordinal": ordinals, "term": pa.array(part, pa.binary()).cast(pa.string())})
                yield rows.filter(pa.array(ordinals >= 0))

    return terms.mapInArrow(found, NAMES)


def _share(count: str) -> Column:
    """A smoothed share in units of 10^-9, from a count, all counts `total` and the number of terms `v`; exact at any size."""
    return F.expr(f"1 + (1000000000BD * cast({count} + 5 as decimal(19, 0))) div cast(total + 5 * v as decimal(20, 0))")


def pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the shares' absolute differences between two sources, in parts to be summed.

    `shares` has lang, source, ordinal and p of the terms that a source uses, `groups` lang, source and
    the share `rest` of its other terms. Each block of terms meets all sources of its language.
    """
    block = F.floor(F.col("ordinal") / BLOCK_TERMS)
    blocks = shares.select("lang", block.alias("block")).distinct()
    rows = (shares.select("lang", block.alias("block"), "source", "ordinal", "p")
            .unionByName(groups.join(blocks, "lang").select("lang", "block", "source", F.lit(-1).cast("long").alias("ordinal"), F.col("rest").alias("p"))))

    def compared(part: pa.Table) -> pa.Table:
        source = part["source"].combine_chunks().dictionary_encode()
        column, names = source.indices.to_numpy(), source.dictionary
        ordinal, p = part["ordinal"].to_numpy(), part["p"].to_numpy()
        rest = np.zeros(len(names), np.int64)
        rest[column[ordinal < 0]] = p[ordinal < 0]
        used = ordinal >= 0
        terms, row = np.unique(ordinal[used], return_inverse=True)
        table = np.tile(rest, (len(terms), 1))
        table[row, column[used]] = p[used]
        value = np.array([np.abs(table - table[:, k : k + 1]).sum(axis=0) for k in range(len(names))])
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.repeat(part["lang"][0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value[a, b]})

    return rows.groupBy("lang", "block").applyInArrow(compared, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, *, least: int = 30, top: int = 50, text_column: str = "text",
                      lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """How far apart the sources of each language are in their use of words, and what sets each source off.

    A language keeps the terms that stand in `least` of its documents. Each source, and the whole
    language, gives every kept term a smoothed share p of its occurrences, in units of 10^-9.
    Returns lang, source, part, item, value and rank. Part `pair`: the other sources of the language
    with the sum of |p - q| over all kept terms, the farthest first. Part `term`: up to `top` terms
    that the source uses more than its language does, by that difference. Ties go to the smaller item
    in byte order. Null texts, languages and sources are read as ''. Repeated rows count as
    documents of their own. A source without terms has pairs and no terms; an empty table gives no rows.
    Other columns of `docs` are ignored.

    The kept terms of a language form minimal transducers, whose size is checked before tasks hold
    them. The texts are read once for document counts and once for each group of transducers.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "divergence")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    kept = stored(document_counts(texts).groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term"), "terms")
    parts = stored(build_transducers(kept), "transducers")
    for ordinals in held_parts(parts):
        shared = spark.sparkContext.broadcast(ordinals)
        (recount(texts, lambda shared=shared: shared.value).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
         .write.mode("append").parquet(f"{work}/counts"))
        numbered(kept, lambda shared=shared: shared.value).write.mode("append").parquet(f"{work}/names")
    counts = read_parquet_or_empty(spark, f"{work}/counts", COUNTS)
    names = read_parquet_or_empty(spark, f"{work}/names", NAMES)

    sizes = kept.groupBy("lang").agg(F.count("*").alias("v"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("v", F.lit(0)).alias("v")), "groups")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "ordinal", _share("n").alias("p"))
    rest = groups.where("v > 0").select("lang", "source", _share("0").alias("rest"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    distances = pair_distances(shares, rest).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = others.join(distances, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("v").alias("v"))
    usual = (counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(whole, "lang").select("lang", "ordinal", _share("n").alias("q")))
    own = Window.partitionBy("lang", "source")
    above = (shares.join(usual, ["lang", "ordinal"]).where("p > q")
             .select("lang", "source", "ordinal", (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(own.orderBy(F.desc("value"), "ordinal"))).where(F.col("rank") <= top))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(own.orderBy(F.desc("value"), "item")).alias("rank"))
            .unionByName(above.join(names, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")))
