"""Quality rules for documents: word and repetition counts, and lines that a host repeats across documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.workspace import stored

#: White space that separates words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WINDOW = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE_RUN), "")


def _covered(starts: Column) -> Column:
    """Words under windows that begin at the ascending `starts`."""
    steps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)


def _repeated_words(words: Column) -> Column:
    """Number of words in windows of WINDOW words that occur twice or more among `words`."""

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.cast("long").alias("at"))))
        return _let(pairs, lambda p: _let(F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])),
            lambda x: x["at"])), _covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda first, k: F.xxhash64(first, *[F.get(h, k + i) for i in range(1, WINDOW)])))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))


def _line(line: Column) -> Column:
    """Hash of a line in lower case with single spaces, and its number of words; null for a line without a word."""
    normal = F.trim(F.regexp_replace(F.lower(line), SPACE_RUN, " "))
    return _let(normal, lambda n: F.when(n != "", F.struct(
        F.xxhash64(n).alias("hash"), (F.length(n) - F.length(F.translate(n, " ", "")) + 1).alias("n_words"))))


def frequent_lines(docs: DataFrame, *, least: int = 10) -> DataFrame:
    """Where the texts of `docs` (host, text) repeat lines of their host: (host, copy, found).

    A line is frequent when at least `least` different texts of its host hold it, however large the
    host is; copies of one text count once. It belongs to the holder with the smallest hash, and all
    others repeat it. So of a group of near copies one text stays whole. `copy` is the hash of a
    text, `found` the place and number of words of each line that it repeats. Texts without any have
    no row.
    """
    lines = stored(docs.select("host", F.xxhash64("text").alias("copy"), F.posexplode(F.transform(F.split("text", "\n"), _line)).alias("place", "line"))
                   .where("line is not null").select("host", "copy", "place", "line.*"), "lines")
    frequent = (lines.groupBy(F.col("host").alias("at"), F.col("hash").alias("line"))
                .agg(F.countDistinct("copy").alias("n"), F.min("copy").alias("owner")).where(F.col("n") >= least))
    return (lines.join(frequent, F.col("host").eqNullSafe(F.col("at")) & (F.col("hash") == F.col("line")) & (F.col("copy") != F.col("owner")))
            .groupBy("host", "copy").agg(F.collect_set(F.struct("place", "n_words")).alias("found")))


def apply_line_rules(docs: DataFrame, *, text_column: str = "text", host_column: str = "source",
                     least: int = 10, remaining: float = 0.5, min_words: int = 10, clean: bool = True) -> DataFrame:
    """Judge every document, with the frequent lines that it repeats from its host taken out.

    Returns the rows of `docs` with a struct `quality` (a column of that name is replaced): n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, and clean_text, the text
    without those lines. base_failed: fewer than `min_words` words, or over 20 % of them in
    repeated windows of five. kept: not base_failed, and clean_text has at least `min_words` words
    and the `remaining` share of all. A null or empty text has no words and fails; a null host is a
    host of its own; repeated rows are judged alike. Without `clean`, the result has neither the text
    nor clean_text, and no text is shuffled.
    """
    kept = [c for c in docs.columns if c != "quality" and (clean or c != text_column)]
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), F.col(host_column).alias("host"),
                       F.coalesce(text_column, F.lit("")).alias("text"))
    frequent = frequent_lines(rows.select("host", "text"), least=least).withColumnsRenamed({"host": "at", "copy": "of"})
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    counted = rows.select(
        "row", "host", *(["text"] if clean else []), F.xxhash64("text").alias("copy"),
        _let(_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))
    judged = counted.join(frequent, F.col("host").eqNullSafe(F.col("at")) & (F.col("copy") == F.col("of")), "left")
    cleaned = F.when(F.col("found").isNull(), text).otherwise(F.array_join(F.filter(
        F.split(text, "\n"), lambda line, k: ~F.array_contains("found.place", k)), "\n"))
    taken = F.aggregate(F.coalesce("found.n_words", F.array().cast("array<int>")), F.lit(0), lambda a, b: a + b)
    left = F.col("w.n_words") - taken
    failed = (F.col("w.n_words") < min_words) | (100 * F.col("w.n_repeat_words") > 20 * F.col("w.n_words"))
    enough = (left >= min_words) & (left >= remaining * F.col("w.n_words"))
    return judged.select("row.*", F.struct(
        "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), *([cleaned.alias("clean_text")] if clean else [])).alias("quality"))
