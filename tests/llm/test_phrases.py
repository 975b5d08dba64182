"""Mined phrases equal a plain count of all phrases."""

from __future__ import annotations

from meteoflow.llm import phrases
from meteoflow.llm.marks import mark, no_marks
from meteoflow.llm.phrases import collocations, mine_shards, word_counts
from tests.compare import assert_same_rows, spark_rows
from tests.llm.sql_check import DOCS, expected_rows, made_up_documents


def test_equals_sql_on_odd_rows(spark):
    rows = made_up_documents(4000)
    found = spark_rows(collocations(spark.createDataFrame(rows, DOCS).repartition(5)))
    assert len(found) > 100
    assert_same_rows(found, expected_rows("collocations", rows))


def test_phrase_of_one_shard_is_found(spark):
    """All occurrences lie in one of many partitions, and each shard has its share of the limit."""
    rows = [(k, "aa bb cc" if k < 100 else f"w{k} aa v{k}", "en", *[None] * 7) for k in range(4000)]
    found = collocations(spark.createDataFrame(rows, DOCS).repartitionByRange(8, "doc_id"))
    assert [(r.phrase, r.a, r.l, r.r) for r in found.collect()] == [("aa bb cc", 100, 4000, 100)]


def test_shards_state_what_they_leave_out(spark):
    """For every word, what its shards report and what they may leave out add up to its count at least."""
    texts = spark.createDataFrame([("en", "a a a b c")] * 40 + [("en", "b d")] * 9, "lang string, text string").repartition(4)
    mined = mine_shards(texts, (1,), 30, {"en": 218}, spark.sparkContext.broadcast(no_marks())).collect()
    unseen = sum(r.over for r in mined if r.key is None)
    totals = {}
    for r in mined:
        if r.key is not None:
            totals[r.key] = totals.get(r.key, 0) + r.over
    assert unseen < 30
    assert sum(n + unseen >= 30 for n in totals.values()) == 3


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_mines_rare_words_first(spark, monkeypatch):
    """Few phrases leave their shards where rare words have good ones; a language without enough of them is taken whole."""
    monkeypatch.setattr(phrases, "SMALL_LANGUAGE", 0)
    rows = made_up_documents(4000)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    expected = [r for r in expected_rows("collocations", rows) if r[1] <= 5]
    for rare in (1, 3, 40):
        monkeypatch.setattr(phrases, "RARE", rare)
        assert_same_rows(spark_rows(collocations(docs, top=5)), expected)


def test_common_words_stay_in_their_shards(spark):
    """Of phrases that are frequent in a shard, only those are reported that begin and end with rare words."""
    texts = spark.createDataFrame([("en", "a b c. b b")] * 40 + [("en", "d d")] * 40, "lang string, text string").repartition(4)
    words = word_counts(texts)
    share = spark.sparkContext.broadcast
    mined = mine_shards(texts, (2, 3), 30, {"en": 280}, share(mark(words, "key")), share(mark(words.where("n < 100"), "key")))
    assert mined.select("key").where("key is not null").distinct().count() == 2  # "a b c" and "d d"


def test_small_last_shard_need_not_report_all():
    """A task's last shard gets what rounding has left over, and all shards together leave out less than the limit."""
    tasks = [[154, 154, 10], [154, 154, 10, 0], [1], [9363]]
    missed = []
    for shards in tasks:
        may_miss = phrases.shard_limits(100, {"en": 10_000})
        missed.append([may_miss("en", words) for words in shards])
    assert missed == [[1, 1, 1], [1, 1, 1, 0], [0], [93]]
    assert sum(map(sum, missed)) < 100
