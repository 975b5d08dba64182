"""The quality rules equal a plain reading of them, on made-up and stored documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from meteoflow.llm.quality import apply_line_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_counts_equal_plain_python(spark, roots):
    made_up = ["a b c d e " * 3, "one two three four five six seven eight nine ten\n\n \n", None, "", " \t\r\n\x0b\f", " x y",
               "a b c d e f a b c d e f g h i j k l m n o p q r s t u v w x y z", "q " * 40000, "l\nl\nl \n#$%\n#$%", "🌧 " * 12]
    docs = spark.createDataFrame([(t, None, 1) for t in made_up], "text string, source string, quality int")
    stored = spark.read.parquet(f"{roots['odd']}/documents.parquet").select("text", "source", F.lit(1).alias("quality"))
    for row in apply_line_rules(docs.union(stored)).collect():
        assert tuple(row["quality"][f] for f in FIELDS) == counts(row["text"]), row["text"]


def body(k):
    return " ".join(f"w{k}x{i}" for i in range(20))


def test_frequent_lines_go_and_depleted_documents_fail(spark):
    footer = "Contact us, all rights reserved by nobody at all in this made up footer"
    docs = [(k, f"{body(k)}\n  {footer.upper()} ", "a") for k in range(12)]
    docs += [(100, f"{footer}\n{footer}\nshort rest", "a"), (101, f"{footer}\n{body(101)}", "b"), (102, f"{footer}\n{footer}", None)]
    docs += [(200 + k, body(200), "c") for k in range(50)]  # copies of one text are not a repeated line
    got = {r["doc_id"]: r["quality"] for r in apply_line_rules(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert all(got[k]["kept"] for k in range(12)) and not got[100]["kept"]
    whole = [k for k in (*range(12), 100) if "footer" in got[k]["clean_text"].lower()]
    assert len(whole) == 1  # one text keeps the line
    assert all(got[k]["clean_text"] == ("short rest" if k == 100 else body(k)) for k in (*range(12), 100) if k not in whole)
    assert got[101]["kept"] and got[101]["clean_text"] == docs[13][1]
    assert all(got[200 + k]["kept"] for k in range(50))


def test_lines_are_frequent_in_hosts_of_any_size(spark):
    line = "Share this page with all of your friends"
    docs = [(k, f"{body(k)}\n{line}\n{body(-k)}" if k < 12 else body(k), "a") for k in range(400)]
    rows = apply_line_rules(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert len(rows) == 400 and sum(line in r["quality"]["clean_text"] for r in rows) == 1
    assert sum(r["quality"]["clean_text"] == f"{body(r['doc_id'])}\n{body(-r['doc_id'])}" for r in rows) == 11


def test_one_of_each_group_of_near_copies_stays_whole(spark):
    docs = []
    for group in range(3):
        words = [body(10 * group + k).split() for k in range(6)]
        for k in range(120):  # one text, in each copy with another word somewhere
            lines = [list(w) for w in words]
            lines[k % 6][k // 6] = f"changed{k}"
            docs.append((120 * group + k, "\n".join(map(" ".join, lines)), "a"))
    rows = apply_line_rules(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    kept = [r for r in rows if r["quality"]["kept"]]
    assert len(rows) == 360 and sorted(r["doc_id"] // 120 for r in kept) == [0, 1, 2]
    assert all(r["quality"]["clean_text"] == r["text"] for r in kept)


def test_pages_that_are_mostly_a_shared_notice_go(spark):
    notice = " ".join(f"notice{i}" for i in range(60))
    docs = [(k, f"{notice}\n{body(k)}", "a") for k in range(300)] + [(300 + k, f"{body(300 + k)}\n{body(-k - 1)}", "a") for k in range(50)]
    kept = {r["doc_id"] for r in apply_line_rules(spark.createDataFrame(docs, "doc_id long, text string, source string")).where("quality.kept").collect()}
    assert len(kept & set(range(300))) == 1 and kept >= set(range(300, 350))


def plain_verdicts(docs, least=10, remaining=0.5):
    """Which of the ids stay by a plain reading of the rule; which text keeps a frequent line is left open."""
    holders = {}
    for _, text, host in docs:
        for line in {" ".join(x.lower().split()) for x in text.split("\n")} - {""}:
            holders.setdefault((host, line), set()).add(text)
    sure, never = set(), set()
    for k, text, host in docs:
        lines = [(len(x.split()), len(holders[host, " ".join(x.lower().split())]) >= least) for x in text.split("\n") if x.strip()]
        n, own = sum(n for n, _ in lines), sum(n for n, often in lines if not often)
        if counts(text)[-1]:
            never.add(k)
        elif own >= max(10, remaining * n):
            sure.add(k)
    return sure, never


def test_verdicts_equal_plain_python(spark):
    rng = random.Random(5)
    shared = [" ".join(f"s{k}x{i}" for i in range(rng.randint(2, 30))) for k in range(12)]
    docs = []
    for k in range(300):
        lines = [body(1000 * k + j) for j in range(rng.randint(0, 2))] + rng.sample(shared, rng.randint(0, 4))
        rng.shuffle(lines)
        docs.append((k, "\n".join(lines), rng.choice("abc")))
    kept = {r["doc_id"] for r in apply_line_rules(spark.createDataFrame(docs, "doc_id long, text string, source string")).where("quality.kept").collect()}
    sure, never = plain_verdicts(docs)
    assert sure <= kept and not kept & never
    assert len(kept - sure) <= 3 * len(shared)  # one owner for each frequent line of a host


def test_empty_table(spark):
    assert apply_line_rules(spark.createDataFrame([], "text string, source string")).collect() == []
