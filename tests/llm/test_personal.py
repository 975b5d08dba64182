"""Surrogates on made-up people and numbers, and on the personal data planted in stored documents."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import functions as F

from meteoflow.llm.personal import GIVEN, luhn_valid, replace_personal, with_surrogates

KEY = b"made-up key"


def surrogates(text):
    new, spans = replace_personal(text, KEY)
    return new, [new[s["start"]:s["end"]] for s in spans]


def test_form_is_kept():
    _, (phone, card, mail, ip, ssn) = surrogates("+1 (988) 555-2485, 4111 1111-1111 1111; Ab.c_42@mail8.example.com 42.144.35.254, 123-45-6789")
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and phone != "+1 (988) 555-2485"
    assert re.fullmatch(r"4\d{3} \d{4}-\d{4} \d{4}", card) and luhn_valid(re.sub(r"\D", "", card)) and card != "4111 1111-1111 1111"
    assert re.fullmatch(r"[a-z]{2}\.[a-z]_\d\d@mail\d+\.example\.(com|net|org)", mail)
    assert ip.startswith("10.") and re.fullmatch(r"\d{3}-\d\d-\d{4}", ssn)


def test_names_keep_gender_script_and_reference():
    new, (john, anna, smith, she, he) = surrogates("Mr. John Smith met Mrs Anna SMITH. Dr. Smith left. Г-жа Анна Иванова и Г-н Иванов.")
    assert john.split()[1] in GIVEN["latin", "m"] and anna.split()[1] in GIVEN["latin", "f"]
    assert john.split()[2] == smith.split()[1] == anna.split()[2].capitalize() != "Smith" and anna.split()[2].isupper()
    assert she.split()[1] in GIVEN["cyrillic", "f"] and she.split()[2] == he.split()[1] + "а"
    assert "Smith" not in new and "Иванов" not in new


def test_whole_names_and_all_their_mentions():
    new, found = surrogates("Smith's car: Mr Smith arrived. Smith left, SMITH-like. Frau Anna Maria Schmidt und Herr Dr. Schmidt; Anna. "
                            "Mr J. Smith met Mrs J.R. O'Neil's son. O'Neil smiled at a smith. Г-н Иванов, Иванова. Mr. and Mrs. Jones")
    assert not re.search("Smith|SMITH|Anna|Maria|Schmidt|O'Neil|Иванов|Jones", new) and "a smith." in new
    smith = found[0]
    assert found[1:4] == [f"Mr {smith}", smith, smith.upper()] and f"{smith}'s car" in new
    frau, herr, anna, initial, neil, neil_again, ivanov, ivanova, _ = found[4:]
    assert len(frau.split()) == 4 and frau.split()[3] == herr.split()[2] and herr.startswith("Herr Dr. ") and anna == frau.split()[1]
    assert re.fullmatch(rf"Mr [A-Z]\. {smith}", initial) and "J." not in initial
    assert re.fullmatch(rf"Mrs [A-Z]\.[A-Z]\. {neil_again}", neil) and ivanova == ivanov.split()[1] + "а"


def test_distinct_data_stays_distinct():
    names = [f"Mr {a}{b}son" for a in "ABCDEFGH" for b in "aeiouy"]
    mails = [f"{a}{b}@x.example" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    _, found = surrogates(", ".join(names + mails + names))
    assert len(set(found)) == len(names) + len(mails) and found[:len(names)] == found[-len(names):]
    assert not set(found) & set(names + mails)


def test_data_of_different_documents_stays_distinct():
    letters = "abcdefghij"
    names = [f"{title} {''.join(w)}" for title, start in (("Mr", "K"), ("Г-н", "К"), ("Κύριος", "Κ")) for w in product(start, letters, letters, letters)]
    numbers = [f"123-45-{k:04}" for k in range(3000)] + [f"+1 (988) 555-{k:04}" for k in range(3000)]
    for real in (names, numbers):
        alone = [surrogates(x)[0] for x in real]
        assert len(set(alone)) == len(real) and surrogates("; ".join(real))[1] == alone


def test_clean_text_stays():
    for text in ("", "In 1999 - 2004 it sold 1234567 units, version 3.11.2.1.5 of 300.1.1.1", "Don quit. Miss it. Dr no", "a@b", "x" * 200_000, "1234567890123456"):
        assert replace_personal(text, KEY) == (text, [])


def test_column_on_stored_documents(spark, roots):
    docs = spark.read.parquet(f"{roots['odd']}/documents.parquet").select(F.col("text"), F.lit(1).alias("spans"))
    rows = docs.select("*", with_surrogates(docs["text"], "k").alias("new")).collect()
    pattern = r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\+\d \(\d+\) \d+-\d+|\b\d{16}\b"
    assert sum(bool(re.search(pattern, r["text"] or "")) for r in rows) > 20
    for row in rows:
        old, new = row["text"], row["new"]["text"]
        real = [x for x in re.findall(pattern, old or "") if not x.isdigit() or luhn_valid(x)]
        assert (new is None) == (old is None) and len(row["new"]["spans"]) >= len(real)
        assert not any(x in new for x in real)
        assert re.split(pattern, old or "") == re.split(pattern, new or "")
    assert docs.limit(0).select(with_surrogates(docs["text"], "k")).collect() == []
