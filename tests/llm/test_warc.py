"""Archived pages come back from their bundles as they were."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from pathlib import Path
from urllib.parse import unquote

import zstandard
from pyspark.sql import functions as F

from meteoflow.llm import warc


def test_round_trip_with_revisits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 5000)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 300)
    pages = [(k, f"http://a.example/{k}?q=ü x\r\n", f"<p>{k % 7}é</p>" * (k % 7 * 300), "x") for k in range(60)]
    pages += [(100, None, None, None), (101, "u", "", None), (None, "u", "no id", None), (59, *pages[59][1:]), (102, "big", "x" * 300_000, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(3)
    folder = str(tmp_path / "warc")
    index = warc.write_bundles(table, folder, min_revisit_bytes=1)
    got = warc.read_bundles(index, folder).collect()
    assert len(got) == len(pages) == index.count()
    text = {p[0]: (p[2] or "").encode() for p in pages}
    largest = {t: max(k for k, v in text.items() if v == t and k is not None) for k, t in text.items() if k is not None}
    for r in got:
        payload = text[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        original = largest.get(payload, r["page_id"]) if payload else r["page_id"]
        assert r["record_type"] == ("response" if original == r["page_id"] else "revisit")
        assert r["refers_to"] == (None if original == r["page_id"] else original)
        assert r["payload"] == (payload if r["record_type"] == "response" else None)
    one = warc.read_bundles(index.where("page_id = 102"), folder).where("page_id = 102").collect()
    assert len(one) == 1 and one[0]["payload"] == b"x" * 300_000
    files = list(Path(folder).glob("*.warc.zst"))
    assert len(files) > 2
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(f.open("rb"), read_across_frames=True).read() for f in files)
    assert plain.count(b"WARC/1.1\r\n") == len(pages)  # ordinary tools read a bundle as one stream


def test_archives_are_read_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 1000)
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 300) AS html")
    index = warc.write_bundles(pages, str(tmp_path / "many"))
    frames = index.select("file", "frame").distinct().count()
    tasks = warc.read_bundles(index, str(tmp_path / "many")).select(F.spark_partition_id().alias("task")).distinct().count()
    assert frames > 100 and tasks > frames // (2 * warc.TASK_FRAMES)


def test_urls_of_any_length(spark, tmp_path):
    pages = [(1, "http://a.example/" + "ü" * 50_000, "one"), (2, "http://a.example/?q=" + "x" * 200_000, "two"), (3, "http://a.example/", "three")]
    folder = str(tmp_path / "long")
    index = warc.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    got = {r["page_id"]: (unquote(r["url"]), r["payload"].decode()) for r in warc.read_bundles(index, folder).collect()}
    assert got == {k: (url, html) for k, url, html in pages}


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    index = warc.write_bundles(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_bundles(index, folder).collect() == []
