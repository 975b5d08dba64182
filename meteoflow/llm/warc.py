"""WARC records in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each of whole records, and a last skippable
frame with the sizes of all others: the seek table of the Zstandard seekable format. Plain tools
decompress it from end to end. With the index that writing returns, one record is read by
decompressing its frame alone.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A frame ends with the record that brings it to this many bytes, a bundle with the frame that does.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28
#: Frames that one task reads.
TASK_FRAMES = 16
#: Magic numbers of the seek table: of the skippable frame and of its footer.
TABLE_FRAME, TABLE_FOOTER = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, file string, frame int, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'none' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = (name or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def record(page: dict, date: str) -> bytes:
    """A WARC record of a page: a response with its payload, or a revisit that names another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["original"] is not None
    block = http if revisit else http + page["payload"]
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page["page_id"]), "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{b32encode(hashlib.sha1(page['payload']).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if revisit:
        head |= {"WARC-Refers-To": _name(page["original"]), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: memoryview) -> tuple[dict, int]:
    """The record that `data` begins with, as columns of RECORD, and its length."""
    size = 1 << 16
    while b"\r\n\r\n" not in (window := bytes(data[:size])) and size < len(data):  # a long URL makes a long header
        size *= 2
    end = window.index(b"\r\n\r\n") + 4
    head = dict(line.split(": ", 1) for line in window[:end].decode().splitlines()[1:] if line)
    block = data[end : end + int(head["Content-Length"])]
    body = bytes(block[: 1 << 12]).index(b"\r\n\r\n") + 4
    http = dict(line.split(": ", 1) for line in bytes(block[:body]).decode().splitlines()[1:] if line)
    payload, digest = bytes(block[body:]), head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {head['WARC-Record-ID']} differs from its digest")
    url = head["WARC-Target-URI"]
    return {"page_id": _page_id(head["WARC-Record-ID"]), "url": None if url == "about:blank" else url,
            "record_type": head["WARC-Type"], "refers_to": _page_id(head.get("WARC-Refers-To")),
            "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
            "payload": payload if head["WARC-Type"] == "response" else None}, end + len(block) + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of the given compressed and full sizes."""
    entries = b"".join(struct.pack("<II", *pair) for pair in sizes) + struct.pack("<IBI", len(sizes), 0, TABLE_FOOTER)
    return struct.pack("<II", TABLE_FRAME, len(entries)) + entries


def read_seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Position and compressed size of each frame of a bundle."""
    source.seek(source.size() - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != TABLE_FOOTER:
        raise ValueError("not a seekable bundle")
    source.seek(source.size() - 9 - 8 * count)
    sizes = [size for size, _ in struct.iter_unpack("<II", source.read(8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = f"file://{uri[5:]}"
    return fs.FileSystem.from_uri(uri)


def write_bundles(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) to bundles in `folder`, a new one that executors share.

    Returns where each record is: (page_id, file, frame, offset, length), the offset within the
    decompressed frame; it is stored beside the bundles. Of pages with one payload of at least
    `min_revisit_bytes`, that with the largest page_id keeps it and the others become revisits of
    it. A null html is an empty payload, a null url is written as about:blank; repeated rows and
    null ids have records of their own. A task that runs again writes new bundles, and only those
    in the index count.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digest = F.sha1("payload")
    shared = (rows.where(F.length("payload") >= min_revisit_bytes).groupBy(digest.alias("digest"))
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"))
    marked = (rows.join(shared, (digest == F.col("digest")) & (F.length("payload") >= min_revisit_bytes), "left")
              .select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        pack = zstandard.ZstdCompressor(level=3).compress
        out, name, sizes, frame, index = None, "", [], bytearray(), []

        def end_frame() -> None:
            packed = pack(bytes(frame))
            out.write(packed)
            sizes.append((len(packed), len(frame)))
            frame.clear()

        def end_bundle() -> None:
            if frame:
                end_frame()
            out.write(seek_table(sizes))
            out.close()

        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    name, sizes = f"{uuid.uuid4().hex}.warc.zst", []
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = record(page, date)
                index.append({"page_id": page["page_id"], "file": name, "frame": len(sizes), "offset": len(frame), "length": len(data)})
                frame += data
                if len(frame) >= FRAME_BYTES:
                    end_frame()
                    if sum(size for size, _ in sizes) >= BUNDLE_BYTES:
                        end_bundle()
                        out = None
            yield pa.RecordBatch.from_pylist(index, pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))
            index = []
        if out is not None:
            end_bundle()

    marked.mapInArrow(written, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that `index` lists, by the columns of RECORD; revisits have no payload of their own.

    Only the frames that hold them are read, and each record is found by its offset.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        unpack = zstandard.ZstdDecompressor().decompress
        name, source, table = None, None, []
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, source = row["file"], store.open_input_file(f"{path}/{row['file']}")
                    table = read_seek_table(source)
                start, size = table[row["frame"]]
                source.seek(start)
                data = memoryview(unpack(source.read(size)))
                yield pa.RecordBatch.from_pylist([parse_record(data[at:])[0] for at in row["offsets"]], kinds)

    frames = index.groupBy("file", "frame").agg(F.collect_list("offset").alias("offsets"))  # a frame's records are few
    # The index is small beside the archives, so the number of tasks comes from the frames.
    tasks = index.select("file", "frame").distinct().count() // TASK_FRAMES + 1
    return frames.repartitionByRange(tasks, "file", "frame").sortWithinPartitions("file", "frame").mapInArrow(parsed, RECORD)
