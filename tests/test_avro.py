"""Avro framing: the published golden message, round trips and malformed input."""

from __future__ import annotations

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoflow.operators import avro
from meteoflow.operators.messages import decode_quarantine, message_headers
from meteoflow.schemas import MESSAGE_SCHEMA, OBSERVATION_COLUMNS, WIRE_SCHEMA

# A message encoded with the Apache Avro Java library for the record below
# (schema id 1).
GOLDEN_HEX = (
    "0000000001105175e1baad6e203132323032342d30312d30315430373a30303a30302b30373a3030"
    "32323032342d30312d30315430363a30303a30302b30373a303032323032342d30312d3031543138"
    "3a30303a30302b30373a30300000f04100000a4200007c448c0150a09c0166666640f0010c436c6f"
    "7564731466657720636c6f756473c20cae47bf41"
)
GOLDEN_RECORD = ("Quận 1", "2024-01-01T07:00:00+07:00", "2024-01-01T06:00:00+07:00", "2024-01-01T18:00:00+07:00",
                 30.0, 34.5, 1008.0, 70, 40, 10000, 3.6, 120, "Clouds", "few clouds", 801, 23.91)


def _as_float32(values):
    return tuple(struct.unpack("<f", struct.pack("<f", v))[0] if isinstance(v, float) else v for v in values)


def test_golden_message_encodes_byte_for_byte():
    assert (avro.header(1) + avro.encode_record(GOLDEN_RECORD)).hex() == GOLDEN_HEX


def test_golden_message_decodes():
    body = bytes.fromhex(GOLDEN_HEX)[5:]
    assert avro.decode_record(body) == _as_float32(GOLDEN_RECORD)


def test_truncated_and_padded_bodies_do_not_decode():
    body = bytes.fromhex(GOLDEN_HEX)[5:]
    assert avro.decode_record(body[:-1]) is None
    assert avro.decode_record(body + b"\x00") is None
    assert avro.decode_record(b"") is None
    assert avro.decode_record(b"\xff" * 12) is None


def test_spark_encode_and_decode_match_the_golden_message(spark):
    row = spark.createDataFrame([_as_float32(GOLDEN_RECORD)], WIRE_SCHEMA)
    value = row.select(avro.encode(F.struct(*OBSERVATION_COLUMNS), 1).alias("v")).first()["v"]
    assert bytes(value).hex() == GOLDEN_HEX
    decoded = (spark.createDataFrame([(bytearray(value),)], "value binary")
               .select(avro.decode(F.col("value")).alias("r")).select("r.*").first())
    assert tuple(decoded) == _as_float32(GOLDEN_RECORD)


def test_null_field_gives_no_message(spark):
    rec = list(_as_float32(GOLDEN_RECORD))
    rec[9] = None  # visibility missing
    row = spark.createDataFrame([tuple(rec)], WIRE_SCHEMA)
    assert row.select(avro.encode(F.struct(*OBSERVATION_COLUMNS)).alias("v")).first()["v"] is None


def test_headers_and_quarantine_reasons(spark):
    golden = bytearray(bytes.fromhex(GOLDEN_HEX))
    wrong_magic = bytearray(b"\x01" + bytes(golden[1:]))
    other_id = bytearray(b"\x00\xff\xff\xff\xfe" + bytes(golden[5:]))
    rows = [(None, v, "t", 0, i, None, 0) for i, v in
            enumerate([golden, wrong_magic, other_id, None, bytearray(b"\x00\x00\x00"), golden[:-3],
                       bytearray(b"\x00\x00\x00\x00\x01")])]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    heads = {r["offset"]: (r["magic"], r["schema_id"]) for r in message_headers(msgs).collect()}
    assert heads[0] == (0, 1) and heads[1] == (1, 1) and heads[2] == (0, -2)
    assert heads[3] == (None, None) and heads[4] == (None, None) and heads[6] == (0, 1)
    reasons = {r["offset"]: r["reason"] for r in decode_quarantine(msgs).collect()}
    assert reasons == {3: "null", 4: "short", 5: "body", 6: "short"}


text = st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)
int32 = st.integers(-(1 << 31), (1 << 31) - 1)
float32 = st.floats(width=32, allow_nan=False)
records = st.tuples(text, text, text, text, float32, float32, float32, int32, int32, int32, float32, int32,
                    text, text, int32, float32)


@settings(max_examples=300, deadline=None)
@given(records)
def test_round_trip(record):
    assert avro.decode_record(avro.encode_record(record)) == record


@settings(max_examples=25, deadline=None)
@given(st.lists(records, min_size=1, max_size=30))
def test_batch_encoder_matches_record_encoder(spark, batch):
    df = spark.createDataFrame(batch, WIRE_SCHEMA)
    got = [bytes(r[0]) for r in df.select(avro.encode(F.struct(*OBSERVATION_COLUMNS))).collect()]
    assert got == [avro.header(1) + avro.encode_record(r) for r in batch]


def _python_decode(bodies):
    return [avro.decode_record(b) if b is not None else None for b in bodies]


def _batch_decode(bodies):
    import pyarrow as pa
    out = avro.decode_batch(pa.array(bodies, pa.binary())).to_pylist()
    return [None if r is None else tuple(r[name] for name in OBSERVATION_COLUMNS) for r in out]


def _same(a, b):
    import math
    if a is None or b is None:
        return a is b
    return all((x == y) or (isinstance(x, float) and math.isnan(x) and math.isnan(y)) for x, y in zip(a, b))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(
    records.map(avro.encode_record),
    st.tuples(records, st.integers(0, 200)).map(lambda t: avro.encode_record(t[0])[:t[1]]),
    st.tuples(records, st.binary(min_size=1, max_size=3)).map(lambda t: avro.encode_record(t[0]) + t[1]),
    st.binary(max_size=80),
    st.none()), max_size=40))
def test_batch_decoder_matches_record_decoder(bodies):
    got, want = _batch_decode(bodies), _python_decode(bodies)
    assert all(_same(g, w) for g, w in zip(got, want)), (got, want)


def test_batch_decoder_handles_sliced_and_empty_batches():
    import pyarrow as pa
    good = bytes.fromhex(GOLDEN_HEX)[5:]
    arr = pa.array([b"", good, None, good[:10], good], pa.binary())
    assert _same(_batch_decode(arr.slice(1, 4).to_pylist())[0], avro.decode_record(good))
    sliced = avro.decode_batch(arr.slice(1, 4)).to_pylist()
    assert sliced[0] is not None and sliced[1] is None and sliced[2] is None and sliced[3] is not None
    assert avro.decode_batch(pa.array([], pa.binary())).to_pylist() == []
    assert avro.decode_batch(pa.array([b"", None], pa.binary())).to_pylist() == [None, None]


def test_encoded_readings_decode_back(spark, roots):
    from meteoflow.functions.timefmt import iso_local
    from meteoflow.operators.normalize import all_present
    from meteoflow.plans import jobs
    from meteoflow.sources.tables import Warehouse
    from tests.compare import assert_same_rows, spark_rows

    root = roots["odd"]
    values = jobs.avro_encode(spark, root)
    decoded = values.select(avro.decode(F.col("value")).alias("r")).select("r.*")
    readings = Warehouse(spark, root).readings()
    want = readings.filter(all_present()).withColumn("timestamp", iso_local(F.col("timestamp")))
    assert_same_rows(spark_rows(decoded), spark_rows(want), "encode then decode")
    topic = jobs.publish_messages(spark, root)
    assert topic.filter(F.col("key").isNotNull()).count() == 0
    assert topic.select("topic").distinct().count() == 1
    assert_same_rows(spark_rows(topic.select("value")), spark_rows(values), "published values")
