"""Framed Avro messages for the flat ``Weather`` record.

A message value is a zero magic byte, a 4-byte big-endian schema id, then the
Avro binary encoding of the record: strings as a zig-zag varint byte length
plus UTF-8 bytes, ints as zig-zag varints, floats as 4-byte little-endian IEEE
singles, fields in declared order with no nulls.

Spark's Avro functions live in an optional package; this module encodes and
decodes whole Arrow batches in Python instead, so it runs wherever PySpark
does.  Only flat records of ``string``, ``int`` and ``float`` fields are
supported, which is what the wire schema uses.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from meteoflow.schemas import WEATHER_FIELDS, WIRE_SCHEMA

MAGIC = 0
HEADER_BYTES = 5
DEFAULT_SCHEMA_ID = 1

_KINDS = [kind for _, kind in WEATHER_FIELDS]
_FLOAT = "<f"
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "float": pa.float32()}
_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1


def header(schema_id: int = DEFAULT_SCHEMA_ID) -> bytes:
    """Magic byte and big-endian schema id."""
    return bytes([MAGIC]) + schema_id.to_bytes(4, "big", signed=True)


def _put_varint(out: bytearray, n: int) -> None:
    z = (n << 1) ^ (n >> 63)
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def encode_record(values) -> bytes:
    """Avro binary body of one record given its field values in order."""
    out = bytearray()
    for kind, value in zip(_KINDS, values):
        if kind == "string":
            raw = value.encode("utf-8")
            _put_varint(out, len(raw))
            out += raw
        elif kind == "int":
            _put_varint(out, value)
        else:
            out += struct.pack(_FLOAT, value)
    return bytes(out)


def _get_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result = shift = 0
    for i in range(max_bytes):
        b = buf[pos + i]
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos + i + 1
        shift += 7
    raise ValueError("varint too long")


def decode_record(buf: bytes) -> tuple | None:
    """Field values of the one record that ``buf`` encodes, or None.

    None when the bytes end early, a length or int is malformed, or bytes are
    left over after the last field.
    """
    pos, n, values = 0, len(buf), []
    try:
        for kind in _KINDS:
            if kind == "string":
                size, pos = _get_varint(buf, pos, 10)
                if size < 0 or pos + size > n:
                    return None
                values.append(buf[pos:pos + size].decode("utf-8", errors="replace"))
                pos += size
            elif kind == "int":
                value, pos = _get_varint(buf, pos, 5)
                if not _INT_MIN <= value <= _INT_MAX:
                    return None
                values.append(value)
            else:
                if pos + 4 > n:
                    return None
                values.append(struct.unpack_from(_FLOAT, buf, pos)[0])
                pos += 4
    except (IndexError, ValueError):
        return None
    return tuple(values) if pos == n else None


def _varints(values: np.ndarray) -> pa.Array:
    """Zig-zag varints of int64 values as a binary array, computed per column."""
    v = values.astype(np.int64)
    z = ((v << 1) ^ (v >> 63)).astype(np.uint64)
    groups = np.stack([(z >> np.uint64(7 * i)) & np.uint64(0x7F) for i in range(10)], axis=1).astype(np.uint8)
    sizes = np.ones(len(z), dtype=np.int32)
    for i in range(1, 10):
        sizes += (z >= np.uint64(1) << np.uint64(7 * i)).astype(np.int32)
    position = np.arange(10)[None, :]
    groups |= ((position < (sizes[:, None] - 1)) * 0x80).astype(np.uint8)
    data = groups[position < sizes[:, None]]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(z), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _field_bytes(column: pa.Array, kind: str) -> pa.Array:
    if kind == "string":
        raw = pc.cast(column.fill_null(""), pa.binary())
        lengths = pc.binary_length(raw).to_numpy(zero_copy_only=False)
        return pc.binary_join_element_wise(_varints(lengths), raw, b"")
    if kind == "int":
        return _varints(column.fill_null(0).to_numpy(zero_copy_only=False))
    floats = column.fill_null(0.0).to_numpy(zero_copy_only=False).astype("<f4")
    offsets = np.arange(0, 4 * len(floats) + 1, 4, dtype=np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(floats),
                                       [None, pa.py_buffer(offsets), pa.py_buffer(floats.tobytes())])


@arrow_udf(T.BinaryType())
def _encode_bodies(records: pa.Array) -> pa.Array:
    if len(records) == 0:
        return pa.array([], pa.binary())
    fields = [records.field(name) for name, _ in WEATHER_FIELDS]
    missing = pc.invert(records.is_valid())
    for f in fields:
        missing = pc.or_(missing, f.is_null())
    parts = [_field_bytes(f, kind) for f, (_, kind) in zip(fields, WEATHER_FIELDS)]
    bodies = pc.binary_join_element_wise(*parts, b"")
    return pc.if_else(missing, pa.scalar(None, pa.binary()), bodies)


def _read_varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray,
                  max_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag varints at ``pos`` for all rows at once; clears ``ok`` where malformed."""
    result = np.zeros(len(pos), dtype=np.uint64)
    size = np.zeros(len(pos), dtype=np.int64)
    done = ~ok
    for i in range(max_bytes):
        idx = pos + i
        active = ~done
        short = active & (idx >= end)
        ok &= ~short
        done |= short
        active &= ~short
        b = data[np.where(active, idx, 0)].astype(np.uint64)
        if i == 9:
            # A tenth byte above 1 would not fit in 64 bits.
            over = active & (b > 1)
            ok &= ~over
            done |= over
            active &= ~over
        result |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * i), np.uint64(0))
        finished = active & ((b & np.uint64(0x80)) == 0)
        size[finished] = i + 1
        done |= finished
    ok &= done
    value = (result >> np.uint64(1)).astype(np.int64) ^ -(result & np.uint64(1)).astype(np.int64)
    return value, size


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated slices data[starts[i]:starts[i]+lengths[i]] and their offsets."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    total = int(offsets[-1])
    if total == 0:
        return np.zeros(0, dtype=np.uint8), offsets
    within = np.arange(total, dtype=np.int64) - np.repeat(offsets[:-1], lengths)
    return data[np.repeat(starts, lengths) + within], offsets


def _strings(raw: np.ndarray, offsets: np.ndarray, n: int) -> pa.Array:
    binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n,
                                              [None, pa.py_buffer(offsets), pa.py_buffer(raw.tobytes())])
    try:
        return binary.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([v.decode("utf-8", errors="replace") for v in binary.to_pylist()], pa.string())


def decode_batch(bodies: pa.Array) -> pa.StructArray:
    """Decode a whole batch of record bodies, field by field across all rows.

    Rows whose bytes end early, hold a malformed varint or an int outside 32
    bits, or have bytes left after the last field become null records.
    """
    bodies = pa.array(bodies, pa.binary()) if not isinstance(bodies, pa.BinaryArray) else bodies
    n = len(bodies)
    offsets = np.frombuffer(bodies.buffers()[1], dtype=np.int32)[bodies.offset:bodies.offset + n + 1]
    values = bodies.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, dtype=np.uint8)
    data = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    pos = offsets[:-1].astype(np.int64)
    end = offsets[1:].astype(np.int64)
    ok = bodies.is_valid().to_numpy(zero_copy_only=False).copy() if bodies.null_count else np.ones(n, dtype=bool)
    arrays = []
    for _, kind in WEATHER_FIELDS:
        if kind == "string":
            size, width = _read_varints(data, pos, end, ok, 10)
            pos = pos + width
            ok &= (size >= 0) & (pos + size <= end)
            lengths = np.where(ok, size, 0)
            raw, offs = _gather(data, np.where(ok, pos, 0), lengths)
            arrays.append(_strings(raw, offs, n))
            pos = pos + lengths
        elif kind == "int":
            value, width = _read_varints(data, pos, end, ok, 5)
            pos = pos + width
            ok &= (value >= _INT_MIN) & (value <= _INT_MAX)
            arrays.append(pa.array(np.where(ok, value, 0).astype(np.int32), pa.int32()))
        else:
            ok &= pos + 4 <= end
            idx = np.where(ok, pos, 0)[:, None] + np.arange(4)[None, :]
            floats = np.ascontiguousarray(data[idx]).view("<f4").reshape(n)
            arrays.append(pa.array(floats, pa.float32()))
            pos = pos + 4
    ok &= pos == end
    fields = [pa.field(name, _ARROW_TYPES[kind]) for name, kind in WEATHER_FIELDS]
    return pa.StructArray.from_arrays(arrays, fields=fields, mask=pa.array(~ok, pa.bool_()))


@arrow_udf(WIRE_SCHEMA)
def _decode_bodies(bodies: pa.Array) -> pa.Array:
    return decode_batch(bodies)


def encode(record: Column, schema_id: int = DEFAULT_SCHEMA_ID) -> Column:
    """Framed message value of a struct of the 16 wire fields; null when a field is null."""
    return F.concat(F.lit(bytearray(header(schema_id))), _encode_bodies(record))


def body(value: Column) -> Column:
    """The bytes after the 5-byte header, unchecked; null for shorter values."""
    return F.when(F.length(value) >= HEADER_BYTES, F.substring(value, HEADER_BYTES + 1, 1 << 30))


def decode(value: Column) -> Column:
    """The decoded record of a framed message, or null when it does not decode.

    The header is dropped without checking it and the fixed schema decodes
    every message, whatever schema id the header names.
    """
    payload = F.when(F.length(value) > HEADER_BYTES, F.substring(value, HEADER_BYTES + 1, 1 << 30))
    return _decode_bodies(payload)


def magic(value: Column) -> Column:
    """First byte as 0..255; null for values under 5 bytes."""
    return F.when(F.length(value) >= HEADER_BYTES,
                  F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int"))


def schema_id(value: Column) -> Column:
    """Bytes 2-5 as a big-endian signed 32-bit id; null for values under 5 bytes."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 1 << 31, unsigned - F.lit(1 << 32)).otherwise(unsigned)
    return F.when(F.length(value) >= HEADER_BYTES, signed.cast("int"))
