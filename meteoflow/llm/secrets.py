"""Find credentials in text: by pattern, and by decoding what could be an encoded key or signed token."""

from __future__ import annotations

import binascii
import json
import re
from base64 import urlsafe_b64decode
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds found by pattern, then those confirmed by their structure; spans of one start come in this order.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "token", "key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Three dot-separated base64url parts, the first of which opens a JSON object.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: A line break, as it is or escaped (once or more, as in nested JSON), with the indentation after it.
BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
#: Base64 or hex of 32 characters or more, also over lines. The letter of an escape is no part of it.
ENCODED = re.compile(rf"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]{{32,}}(?:{BREAK}[A-Za-z0-9+/_-]+)*={{0,2}}")

SSH_MAGIC = b"openssh-key-v1\0"


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER element at `at`, if it lies within `data`."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        octets = size & 0x7F
        if not 1 <= octets <= 4 or start + octets > len(data):
            return None
        size, start = int.from_bytes(data[start : start + octets], "big"), start + octets
    return (data[at], start, start + size) if start + size <= len(data) else None


def _children(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill `data` from `start` to `end`; none if their lengths don't add up."""
    found = []
    while start < end:
        part = _element(data, start)
        if part is None or part[2] > end:
            return []
        found.append(part)
        start = part[2]
    return found


def is_private_key(data: bytes) -> bool:
    """Whether `data` is an OpenSSH private key, or a DER one (PKCS#1, PKCS#8, SEC 1 or DSA) whose nested lengths agree."""
    if data.startswith(SSH_MAGIC):
        return True
    outer = _element(data, 0)
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return False
    parts = _children(data, *outer[1:])
    tags = [tag for tag, _, _ in parts]
    if len(parts) < 3 and tags != [0x02, 0x04] or tags[0] != 0x02 or data[parts[0][1] : parts[0][2]] not in (b"\0", b"\1"):
        return False
    if tags[1] == 0x30:  # PKCS#8: an algorithm, then the key
        inner = _children(data, *parts[1][1:])
        return bool(inner) and inner[0][0] == 0x06 and tags[2] == 0x04
    return tags[1] == 0x04 or len(tags) >= 6 and set(tags[:6]) == {0x02}


def is_token_header(part: str) -> bool:
    """Whether `part` is base64url of a JSON object that names a signature algorithm."""
    try:
        header = json.loads(urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decode(run: str, base: int) -> bytes | None:
    """What a run of hex (base 16) or base64 characters encodes, as far as whole groups of it go."""
    if base == 16:
        run = re.match("(?:[0-9a-fA-F]{2})*", run)[0]
        return bytes.fromhex(run)
    try:
        return binascii.a2b_base64(run[: len(run) // 4 * 4].replace("-", "+").replace("_", "/"))
    except binascii.Error:
        return None


def _key_size(data: bytes, decode: Callable[[], bytes | None]) -> int:
    """Bytes of the key that begins with `data`, from the lengths that it states; 0 if no key begins so.

    `decode` gives all that follows, which only the parts of an OpenSSH key need.
    """
    if data.startswith(SSH_MAGIC):
        data, at, parts = decode() or b"", len(SSH_MAGIC), 3  # cipher, key derivation and its options
        for step in range(2):
            for _ in range(parts):
                at += 4 + int.from_bytes(data[at : at + 4], "big")
            if step == 0:  # then the public keys and the private part
                parts, at = min(int.from_bytes(data[at : at + 4], "big"), len(data)) + 1, at + 4
        return at
    if len(data) < 6 or data[0] != 0x30:
        return 0
    if not data[1] & 0x80:
        return 2 + data[1]
    octets = data[1] & 0x7F
    return 2 + octets + int.from_bytes(data[2 : 2 + octets], "big") if 1 <= octets <= 4 else 0


def key_end(text: str, start: int, end: int) -> int | None:
    """Where the private key ends that begins at `start`, if one does and it lies before `end`.

    The first bytes state its length, so only the key itself is decoded, however much encoded text follows.
    """
    head = re.sub(BREAK, "", text[start : min(end, start + 64)])
    for base in (16, 64):
        first = _decode(head[:32], base)
        size = _key_size(first, lambda base=base: _decode(re.sub(BREAK, "", text[start:end]).rstrip("="), base)) if first else 0
        left = size * 2 if base == 16 else -(-size * 4 // 3)
        if not size or left > end - start:
            continue
        parts, at = [], start
        for stop, after in chain((m.span() for m in re.finditer(BREAK, text[start:end])), [(end - start, end - start)]):
            part = text[at : min(start + stop, at + left)]
            parts.append(part)
            left -= len(part)
            if not left:
                at += len(part)
                break
            at = start + after
        run = "".join(parts)
        data = _decode(run + "A" * (-len(run) % 4), base)
        if not left and data and is_private_key(data[:size]):
            return at + len(re.match("={0,2}", text[at : min(end, at + 2)])[0])
    return None


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in a text, by start, then by kind as in KINDS."""
    assigned = ASSIGN.finditer(text) if ":" in text or "=" in text else ()
    found = [(m.start(), 0, m.end()) for m in assigned if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_token_header(m[1])]
    for m in ENCODED.finditer(text):
        end = key_end(text, m.start(), m.end())
        if end is not None:
            found.append((m.start(), 4, end))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def secret_spans(text: Column) -> Column:
    """The secrets of a text as an array of (start, kind, end), in code points, `end` exclusive.

    Patterns: `assign`, a password-like name with a value of 12 characters or more; `access`, a cloud
    access key id; `hex`, 16 or more lower-case hex digits. Confirmed by decoding: `token`, a signed
    token whose header names its algorithm; `key`, a private key in base64 or hex. Null and empty
    texts have none.
    """

    @F.arrow_udf("array<struct<start: long, kind: string, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in find_secrets(t.as_py() or "")] for t in texts], kind)

    return spans(text)
