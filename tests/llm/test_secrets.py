"""Secret scans against plain patterns and made-up keys. Every credential here is invented for the test."""

from __future__ import annotations

import base64
import json
import random
import re
import time

from meteoflow.llm.secrets import find_secrets, is_private_key, secret_spans


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


RSA = der(0x30, der(2, b"\0"), *[der(2, bytes(range(1, 60))) for _ in range(8)])
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(4, RSA))
SSH = b"openssh-key-v1\0" + b"\0\0\0\4none" * 2 + bytes(4) + b"\0\0\0\1" + b"\0\0\0\x20" + bytes(32) + b"\0\0\0\x4b" + bytes(75)
EC = der(0x30, der(2, b"\1"), der(4, bytes(32)))


def plain(text):
    """The pattern kinds, read off their definition."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(s, ("assign", "access", "hex")[k], e) for s, k, e in sorted(found)]


def test_keys_are_confirmed_by_their_structure():
    for key in (RSA, PKCS8, EC, SSH):
        assert is_private_key(key)
        line = base64.b64encode(key).decode()
        wrapped = "\n".join(line[i:i + 64] for i in range(0, len(line), 64))
        for text in (line, wrapped, key.hex()):
            assert ("key", 5 + len(text)) in [x[1:] for x in find_secrets(f"see: {text}\nthen text")]
        assert not is_private_key(key[:-1]) or key.startswith(b"openssh")
    assert not find_secrets("see " + base64.b64encode(bytes(range(100, 200))).decode())
    assert not is_private_key(b"") and not is_private_key(b"0\x80") and not is_private_key(der(0x30))


def test_keys_in_json_and_indented_text():
    line = base64.b64encode(PKCS8).decode()
    lines = ["-----BEGIN PRIVATE KEY-----", *(line[i:i + 64] for i in range(0, len(line), 64)), "-----END PRIVATE KEY-----", ""]
    in_json = json.dumps({"pem": "\n".join(lines)})
    for text in (in_json, json.dumps(in_json), json.dumps("\r\n".join(lines)), "pem: |\n    " + "\n    ".join(lines), "\r\n\t".join(lines)):
        (found,) = [s for s in find_secrets(text) if s[1] == "key"]
        assert text[found[0]:].startswith(lines[1]) and text[:found[2]].endswith(lines[-3])


def test_keys_end_where_their_lengths_say():
    """Encoded text and dashes after a key, with or without padding, are no part of it."""
    for key in (RSA, PKCS8, EC, SSH):
        line = base64.b64encode(key).decode()
        lines = [line[i:i + 70] for i in range(0, len(line), 70)]
        text = "\n".join(["-----BEGIN KEY-----", *lines, "-----END KEY-----", "QUJD" * 20])
        (found,) = [s for s in find_secrets(text) if s[1] == "key"]
        assert text[found[0]:found[2]] == "\n".join(lines)


def test_long_attachments_take_seconds():
    """Encoded text of 10 MB, in lines and in one piece, with a key after it."""
    data = base64.b64encode(random.Random(4).randbytes(5_000_000)).decode()
    key = base64.b64encode(PKCS8).decode()
    text = "\n".join(data[i:i + 76] for i in range(0, len(data), 76)) + f"\n\n{data}\n--- {key}"
    start = time.monotonic()
    found = [s for s in find_secrets(text) if s[1] == "key"]
    assert (len(text) - len(key), "key", len(text)) in found and time.monotonic() - start < 20


def test_signed_tokens_need_a_header_with_an_algorithm():
    def part(x):
        return base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")

    good = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 1})}.c2lnbmF0dXJl"
    assert find_secrets(f"é {good}!") == [(2, "token", 2 + len(good))]
    assert not find_secrets(f"{part({'name': 'no algorithm'})}.{part({'sub': 1})}.c2ln")
    assert not find_secrets("eyAAAAAAAAAAAAAA.b.c")


def test_patterns_on_stored_and_odd_texts(spark, roots):
    odd = [None, "", "PassWord: 'aaaaaaaaaaaa' token=short secret = api_key=0123456789abcdef0", "ſecret=aaaaaaaaaaaaa", "AKIA" * 9, "f" * 300_000]
    docs = spark.createDataFrame([(t,) for t in odd], "text string").union(
        spark.read.parquet(f"{roots['odd']}/documents.parquet").select("text"))
    for text, spans in docs.select("text", secret_spans(docs["text"])).collect():
        assert [tuple(s) for s in spans if s[1] in ("assign", "access", "hex")] == plain(text or "")
