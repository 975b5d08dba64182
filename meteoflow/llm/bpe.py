"""Byte-level BPE as a tree reduction: halves are encoded on their own and joined at their boundary.

A token sequence is the encoding of its bytes exactly when every two neighbouring tokens are the
encoding of their own joined bytes: the first merge across a boundary between two tokens would
happen just so in those two alone. So two encodings are joined by encoding a window around the
boundary anew, and growing it until the tokens next to it pass this test.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from array import array
from base64 import b64decode
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits text into pieces that are encoded separately: runs of letters, contractions, runs of numbers,
#: of other characters, and of white space. The braces name Unicode categories.
PATTERN = r""" ?[{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"""
#: Unicode white space, which Python's \\s does not match exactly.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Stands for the rank of a pair that is no token.
NONE = 1 << 31
#: Pieces and token pairs that a task remembers, and the longest such piece.
REMEMBERED, SHORT = 600_000, 64
#: Bytes that are merged directly, the leaves of the tree.
LEAF = 16


def splitter(last: int) -> re.Pattern:
    """The compiled split pattern for text of code points up to `last`, its categories written out as ranges."""
    categories = [unicodedata.category(chr(c))[0] for c in range(last + 1)]
    ranges = {"L": "", "N": ""}
    at = 0
    for kind, run in groupby(categories):
        size = len(list(run))
        if kind in ranges:
            ranges[kind] += f"\\U{at:08x}-\\U{at + size - 1:08x}"
        at += size
    return re.compile(PATTERN.replace("{S}", SPACE).replace("{L}", ranges["L"]).replace("{N}", ranges["N"]))


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a local rank file: lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Encodes text by BPE ranks. As a dict, it maps pieces of text to their ids, packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split_basic, self.split_any = splitter(0xFFFF).findall, splitter(sys.maxunicode).findall
        self.stable: dict[tuple[int, int], bool] = {}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        packed = array("i", self.encode(data) if whole is None else [whole]).tobytes()
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def encode_text(self, text: str) -> bytes:
        """The ids of a text, packed."""
        basic = len(text.encode("utf-16-le")) == 2 * len(text)  # its short ranges are matched much faster
        return b"".join(map(self.__getitem__, (self.split_basic if basic else self.split_any)(text)))

    def encode(self, data: bytes) -> list[int]:
        """The ids of one piece, by halves."""
        if len(data) <= LEAF:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.encode(data[:half]), self.encode(data[half:]))

    def merge(self, data: bytes) -> list[int]:
        """The ids of a few bytes: the pair of lowest rank is merged, the leftmost first, until none is left."""
        rank_of, parts = self.ranks.get, [data[i : i + 1] for i in range(len(data))]
        pairs = [rank_of(data[i : i + 2], NONE) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) != NONE:
            at = pairs.index(lowest)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = rank_of(parts[at - 1] + parts[at], NONE)
            if at < len(pairs):
                pairs[at] = rank_of(parts[at] + parts[at + 1], NONE)
        return [self.ranks[part] for part in parts]

    def stays(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their joined bytes."""
        known = self.stable.get((a, b))
        if known is None:
            if len(self.stable) >= REMEMBERED:
                self.stable.clear()
            known = self.stable[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the joined bytes of two encodings."""
        if self.stays(left[-1], right[0]):
            return left + right
        before = after = 1
        while True:
            window = self.merge(b"".join(map(self.tokens.__getitem__, left[-before:] + right[:after])))
            grow_left = before < len(left) and not self.stays(left[-before - 1], window[0])
            grow_right = after < len(right) and not self.stays(window[-1], right[after])
            if not (grow_left or grow_right):
                return left[: len(left) - before] + window + right[after:]
            before = min(len(left), before * 2) if grow_left else before
            after = min(len(right), after * 2) if grow_right else after


def decode_ids(tokens: dict[int, bytes], ids: list[int]) -> bytes:
    """The bytes of a token sequence, concatenated up the tree."""
    if len(ids) <= 4096:
        return b"".join(map(tokens.__getitem__, ids))
    half = len(ids) // 2
    return decode_ids(tokens, ids[:half]) + decode_ids(tokens, ids[half:])


def encode_texts(ranks: dict[bytes, int], text: Column) -> Column:
    """The token ids of each whole text, as an array of int; a null text is an empty one.

    `ranks` comes from read_ranks. No text is taken for a special token.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            packed = [encoder.encode_text(t.as_py() or "") for t in texts]
            offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encoded(text)


def decode_tokens(ranks: dict[bytes, int], ids: Column) -> Column:
    """The bytes that each array of token ids stands for; null ids are no tokens."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for arrays in batches:
            yield pa.array([decode_ids(tokens, a.values.to_numpy().tolist() if a.is_valid else []) for a in arrays], pa.binary())

    return decoded(ids)
