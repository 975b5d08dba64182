"""Word and shingle hashing of whole Arrow text batches with NumPy.

Words are the runs of characters other than white space (space and \\x09-\\x0D), with A-Z
lower-cased. A text's shingles are its runs of `width` consecutive words, each as a 64-bit hash; a
shorter text has one shingle, its whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier of the rolling hash and its inverse modulo 2^64.
STEP = 0x9E3779B97F4A7C17
STEP_INVERSE = pow(STEP, -1, 1 << 64)
#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_IS_WORD = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_VALUES = mix(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint64(32), _BYTES) + np.uint64(1))


def powers(base: int, n: int) -> np.ndarray:
    """base^0, base^1, ... base^(n-1) modulo 2^64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts in them; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, content = texts.buffers()
    data = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    return data, np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]


def word_hashes(data: np.ndarray, bounds: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in `data`, and the index of the first word of each text, then the number of words.

    `bounds` are the texts' offsets; `up` and `down` the powers of STEP and STEP_INVERSE.
    """
    inside = _IS_WORD[data]
    joined = np.zeros(len(data) + 1, bool)  # whether a byte continues the word of the byte before
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = False
    first = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[first]) * down[first]), np.searchsorted(first, bounds)


def text_words(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of a text column, slice by slice, with the bounds of each text's words."""
    data, offsets = utf8(texts)
    rows, at = len(offsets) - 1, 0
    up = down = np.empty(0, np.uint64)
    while at < rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        piece = data[offsets[at] : offsets[end]]
        if len(up) < len(piece):
            up, down = (powers(base, max(SLICE_BYTES, len(piece))) for base in (STEP, STEP_INVERSE))
        yield word_hashes(piece, offsets[at : end + 1] - offsets[at], up, down)
        at = end


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; null and wordless texts have none."""
    for words, bounds in text_words(texts):
        runs = _runs(words, width)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if last - first >= width:
                own = np.sort(runs[first : last - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                yield _runs(words[first:last], last - first)


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` words."""
    rows = max(0, len(words) - width + 1) if width else 0
    out = np.full(rows, width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(STEP) + words[k : k + rows])
    return out
