"""MinHash samples of shingle sets, folded into odd sketches.

An odd sketch keeps the parity of the samples that fall on each of its bits. Samples that two sets
share cancel out in the exclusive or of their sketches, so the number of bits left tells how many
samples differ, the more precisely the fewer there are.
"""

from __future__ import annotations

import math

import numpy as np

from meteoflow.llm.shingles import mix

SAMPLES = 256
BITS = 512
#: Chance to miss a pair at the limit of similarity, for the choice of bands, and deviations allowed to an estimate.
MISSED = 1e-8
DEVIATIONS = 6

_FACTORS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PLACES = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set's shingle hashes under each of SAMPLES permutations."""
    tokens = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(_FACTORS[:, None] * tokens[None, at : at + 1024]).min(axis=1) for at in range(0, len(tokens), 1024)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def band_rows(similarity: float) -> int:
    """The most samples a band can join and still miss at most MISSED of the pairs with this similarity."""
    return max((r for r in range(1, 33) if (1 - similarity**r) ** (SAMPLES // r) <= MISSED), default=1)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each band of `rows` samples."""
    bands = SAMPLES // rows
    keys = np.arange(bands, dtype=np.uint64)
    for column in values[: bands * rows].reshape(bands, rows).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples, in 64-bit words."""
    bits = mix(_PLACES + values) % np.uint64(BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_bits(similarity: float) -> int:
    """The most bits in which the sketches of two sets with this similarity differ, but for rare outliers."""
    share = 1 - similarity
    differing = SAMPLES * share + DEVIATIONS * math.sqrt(SAMPLES * share * similarity)
    return math.ceil(BITS / 2 * (1 - math.exp(-4 * differing / BITS)))
