"""Word-shingle sets of documents, their MinHash band keys and odd sketches."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# With these bands two sets of similarity 0.75 share no bucket with
# probability (1 - 0.75**5) ** 48, about 2 in a million.
BANDS = 48
ROWS = 5
SAMPLES = BANDS * ROWS
# Odd sketches fold this many smallest hashes of a set into their bits.
SKETCH_SAMPLES = 512
SKETCH_BITS = 1024

_RANDOM = np.random.default_rng(20240101)
_FACTORS = _RANDOM.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 512


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of ``text``.

    Letters A-Z are lower-cased.  A text with fewer words than a shingle has
    its whole word sequence as its only shingle; a text without words has none.
    """
    # Bytes are lower-cased and split by their ASCII letters and white space alone.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()[min(SHINGLE_WORDS, len(words)) - 1 :]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(starts, stops)], np.uint64))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``SAMPLES`` permutations over a non-empty set."""
    halves, low = (shingles >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(halves), _BLOCK):
        part = (halves[at : at + _BLOCK, None] * _FACTORS + _SHIFTS).min(axis=0)
        low = part if low is None else np.minimum(low, part)
    return low


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; the band's number is part of its key."""
    rows = samples.astype(np.uint64).reshape(BANDS, ROWS)
    key = _mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for i in range(ROWS):
        key = _mixed(key + rows[:, i])
    return key


def odd_sketch(shingles: np.ndarray) -> bytes:
    """Parity bitmap of the set's ``SKETCH_SAMPLES`` smallest hashes: each flips the bit that it hashes to.

    ``shingles`` is in rising order, as ``shingle_set`` returns it.
    """
    bits = _mixed(shingles[:SKETCH_SAMPLES]) % np.uint64(SKETCH_BITS)
    parity = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()

