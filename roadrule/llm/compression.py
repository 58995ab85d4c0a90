"""Quality rules: word and repetition counts, and bands of compression ratios."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from statistics import median

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
CHUNK_BYTES = 2048

# Allowed ratios of size to compressed size, by size in bytes.  Short texts
# hardly compress; long ones find more to refer back to.
DOCUMENT_BANDS = ((0, 0.5, 2.5), (300, 1.0, 3.0), (3_000, 1.3, 4.0), (30_000, 1.4, 5.0))
# Chunks catch long texts that repeat only nearby, or whose readable part hides
# stretches of noise.  They overlap by half, so that no stretch of a chunk's
# length escapes by lying across a border.
CHUNK_BAND = (1.0, 3.5)
MAX_OUTSIDE_PERCENT = 20
# Random ASCII letters reach a ratio of 1.03 at 150 bytes and 1.36 at most; prose
# in ASCII lies above these limits between the two.  Below 150 bytes they overlap.
ASCII_SIZES = (150, 200, 300, 500, 800, 1_300, 2_000)
ASCII_LEAST = (1.04, 1.08, 1.16, 1.26, 1.38, 1.46, 1.5)
ASCII = bytes(range(128))

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "document_ratio double, chunk_ratio double, base_failed boolean, kept boolean"
)


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def _ratio(data: bytes) -> float:
    return len(data) / len(_compressor().compress(data))


def least_ratio(data: bytes, least: float) -> float:
    """The lowest ratio allowed for ``data``, where ``least`` holds for text without ASCII.

    Chinese prose compresses no better than random ASCII, as its bytes vary more,
    so the stricter limit counts only by the share of ASCII bytes.
    """
    if len(data) < ASCII_SIZES[0]:
        return least
    share = 1 - len(data.translate(None, ASCII)) / len(data)
    return least + share * (float(np.interp(len(data), ASCII_SIZES, ASCII_LEAST)) - least)


def repeated_words(words: list[str]) -> int:
    """How many words lie in a five-word window that occurs at least twice."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    names = {w: i for i, w in enumerate(dict.fromkeys(words))}
    first = np.fromiter((names[w] for w in words), np.int64, len(words))

    def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]

    two = paired(first[:-1], first[1:])
    four = paired(two[:-2], two[2:])
    five = paired(four[:-1], first[4:])
    twice = np.flatnonzero(np.bincount(five)[five] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """How many lines that hold a word equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def bytes_outside(chunks: list[bytes], ratios: list[float]) -> int:
    """How many bytes lie in half-overlapping chunks whose ratio is outside the band for their length."""
    outside = end = 0
    for i, (chunk, ratio) in enumerate(zip(chunks, ratios)):
        if not least_ratio(chunk, CHUNK_BAND[0]) <= ratio <= CHUNK_BAND[1]:
            start = i * (CHUNK_BYTES // 2)
            outside += start + len(chunk) - max(start, end)
            end = start + len(chunk)
    return outside


def compresses_well(data: bytes) -> tuple[float, float, bool]:
    """Ratio of the whole, median ratio of its full chunks, and whether the whole and enough chunks lie in their bands."""
    whole = _ratio(data)
    low, high = next(band[1:] for band in reversed(DOCUMENT_BANDS) if len(data) >= band[0])
    fits = least_ratio(data, low) <= whole <= high
    if len(data) <= CHUNK_BYTES:
        return whole, whole, fits
    half = CHUNK_BYTES // 2
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data) - half, half)]
    ratios = [_ratio(c) for c in chunks]
    # A short rest at the end would compress less for its length alone.
    inner = median(r for c, r in zip(chunks[::2], ratios[::2]) if len(c) == CHUNK_BYTES)
    return whole, inner, fits and 100 * bytes_outside(chunks, ratios) <= MAX_OUTSIDE_PERCENT * len(data)


def judge(text: str | None) -> tuple:
    """The columns of ``SCHEMA`` for one text."""
    text = text or ""
    words = WORD.findall(text)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    whole, inner, fits = compresses_well(text.encode("utf-8", "surrogatepass"))
    counts = len(words), sum(map(len, words)), len(SYMBOL.findall(text)), repeated_lines(text), repeats
    return *counts, whole, inner, failed, not failed and fits


def quality(text: Column) -> Column:
    """Counts, ratios and verdict of each text, as one struct.

    A null text counts as empty, and an empty one fails for want of words.
    """

    @F.pandas_udf(SCHEMA)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=names)

    return judged(text)


def text_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the columns of ``SCHEMA``, one row per row of ``docs``; other columns are ignored."""
    return docs.select(id_col, quality(F.col(text_col)).alias("quality")).select(id_col, "quality.*")


def keep_good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    return docs.where(quality(F.col(text_col))["kept"])
