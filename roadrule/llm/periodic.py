"""Periodic runs: stretches in which the same words come round again and again."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrule.llm.packed_text import utf8

MIN_WORDS = 24
MIN_PERIODS = 3
# A run of any period up to this one holds two places that agree in so many words.
CONTEXT = 8
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Codes of neighbouring stretches as codes of both together."""
    codes = left * _FACTOR + right
    return (codes ^ (codes >> np.uint64(32))) * _MIX


def _context(lag: int) -> int:
    """The number of words in which places ``lag`` words apart are compared: a power of two, ``lag`` at least."""
    return max(CONTEXT, 1 << (lag - 1).bit_length())


def earlier_occurrences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last words of contexts that occurred before, in order, and how many words before.

    A word alone has too many earlier occurrences, most of which lead nowhere.
    So each is looked up with the words before it, in contexts of 8, 16, 32 and
    more words, and each context gives its nearest earlier occurrence.  Within
    a run that one lies exactly one period back, if the context is as long as
    the period.  So a word has at most one lag for each length of context,
    whatever the text.
    """
    codes, width = _joined(words, words), 1
    places, lags = [], []
    while len(codes) > width:
        codes, width = _joined(codes[:-width], codes[width:]), 2 * width
        if width < CONTEXT:
            continue
        ranked = np.sort(codes)
        if 3 * width > 2 * len(words) or not (ranked[1:] == ranked[:-1]).any():
            break
        order = np.argsort(codes, kind="stable")
        again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
        place, lag = order[again + 1], order[again + 1] - order[again]
        # Shorter lags belong to shorter contexts.
        own = (lag <= width) & ((lag > width // 2) | (width == CONTEXT))
        places.append(place[own] + width - 1)
        lags.append(lag[own])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, lags = np.concatenate(places), np.concatenate(lags)
    order = np.argsort(places, kind="stable")
    return places[order], lags[order]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a text of numbered words, by start, then period.

    Goes through the words once and keeps, for each lag seen, the match that
    grows along its diagonal.  A match that ends is a run if it is long enough.
    """
    runs, active = [], {}

    def end(lag: int, first: int, last: int) -> None:
        start = first - _context(lag) + 1 - lag
        length = last + 1 - start
        if length >= max(MIN_WORDS, MIN_PERIODS * lag):
            runs.append((start, length, lag))

    places, lags = earlier_occurrences(words)
    for place, lag in zip(places.tolist(), lags.tolist()):
        match = active.get(lag)
        if match and match[1] == place - 1:
            match[1] = place
        else:
            if match:
                end(lag, *match)
            active[lag] = [place, place]
    for lag, match in active.items():
        end(lag, *match)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its periodic runs, and its text with each run cut to one period.

    A run is a stretch of words with a smallest period q, where words q apart
    are equal, of at least 24 words and three periods, which no neighbouring
    word extends.  Runs may overlap.  Words are what white space separates.
    Returns ``id_col, runs, collapsed``: ``runs`` lists each run's ``start``
    (word number from 0), ``length`` and ``period``; ``collapsed`` joins the
    words that stay by single spaces.

    A text that is null or has no words has no runs and an empty ``collapsed``.
    Every row gets its own answer, whatever its id.  Other columns are ignored.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = utf8(text).split()
                runs = []
                if len(words) >= MIN_WORDS:
                    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
                    runs = find_runs(np.array([number[w] for w in words], np.uint64))
                if runs:
                    stays = np.ones(len(words), bool)
                    for start, length, period in runs:
                        stays[start + period : start + length] = False
                    words = compress(words, stays.tolist())
                columns = [list(c) for c in zip(*runs)] or [[], [], []]
                rows.append((*columns, b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), found(F.col(text_col)).alias("found")).select("id", "found.*")
    return rows.select(
        F.col("id").alias(id_col), F.arrays_zip("start", "length", "period").alias("runs"), "collapsed"
    )
