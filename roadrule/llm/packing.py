"""Packing token sequences: gaps are filled by combinations of lengths that fit exactly."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadrule.llm.encoding import encoder
from roadrule.session import stored

CAPACITY = 2048
END_ID = 0
# Pieces of one length are numbered in groups of about this many.
GROUP_ROWS = 500_000
PIECE = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


class LengthIndex:
    """How many pieces of each length are left, and which lengths two of them add up to."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self.there = self.counts > 0
        self.pairs = np.convolve(self.there, self.there.astype(np.int64))

    def take(self, pattern: list[int], times: int) -> None:
        for length, n in Counter(pattern).items():
            self.counts[length] -= n * times
            if not self.counts[length]:
                self.there[length] = False
                others = np.flatnonzero(self.there)
                self.pairs[length + others] -= 2
                self.pairs[2 * length] -= 1

    def _enough(self, pattern: list[int]) -> bool:
        return all(self.counts[length] >= n for length, n in Counter(pattern).items())

    def exact(self, gap: int, pattern: list[int]) -> list[int]:
        """One, two or three lengths left that add up to ``gap``, longest first; else nothing."""
        if self.there[gap] and self._enough([*pattern, gap]):
            return [gap]
        if self.pairs[gap]:
            for a in range(gap - 1, (gap - 1) // 2, -1):
                if self.there[a] and self.there[gap - a] and self._enough([*pattern, a, gap - a]):
                    return [a, gap - a]
        firsts = np.flatnonzero(self.there[1:gap] & (self.pairs[gap - 1 : 0 : -1] > 0)) + 1
        for a in firsts[::-1].tolist():
            rest = gap - a
            seconds = np.flatnonzero(self.there[1:rest] & self.there[rest - 1 : 0 : -1]) + 1
            for b in seconds[::-1].tolist():
                if self._enough([*pattern, a, b, rest - b]):
                    return [a, b, rest - b]
        return []

    def fitting(self, gap: int, pattern: list[int]) -> int:
        """The longest length left that fits ``gap``, or 0."""
        for length in np.flatnonzero(self.there[: gap + 1])[::-1].tolist():
            if self.counts[length] > pattern.count(length):
                return length
        return 0


def fill_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each, given ``counts`` by length.

    ``len(counts) - 1`` is the room in a sequence.  The longest length left
    opens a sequence.  Its gap is filled exactly if up to three lengths add up
    to it; otherwise the longest fitting one goes in and the smaller gap is
    tried again.  A pattern repeats while its lengths last, so the work depends
    on the number of lengths and not on the number of pieces.
    """
    index = LengthIndex(counts)
    found = []
    for longest in range(len(counts) - 1, 0, -1):
        while index.counts[longest]:
            pattern, gap = [longest], len(counts) - 1 - longest
            while gap:
                exact = index.exact(gap, pattern)
                more = exact or [index.fitting(gap, pattern)]
                if not more[0]:
                    break
                pattern += more
                gap -= sum(more)
            times = min(int(index.counts[length]) // n for length, n in Counter(pattern).items())
            index.take(pattern, times)
            found.append((pattern, times))
    return found


def _slots(patterns: list[tuple[list[int], int]], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first number, pieces per sequence, first sequence, offset."""
    used = [0] * (capacity + 1)
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, n in Counter(pattern).items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(length: Column, number: Column, slots: np.ndarray) -> Column:
    keys = (slots[:, 0] << 48) + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, numbers in batches:
            at = np.searchsorted(keys, (lengths.to_numpy() << 48) + numbers.to_numpy(), "right") - 1
            _, first, each, sequence, offset = slots[at].T
            nth = numbers.to_numpy() - first
            yield pd.DataFrame(
                {"sequence_id": sequence + nth // each, "offset": offset + nth % each * lengths.to_numpy()}
            )

    return place(length, number)


def token_pieces(text: Column, tokenizer_json: str, capacity: int = CAPACITY) -> Column:
    """The pieces of each text's ids, closed by ``END_ID``: number, start, length and checksum."""

    @F.pandas_udf(PIECE)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_all = encoder(tokenizer_json).encode_all
        for texts in batches:
            rows = []
            for codes in encode_all(t or "" for t in texts):
                ids = codes + END_ID.to_bytes(4, "little")
                parts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                rows.append([(i, i * capacity, len(p) // 4, zlib.crc32(p)) for i, p in enumerate(parts)])
            yield pd.Series(rows)

    return cut(text)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``id, piece, ..., length``.

    Only the count of each length, at most ``capacity`` numbers, reaches the
    driver, which decides how many sequences combine which lengths.  Pieces of
    a length are numbered and take the places of that length in turn.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots = _slots(fill_sequences(counts), capacity)

    groups = int(counts.sum()) // GROUP_ROWS + 1
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))
    numbered = grouped.withColumn("nth", nth - 1).join(starts, ["length", "part"])
    place = _placed(F.col("length"), F.col("before") + F.col("nth"), slots)
    return numbered.withColumn("place", place).select(*pieces.columns, "place.*")


def pack_documents(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Packs all documents' tokens into sequences of at most ``capacity`` tokens.

    Returns ``id_col, piece, start, length, ids_crc32, sequence_id, offset``.
    A document's ids end with ``END_ID``; only longer ones are cut, into pieces
    of ``capacity``.  A null text is empty and so a piece of one token.  Rows
    repeating an id are packed each for itself.  Other columns are ignored.
    """
    cut = token_pieces(F.col(text_col), tokenizer_json, capacity)
    rows = docs.select(F.col(id_col).alias("id"), F.explode(cut).alias("p")).select("id", "p.*")
    return pack_pieces(stored(rows, "pieces"), capacity).withColumnRenamed("id", id_col)
