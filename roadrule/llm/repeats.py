"""Long byte strings that occur more than once, found from a sparse sample of suffixes.

Sorting every suffix of a corpus moves many times its size.  Equal strings can
be told from far fewer positions if both copies are sampled at the same places.
The sample used here depends on content: of each stretch of ``WINDOW`` starts
the one with the smallest hash.  Two equal strings of ``length`` bytes then hold
a sampled position at the same distance, as with a difference cover.

1. Each sampled suffix owns the starts that chose it, and is named by bytes that
   all strings from those starts share.  A unique name means no repeats.
2. Where everything around equally named suffixes agrees, all their starts repeat.
3. The others lie at the edges of repeated passages.  Their starts are split
   into parts, placed by their distance to the sample, and the parts are named
   and compared in the same way, down to single starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrule.llm.packed_text import packed, unpacker, utf8
from roadrule.session import stored

LENGTH = 400
GRAM = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xFFFFFFFF)
# Starts in a part, at each level of comparison below whole samples.
PARTS = (16, 1)


def _window(length: int) -> int:
    """Starts that choose a sample together; the rest of ``length`` names it."""
    return length * 5 // 8


def sampled(data: bytes, length: int) -> np.ndarray:
    """Rows of first and last start and sampled position, for runs of starts that chose the same one."""
    starts, window = len(data) - length + 1, _window(length)
    if starts < 1:
        return np.empty((0, 3), np.int64)
    grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), GRAM)
    grams = np.ascontiguousarray(grams[: starts + window - 1]).view(np.uint64).ravel()
    # Hash above, place below: the smallest value is the leftmost smallest hash.
    keys = ((grams ^ (grams >> np.uint64(29))) * _MIX) & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    blocks = np.full(-(-len(keys) // window) * window, np.iinfo(np.uint64).max)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, window)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(back[:starts], onward[window - 1 : window - 1 + starts]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], starts) - 1
    return np.column_stack([first, last, chosen[first]])


def _samples(text: Column, length: int) -> Column:
    """Each text's sampled suffixes: starts, place, name and a hash of all around."""
    digest, named = xxhash.xxh3_64_intdigest, length - _window(length)

    @F.pandas_udf("first array<int>, last array<int>, place array<int>, name array<long>, around array<long>")
    def sample(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                data = utf8(text)
                found = sampled(data, length)
                spans = found.tolist()
                names = np.array([digest(data[p : p + named]) for _, _, p in spans], np.uint64)
                around = np.array([digest(data[a : b + length], p - a) for a, b, p in spans], np.uint64)
                rows.append((*found.T.astype(np.int32), names.view(np.int64), around.view(np.int64)))
            yield pd.DataFrame(rows, columns=["first", "last", "place", "name", "around"])

    return sample(text)


def _surroundings(text: Column, spans: Column, length: int) -> Column:
    """The bytes of all strings that start in each span of a packed text."""

    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        unpack = unpacker()
        for texts, wanted in batches:
            data = map(unpack, texts)
            yield pd.Series([[d[x["first"] : x["last"] + length] for x in own] for d, own in zip(data, wanted)])

    return cut(text, spans)


def parts_of(first: int, last: int, place: int, base: int, data: bytes, size: int, length: int) -> list[tuple]:
    """``first, last, name, around`` of parts of up to ``size`` starts; ``data`` begins at ``base``.

    Parts are cut by distance to ``place``, so that those of equal strings match.
    """
    digest, found = xxhash.xxh3_64_intdigest, []
    for nth in range((place - last) // size, (place - first) // size + 1):
        high = place - nth * size
        low = high - size + 1
        a, b = max(low, first), min(high, last)
        name = digest(data[high - base : low + length - base], nth)
        # Another seed than the name's, as both cover the same bytes for single starts.
        around = digest(data[a - base : b + length - base], (1 << 40) + place - a)
        found.append((a, b, name - (1 << 63), around - (1 << 63)))
    return found


def _parts(edges: DataFrame, size: int, length: int) -> DataFrame:
    @F.pandas_udf("array<struct<first:int,last:int,name:long,around:long>>")
    def split(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([parts_of(*row, size, length) for row in zip(*columns)])

    parts = F.explode(split("first", "last", "place", "base", "data")).alias("part")
    return edges.select("id", "place", parts).select("id", "place", "part.*")


def _compared(starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans whose starts all repeat, and one row of each kind that shares its name with other kinds.

    Both groupings combine equal rows before the shuffle, so a name may hold any share of them.
    """
    names = starts.groupBy("name").agg(
        F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")
    )
    shared = stored(starts.join(names.where("n > 1"), "name").drop("n"), "shared")
    mixed = shared.where("low < high")
    kinds = mixed.groupBy("name", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "first", "last", "place")).alias("s")
    )
    kinds = stored(kinds.select("name", "around", "n", "s.*"), "kinds")
    alike = mixed.join(kinds.where("n > 1").select("name", "around"), ["name", "around"], "left_semi")
    spans = shared.where("low = high").select("id", "first", "last").union(alike.select("id", "first", "last"))
    return spans, kinds.select("id", "first", "last", "place")


def cut_out(data: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal runs removed, and what is left of ``data`` without ``spans``."""
    kept, removed, runs, end = [], 0, 0, -1
    done = 0
    for a, b in sorted(spans):
        if a > end:
            runs += 1
            kept.append(data[done:a])
        removed += max(0, b - max(a, done))
        done = end = max(done, b)
    return removed, runs, b"".join([*kept, data[done:]])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Removes every byte that lies in a string of ``length`` bytes found at two places or more.

    Texts are taken as UTF-8; strings never cross documents, may repeat within
    one and may overlap, and are judged on the input.  Returns ``id_col,
    n_bytes, n_removed, n_spans, kept``, where ``kept`` holds the remaining
    bytes.  A null text is empty.  Ids are taken to be unique and not null.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sent = texts.select("id", packed(F.col("text")).alias("text"))
    lists = texts.select("id", _samples(F.col("text"), length).alias("s")).select(
        "id", F.explode(F.arrays_zip("s.first", "s.last", "s.place", "s.name", "s.around")).alias("s")
    )
    spans, edges = _compared(lists.select("id", "s.*"))

    wanted = edges.groupBy("id").agg(F.collect_list(F.struct("first", "last", "place")).alias("spans"))
    data = _surroundings(F.col("text"), F.col("spans"), length).alias("data")
    around = sent.join(wanted, "id").select("id", F.explode(F.arrays_zip("spans", data)).alias("x"))
    around = stored(around.select("id", "x.spans.*", F.col("x.spans.first").alias("base"), "x.data"), "surroundings")
    edges = around
    for size in PARTS:
        more, rest = _compared(_parts(edges, size, length))
        spans = spans.union(more)
        edges = rest.join(around.select("id", "place", "base", "data"), ["id", "place"])

    ends = spans.select("id", F.struct("first", (F.col("last") + length).alias("end")).alias("span"))
    gone = ends.groupBy("id").agg(F.collect_list("span").alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        unpack = unpacker()
        for some, found in batches:
            rows = []
            for text, own in zip(some, found):
                data = unpack(text)
                removed, runs, kept = cut_out(data, [] if own is None else [(x["first"], x["end"]) for x in own])
                rows.append((len(data), removed, runs, kept))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    cuts = sent.join(gone, "id", "left").select(F.col("id").alias(id_col), cut("text", "spans").alias("c"))
    return cuts.select(id_col, "c.*")
