"""Near duplicates: MinHash bands propose pairs, odd sketches sift them, full sets confirm."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrule.llm.components import components
from roadrule.llm.packed_text import packed, unpacker
from roadrule.llm.shingles import SKETCH_BITS, SKETCH_SAMPLES, band_keys, minhash, odd_sketch, shingle_set
from roadrule.session import stored

MIN_PERCENT = 75
# Members of a bucket that meet all others of it within one task.
BLOCK = 1_000
# Leaders that a bucket is compared with, one after another, before its members meet each other.
LEADERS = 2
_LANES = SKETCH_BITS // 64


def _signature(text: Column) -> Column:
    """Size, digest, band keys and odd sketch of each text's shingle set."""

    @F.pandas_udf("n long, digest binary, bands array<long>, sketch array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                found = shingle_set(t)
                if len(found):
                    digest = xxhash.xxh3_128_digest(found.tobytes())
                    sketch = np.frombuffer(odd_sketch(found), np.int64)
                    rows.append((len(found), digest, band_keys(minhash(found)).view(np.int64), sketch))
                else:
                    rows.append((0, None, None, None))
            yield pd.DataFrame(rows, columns=["n", "digest", "bands", "sketch"])

    return signed(text)


def _close(a: str, b: str) -> Column:
    """Whether two sketches differ in no more bits than those of similar sets may.

    Similar sets differ in at most (100 - p) / (100 + p) of the sum of their
    sizes.  Sets that are sketched whole differ in no more bits than shingles,
    so no pair of them is missed.  Of larger sets the sketch holds a sample;
    ten times the square root of the differences sampled is allowed beyond them,
    about six standard deviations.
    """
    flips = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(_LANES))
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    apart = (small + large) * (100 - MIN_PERCENT) / (100 + MIN_PERCENT)
    # The smaller set's sample reaches further up than the larger one's.
    share = SKETCH_SAMPLES / large
    beyond = F.least(small, F.lit(SKETCH_SAMPLES)) - share * small
    sampled = share * apart + F.greatest(beyond, F.lit(0))
    most = sampled + 10 * F.sqrt(sampled)
    expected = SKETCH_BITS / 2 * (1 - F.exp(-2 * most / SKETCH_BITS))
    return flips <= F.when(large <= SKETCH_SAMPLES, apart + 1e-6).otherwise(expected)


def _similar(a: Column, b: Column) -> Column:
    """Whether the shingle sets of two packed texts have enough in common."""

    @F.pandas_udf("boolean")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        unpack = unpacker()
        # One text often meets many others in a row.
        shingles = lru_cache(maxsize=64)(lambda data: shingle_set(unpack(data).decode("utf-8", "surrogatepass")))
        for lefts, rights in batches:
            out = []
            for x, y in zip(lefts, rights):
                one, two = shingles(x), shingles(y)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                out.append(100 * shared >= MIN_PERCENT * (len(one) + len(two) - shared))
            yield pd.Series(out, dtype=bool)

    return compare(a, b)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    sent = texts.select("id", packed(F.col("text")).alias("packed"))
    left = sent.select(F.col("id").alias("a"), F.col("packed").alias("x"))
    right = sent.select(F.col("id").alias("b"), F.col("packed").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(_similar(F.col("x"), F.col("y"))).select("a", "b")


def _sifted(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose odd sketches are close enough."""
    left = sketches.select(F.col("id").alias("a"), F.struct("n", "sketch").alias("x"))
    right = sketches.select(F.col("id").alias("b"), F.struct("n", "sketch").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(_close("x", "y")).select("a", "b")


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, key, component`` of the members of buckets that hold more than one component."""
    placed = members.select("id", "key").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spans = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(spans.where("low < high").select("key"), "key")


def _led(members: DataFrame, rank: Column) -> DataFrame:
    """Pairs of each member and its bucket's leader, the member of lowest ``rank``, if they lie in different components."""
    leaders = members.groupBy("key").agg(F.min_by("id", rank).alias("leader"), F.min_by("component", rank).alias("led"))
    pairs = members.join(leaders, "key").where("component != led")
    return pairs.select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()


def _thinned(stars: DataFrame) -> DataFrame:
    """Links that connect what ``stars`` connect, with one for each member ``a`` of a star.

    A member keeps the link to the first of its leaders ``b``.  Its others are
    linked to that one instead, which is the same link for many members.
    """
    first = stars.groupBy("a").agg(F.min("b").alias("first"))
    others = stars.join(first, "a").where("b != first").select(F.col("first").alias("a"), "b")
    return first.select("a", F.col("first").alias("b")).union(others.distinct())


def _across(mixed: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of one bucket that lie in different components and have close sketches.

    A bucket of many members is cut into blocks; each block of left sides goes
    to a task of its own, with all right sides.
    """
    sizes = mixed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = mixed.join(sizes, "key").join(sketches.select("id", "n", "sketch"), "id")
    left = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    right = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        left.alias("x")
        .join(
            right.alias("y"),
            (F.col("x.key") == F.col("y.key"))
            & (F.col("x.block") == F.col("y.block"))
            & (F.col("x.id") < F.col("y.id"))
            & (F.col("x.component") != F.col("y.component"))
            & _close("x", "y"),
        )
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the component of near-equal documents it belongs to.

    Two documents are linked when their sets of five-word shingles (letters A-Z
    lower-cased) have at least 75 % in common; a component holds what links
    connect.  Returns ``id_col, n_shingles, component_id, kept``; the document
    with a component's smallest id is kept.

    Equal sets are merged first.  Every bucket of a MinHash band then compares
    its members with one of them, its leader.  Buckets share leaders where they
    can, so a member of a large group is compared with few documents.  Buckets
    that still hold several components choose other leaders and go on.  What
    these leave is compared pair by pair, but never within a component, so
    groups of copies never meet as all pairs.

    Texts that are null or without words are linked with nothing.  A null id
    has a null component and is kept.  Rows repeating an id form one node with
    the links of all of them.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.select("id", _signature(F.col("text")).alias("s")).select("id", "s.*"), "signatures")
    known = signed.where("id IS NOT NULL AND n > 0")
    # Stored, so that a join with a frequent digest can be split.
    first = stored(known.groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    classes = stored(known.select("id", "digest").join(first, "digest").select("id", "first"), "classes")

    single = known.join(first.withColumnRenamed("first", "id"), ["digest", "id"], "left_semi")
    # A repeated row would only propose its pairs twice.
    keys = single.select("id", F.explode("bands").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    mixed = stored(keys.join(shared, "key").select("id", "key", F.col("id").alias("component")), "buckets")

    equal = classes.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    links, labels = equal, None
    for turn in range(LEADERS + 1):
        # First the same order of leaders in all buckets, then another one in each.
        rank = F.xxhash64("id") if turn == 0 else F.xxhash64("id", "key", F.lit(turn))
        pairs = _sifted(_led(mixed, rank), single) if turn < LEADERS else _across(mixed, single)
        found = stored(_confirmed(stored(pairs, "close"), texts), "confirmed")
        if turn == 0 or not found.isEmpty():
            links = stored(links.union(_thinned(found)), "links")
            labels = components(links)
            if turn < LEADERS:
                mixed = stored(_labelled(mixed, labels), "mixed")
    return signed.select("id", "n").join(labels, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component; all columns are kept."""
    dropped = near_copies(docs, id_col, text_col).where("NOT kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
