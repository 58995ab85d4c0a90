"""Importance resampling: draws the documents whose word pairs look most like those of a target corpus."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrule.llm.packed_text import utf8
from roadrule.operators.sequence import number_within_groups
from roadrule.session import stored

BUCKETS = 10_000
MAX_WORDS = 2
MIN_WORDS = 20
# Lower-cases A-Z and blanks every ASCII character that is no letter or digit.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: str | None) -> tuple[int, list[int]]:
    """The number of words of a text, and the hash of each run of 1 to ``MAX_WORDS`` words.

    A run's hash goes on from that of the run one word shorter, so no run is
    ever put together.
    """
    words = utf8(text).translate(WORD_BYTES).split()
    hashes = list(map(crc32, words))
    found, following = hashes[:], [b" " + w for w in words]
    for size in range(1, MAX_WORDS):
        hashes = list(map(crc32, following[size:], hashes))
        found += hashes
    return len(words), found


def feature_counts(texts: DataFrame, text_col: str = "text") -> list[int]:
    """How many features of all texts fall into each bucket.

    Each task sends one row for each bucket that it fills, so what travels
    depends on the number of buckets, not on that of texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update((np.array(features(text)[1], np.int64) % BUCKETS).tolist())
        yield pd.DataFrame({"bucket": counts.keys(), "n": counts.values()}, dtype="int64")

    counted = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
    totals = dict(map(tuple, counted.groupBy("bucket").agg(F.sum("n")).collect()))
    return [totals.get(b, 0) for b in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """1,000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    all_corpus, all_target = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)],
        np.int64,
    )


def _weighed(text: Column, gains: np.ndarray) -> Column:
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                n_words, found = features(text)
                total = int(gains[np.array(found, np.int64) % BUCKETS].sum())
                rows.append((n_words, len(found), total // max(1, len(found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh(text)


def _noise(id_text: Column, seed: int) -> Column:
    """1,000 times a Gumbel variable that depends on the id and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_text).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2**32)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the documents, preferring those that look like ``target``.

    Features are single words and pairs of neighbours, hashed into buckets.  A
    document's weight is the mean gain of its features: how much more frequent
    their buckets are in the target than in all documents.  Adding Gumbel noise
    and taking the highest scores draws without replacement in proportion to
    the weights.  The noise follows from id and ``seed``, so reruns agree.

    Returns ``id_col, n_features, weight, score, rank`` for every document;
    ``rank`` counts from 1 and is null for those not drawn.  Documents of fewer
    than 20 words are never drawn, which covers null and empty texts; these
    weigh 0.  Equal scores go to the smaller id, null last.  Rows repeating an
    id are drawn one by one.  Other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs, text_col), feature_counts(target, target_text_col))
    weighed = docs.select(F.col(id_col).alias("id"), _weighed(F.col(text_col), gains).alias("w")).select("id", "w.*")
    noise = _noise(F.coalesce(F.col("id").cast("string"), F.lit("")), seed)
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "weights")
    drawn = scored.where(F.col("n_words") >= MIN_WORDS).count() * percent // 100
    ranked = number_within_groups(
        scored.withColumn("short", F.col("n_words") < MIN_WORDS),
        [],
        ["short", F.desc("score"), F.asc_nulls_last("id")],
        "place",
    )
    return ranked.select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(F.col("place") <= drawn, F.col("place")).alias("rank"),
    )
