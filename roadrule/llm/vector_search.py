"""Exact search for the vectors with the greatest inner products."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
# Larger whole numbers count as this one, so that scores fit 64 bits.
LIMIT = 2**25
# Vectors that one task holds at once.
QUERIES, CANDIDATES = 8_192, 65_536
# Scores kept in one dense array; it should fit a core's fastest cache.
DENSE = 8_192


def whole_numbers(vector: Column) -> Column:
    """``floor(256 * x)`` of each component; null for vectors with null or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), SCALE * x.cast("double")))))
    return F.when(usable, scaled.cast("array<int>"))


def _postings(vectors: list[np.ndarray], kind: type) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each component the vectors in which it is not 0, and its values there."""
    sizes = np.array([len(v) for v in vectors])
    values = np.concatenate(vectors).astype(kind)
    owners = np.repeat(np.arange(len(vectors)), sizes)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(terms[values != 0], kind="stable")
    owners, terms, values = (x[values != 0][order] for x in (owners, terms, values))
    cuts = np.searchsorted(terms, np.arange(sizes.max() + 1))
    found = [(owners[a:b], values[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [(slice(None) if len(o) == len(vectors) else o, v) for o, v in found]


def _highest(scores: np.ndarray, k: int, lowest: int) -> np.ndarray:
    """Places of the ``k`` highest scores above ``lowest``; of equal ones the first."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        places = np.concatenate([above, equal[: k - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[scores[places] > lowest]


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Finds for each query of a block the best of a block of candidates.

    Term at a time: each component of a query that is not 0 adds its products
    to the scores of the candidates on the component's list.
    """

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        parts = []
        candidates = candidates.sort_values("id", kind="stable")
        most = [max((int(np.abs(v).max(initial=0)) for v in side["vector"]), default=0) for side in (queries, candidates)]
        longest = max(map(len, queries["vector"]), default=0)
        kind = np.int32 if most[0] * most[1] * longest < 2**31 - 1 else np.int64
        lowest = np.iinfo(kind).min
        for at in range(0, len(candidates) if len(queries) else 0, DENSE):
            block = candidates[at : at + DENSE]
            ids = block["id"].to_numpy()
            postings = _postings(block["vector"].tolist(), kind)
            for query, vector in zip(queries["id"], queries["vector"]):
                scores = np.zeros(len(ids), kind)
                for weight, (places, values) in zip(vector.astype(kind), postings):
                    if weight:
                        scores[places] += weight * values
                scores[np.searchsorted(ids, query) : np.searchsorted(ids, query, "right")] = lowest
                best = _highest(scores, k, lowest)
                parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best].astype(np.int64)}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def top_matches(
    queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query the ``k`` candidates with the greatest inner products, by exhaustive search.

    Components are turned to ``floor(256 * x)`` first, so scores are whole
    numbers.  Returns ``query_id, rank, vec_id, score``; equal scores go to the
    smaller id, and a query with fewer candidates returns them all.

    Both tables are dealt into blocks of bounded size by a hash of their ids,
    and each task searches one block of candidates for one block of queries.
    Only its best ``k`` for each query go on to be merged.

    A query never meets candidates with its own id.  Rows without an id and
    vectors that are null or hold null or non-finite components take no part.
    Vectors may differ in length; components that one lacks count as 0.
    Repeated candidates all count.  Of query rows that share an id, the one
    with the least vector is asked.  Other columns are ignored.
    """

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("vector"))
        return rows.where("id IS NOT NULL AND vector IS NOT NULL")

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    held = usable(candidates)
    query_blocks = max(1, math.ceil(asked.count() / QUERIES))
    slots = queries.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(held.count() / CANDIDATES), math.ceil(slots / query_blocks))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for each block of the other table."""
        block = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")
        return rows.select("*", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    id_type = candidates.schema[id_col].dataType.simpleString()
    found = (
        dealt(asked, "q", query_blocks, "c", blocks)
        .groupBy("q", "c")
        .cogroup(dealt(held, "c", blocks, "q", query_blocks).groupBy("q", "c"))
        .applyInPandas(
            lambda left, right: _searcher(k)(left, right), f"query_id {id_type}, vec_id {id_type}, score long"
        )
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
