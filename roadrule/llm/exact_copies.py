"""Exact duplicates: documents whose texts are equal but for white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal when they are identical without white space; a null text
    counts as empty.  Of each group the longest original text stays, then the
    smallest id.  Returns ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are grouped by a 128-bit content hash and, within a hash, by their
    bytes, so texts that merely share a hash stay apart.  Both groupings
    combine copies before the shuffle, so a group may hold any share of rows.

    Rows repeating an id are all counted and get the same answer.  A null id
    stays only where its whole group has none.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("length"),
        F.translate(text, WHITE_SPACE, "").alias("content"),
    ).withColumn("hash", content_hash(F.col("content")))
    digest = F.unhex(F.sha2("content", 256)).alias("digest")

    # Keys of this grouping hold the text itself: equal hash and equal bytes.
    texts = rows.groupBy("hash", "content", "length").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    best = F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id"))
    groups = (
        texts.select("hash", digest, "length", "n", "id")
        .groupBy("hash", "digest")
        .agg(F.sum("n").alias("group_size"), best["id"].alias("keep_id"))
    )
    return (
        rows.select("id", "hash", digest)
        .join(groups, ["hash", "digest"])
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of ``exact_copies``; all columns are kept.

    Of rows that repeat both id and text one stays.  Rows that share an id but
    not a text are judged apart.
    """
    content = F.translate(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, "")
    key = F.struct(F.col(id_col).alias("id"), F.lower(F.sha2(content, 256)).alias("text"))
    kept = exact_copies(docs, id_col, text_col).where("kept").select(F.struct(id_col, "text_sha256").alias("_kept"))
    once = docs.withColumn("_kept", key).dropDuplicates(["_kept"])
    return once.join(kept, "_kept", "left_semi").select(*docs.columns)
