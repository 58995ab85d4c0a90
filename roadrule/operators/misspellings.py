"""Identifiers that are one typing error away from a known one."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["kind", "value", "known_value"]


def _variants(text: str) -> Column:
    """A text and what is left of it without any one of its characters.

    Two texts that differ by one character added, dropped or replaced, or by
    two neighbours swapped, have one of these in common.
    """
    shorter = F.expr(f"transform(sequence(1, length({text})), i -> concat(substring({text}, 1, i - 1), substring({text}, i + 1)))")
    return F.array_distinct(F.concat(F.array(text), shorter))


def _swapped(a: str, b: str) -> Column:
    """Whether ``b`` is ``a`` with two neighbours swapped."""
    return F.expr(
        f"""length({a}) = length({b}) AND length({a}) > 1 AND exists(sequence(1, greatest(length({a}) - 1, 1)), i ->
            concat(substring({a}, 1, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)) = {b})"""
    )


def misspellings(seen: DataFrame, known: DataFrame) -> DataFrame:
    """Unknown values of ``seen`` with each known value at most one edit away, ignoring the case of A-Z.

    ``seen`` holds ``kind, value, other, lines``: how many lines have a value
    beside an identifier of the other kind.  ``known`` holds ``kind,
    known_value, other``.  Returns ``kind, value, known_value, distance, lines,
    paired_lines``; the latter counts lines whose other identifier is known to
    stand beside the known value.

    Candidates come from an index of texts with one character left out, so no
    two lists are compared in full.  Each value meets it once, however many
    lines it is on.
    """
    names = known.select("kind", "known_value").distinct()
    sizes = names.groupBy("kind").agg(F.min(F.length("known_value")).alias("low"), F.max(F.length("known_value")).alias("high"))
    suspects = (
        seen.where("value != ''")
        .groupBy("kind", "value")
        .agg(F.sum("lines").alias("lines"))
        .join(names.withColumnRenamed("known_value", "value"), ["kind", "value"], "left_anti")
        .join(sizes, "kind")
        # An edit changes the length by one at most.
        .where(F.length("value").between(F.col("low") - 1, F.col("high") + 1))
    )

    def indexed(df: DataFrame, column: str, folded: str) -> DataFrame:
        upper = df.withColumn(folded, F.translate(column, ascii_lowercase, ascii_uppercase))
        return upper.withColumn("variant", F.explode(_variants(folded)))

    near = (
        indexed(suspects.select("kind", "value", "lines"), "value", "a")
        .join(indexed(names, "known_value", "b"), ["kind", "variant"])
        .drop("variant")
        .distinct()
        .where((F.levenshtein("a", "b") <= 1) | _swapped("a", "b"))
        .select(*KEY, F.when(F.col("a") == F.col("b"), 0).otherwise(1).alias("distance"), "lines")
    )
    beside = seen.where("other != ''").select("kind", "value", "other", F.col("lines").alias("beside"))
    paired = (
        near.select(*KEY)
        .join(beside, ["kind", "value"])
        .join(known.distinct(), ["kind", "known_value", "other"], "left_semi")
        .groupBy(*KEY)
        .agg(F.sum("beside").alias("paired_lines"))
    )
    return near.join(paired, KEY, "left").select(
        *KEY, "distance", "lines", F.coalesce("paired_lines", F.lit(0)).alias("paired_lines")
    )
