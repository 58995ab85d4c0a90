"""Repair of journey lines that miss one field or hold one comma too many.

Every place for the fault is tried.  Fields before it keep their position and
those behind it move by one, so each field is tested in two positions only and
sums of these tests judge all 25 repairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrule.functions import checks as C
from roadrule.functions import values as V
from roadrule.operators import journey as J

REPAIRED, AMBIGUOUS = "repaired", "ambiguous"


def _within(x: Column, limit: int) -> Column:
    value = V.dbl(x)
    return (x == "") | (~F.isnan(value) & value.between(-limit, limit))


# What the field at a position must look like; the others take any text.
FIELD_TESTS = {
    1: lambda x: V.point_time(x).isNotNull(),
    2: lambda x: _within(x, 90),
    3: lambda x: _within(x, 180),
    **dict.fromkeys(range(4, 15), lambda x: (x == "") | V.is_int_text(x)),
    **dict.fromkeys((16, 17), lambda x: x.rlike(r"\A[0-9]+\z")),
    18: C.start_format,
    19: C.imei,
    20: C.vin,
    21: lambda x: C.string_equals(x, "IMEI"),
    22: lambda x: C.string_equals(x, "VIN"),
    23: C.not_blank,
    24: C.date_format,
}


def _failures(values: Column) -> Column:
    """For each position, 1 if its value fails the position's test, else 0."""
    return F.array(*[
        F.when(F.coalesce(FIELD_TESTS[i](values[i]), F.lit(False)), 0).otherwise(1) if i in FIELD_TESTS else F.lit(0)
        for i in range(J.WIDTH)
    ])


def repair_lines(lines: DataFrame) -> DataFrame:
    """The best repair of every line with 24 or 26 fields.

    A line of 24 gains an empty field at any place.  Of one of 26, two
    neighbours become one field, which keeps their comma if both hold text and
    it passes no fewer tests with it.  The repair that fails the fewest tests
    wins; if several do and differ, the line is ambiguous.  A carriage return
    at the end of a line is dropped.

    Output: the line keys, ``line``, ``outcome``, ``failed_tests`` and
    ``fields``, which for ambiguous lines holds one of the best repairs.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    width = J.line_width()
    split = lines.where(width.isin(J.WIDTH - 1, J.WIDTH + 1)).select(
        *J.KEYS, "line", (width < J.WIDTH).alias("short"), F.split(text, ",", -1).alias("f")
    )
    short = F.col("short")

    def own(i: int) -> Column:
        return F.coalesce(F.get("f", i), F.lit(""))

    def moved(i: int) -> Column:
        return F.coalesce(F.when(short, F.get("f", i - 1) if i else F.lit("")).otherwise(F.get("f", i + 1)), F.lit(""))

    both = [F.when(short, "").otherwise(F.concat(own(i), own(i + 1))) for i in range(J.WIDTH)]
    with_comma = [
        F.when(~short & (own(i) != "") & (own(i + 1) != ""), F.concat_ws(",", own(i), own(i + 1))).otherwise(both[i])
        for i in range(J.WIDTH)
    ]
    here, there = F.array(*map(own, range(J.WIDTH))), F.array(*map(moved, range(J.WIDTH)))
    tried = split.select("*", F.array(here, there, F.array(*both), F.array(*with_comma)).alias("tried"))
    # One set of tests, applied to four lists of values.
    tested = tried.withColumn("failed", F.transform("tried", _failures)).select(
        "*",
        *[F.get("tried", i).alias(name) for i, name in ((2, "plain"), (3, "comma"))],
        *[F.get("failed", i).alias(name) for i, name in enumerate(("before", "behind", "plain_fails", "comma_fails"))],
    )
    # Lambda variables and columns are plain SQL here; k counts places from 0.
    places = f"sequence(0, {J.WIDTH - 1})"
    judged = tested.select(
        "*",
        F.expr(f"transform({places}, k -> if(comma_fails[k] <= plain_fails[k], comma[k], plain[k]))").alias("joined"),
        F.expr(
            f"""transform({places}, k -> aggregate(slice(before, 1, k), 0, (a, x) -> a + x)
                + least(comma_fails[k], plain_fails[k])
                + aggregate(slice(behind, k + 2, {J.WIDTH}), 0, (a, x) -> a + x))"""
        ).alias("fails"),
    ).withColumn("failed_tests", F.array_min("fails"))
    best = judged.withColumn(
        "best",
        F.expr(
            f"""array_distinct(transform(filter({places}, k -> fails[k] = failed_tests), k ->
                concat(slice(f, 1, k), array(joined[k]), slice(f, k + if(short, 1, 3), {J.WIDTH}))))"""
        ),
    )
    return best.select(
        *J.KEYS, "line",
        F.when(F.size("best") == 1, REPAIRED).otherwise(AMBIGUOUS).alias("outcome"),
        "failed_tests",
        F.get("best", 0).alias("fields"),
    )
