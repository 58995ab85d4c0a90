"""The generated code of line scoring stays short enough for the JVM to compile, and its quick readers stay exact."""

import re

import pytest
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators import routing as RT
from roadrule.operators import rules as R
from test_properties import RULES

# The JVM interprets longer methods for as long as they run.
JIT_LIMIT = 8000
# Made up for the test: whole numbers with padding, signs, letters and more digits than 64 bits hold.
INTEGERS = ["", "5", "+5", "-5", "-0", "007", " 5", "5 ", "5\r", "\x7f5", "5\x7f", "\x855", "5\x85", "1.5", "5.", "1e3", "0x1F", "5L",
            "+", "-", "--5", "5-", "1-2", "/5", "٣", "0" * 40 + "5", str(2**31), str(-(2**31)), str(2**63 - 1), str(2**63), str(-(2**63)), "9" * 45, "-" + "9" * 45]
# Made up for the test: decimals that a cast alone would read otherwise.
DECIMALS = {"1.5": 1.5, "\x01 1.5\r": 1.5, "1.": 1.0, ".5e3": 500.0, "1d": 1.0, "2.5F": 2.5, "-Infinity": float("-inf"),
            "": None, ".": None, "inf": None, "nan": None, "NaNd": None, "0x1p3": None, "1 5": None, "1.5dd": None}


def _longest_method(spark, df) -> int:
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    code = debug.codegenString(df._jdf.queryExecution().executedPlan())
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@pytest.mark.parametrize("copies", [1, 2])
def test_scoring_code_is_compiled(spark, copies):
    lines = spark.range(1).selectExpr(
        "id AS file_id", "1 AS line_no", "timestamp'2024-01-01' AS loaded_at", "cast(id AS string) AS line"
    )
    usual = [r for r in RULES if len(r.value_two) < 20]
    scored = RT.score_journeys(lines, usual * copies, RT.as_of_literal("2024-04-01 00:00:00"))
    assert _longest_method(spark, scored) < JIT_LIMIT


def test_integers_are_read_exactly(spark):
    df = spark.createDataFrame([(x,) for x in INTEGERS], "x string").withColumn("i", V.clamped_int("x"))
    bounds = [0, 5, -5, 2**63 - 2, 2**63 - 1, -(2**63), 10**44]
    checks = [V.compare_clamped("i", "x", op, b, -999).alias(f"{op} {b}") for op in V.COMPARE_OPERATORS for b in bounds]
    for row in df.select("x", V.int32("x").alias("int32"), *checks).collect():
        value = V.parse_int(row.x)
        assert row["int32"] == V.parse_int32(row.x), repr(row.x)
        for op in V.COMPARE_OPERATORS:
            for b in bounds:
                expected = V._OPS[op](V._py_cmp(-999 if value is None else value, b))
                assert row[f"{op} {b}"] == expected, (row.x, op, b)


def test_decimals_are_read_exactly(spark):
    df = spark.createDataFrame([(x,) for x in DECIMALS], "x string").select("x", V.dbl(F.col("x")).alias("d"))
    assert {r.x: r.d for r in df.collect()} == DECIMALS
