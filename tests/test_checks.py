"""Case tables for every value check: each value passes or fails as listed."""

import pytest
from pyspark.sql import functions as F

from roadrule.functions import checks as C
from roadrule.operators import rules as R

AS_OF = "2018-06-15 00:00:00"


def _as_of():
    return F.lit(AS_OF).cast("timestamp_ntz")


def _rule(kind, v1="", v2="", op=""):
    return R.Rule(1, 1, "", "", "d", "f", op, v1, v2, kind, "High")


CASES = [
    (lambda c: C.max_length(c, 3), ["", "abc"], ["abcd", "abc "]),
    (lambda c: R.rule_pass(_rule("VALIDLENGTH", "junk"), c, _as_of()), [], ["", "a"]),
    (C.not_blank, ["a", " a "], ["", " ", "\t"]),
    (lambda c: R.rule_pass(_rule("BETWEEN_INT", "0", "360"), c, _as_of()),
     ["0", "360", "+7", "007"], ["-1", "361", "", " 7", "1.5", "1e2"]),
    (lambda c: R.rule_pass(_rule("BETWEEN_INT", "-1000", "1000"), c, _as_of()),
     ["", "junk"], ["1001", "99999999999999999999"]),
    (lambda c: R.rule_pass(_rule("BETWEEN_FL", "-90", "90"), c, _as_of()),
     ["90", " 1.5 ", "1e1", "1d"], ["90.01", "", "NaN", "Infinity"]),
    (lambda c: R.rule_pass(_rule("COMPARATOR_STRING", "IMEI"), c, _as_of()), ["imei", "IMEI"], ["IMEI ", ""]),
    (lambda c: R.rule_pass(_rule("COMPARATOR_NUM", "5", op="<"), c, _as_of()), ["4", "", "9.5"], ["5"]),
    (lambda c: R.rule_pass(_rule("COMPARATOR_NUM", "junk", op="!="), c, _as_of()), ["0", "junk"], ["-999"]),
    (lambda c: R.rule_pass(_rule("COMPARATOR_NUM", "5", op=" <= "), c, _as_of()), ["5", "-5"], ["6"]),
    (lambda c: R.rule_pass(_rule("COMPARATOR_NUM", "5", op="=>"), c, _as_of()), [], ["5", ""]),
    (C.start_format, ["2018-06-10-08-00-00", "2018-13-45-99-0-0x"], ["2018-06-10", "2018-06-10 08:00:00", ""]),
    (lambda c: C.timestamp_range(c, _as_of()),
     ["2017-11-16 02:16:45.000", "2018-06-10 00:34:04.000"],
     ["2012-11-16 02:16:45.000", "2019-11-16 02:16:45.000", "2019-11-16"]),
    (lambda c: C.timestamp_range(c, _as_of()),
     ["2018-02-30 00:00:00.000", "2012-12-31 23:59:00.500", "2018-1-1 0:0:0.0Z"],
     ["2013-01-01 00:00:45.000", "2018-06-15 00:00:00.000", "2018-01-01 00:00:00", "",
      "2018-01-01 00:00:00.99999999999"]),
    (C.vin, ["TESTVIN0000000001", " TESTVIN0000000001 "], ["testvin0000000001", "TESTVIN1", ""]),
    (C.imei, ["000000000000001", " 000000000000001"], ["00000000000001", "00000000000000A", ""]),
    (lambda c: C.required_range(c, 0, 100), ["0", "100", "+5"], ["", "-1", "101", "50.5", " 5"]),
    (lambda c: C.optional_range(c, 0, 100), ["", "100"], [" ", "101"]),
    (lambda c: C.recent_date(c, _as_of()),
     ["03/02/2018 00:00:00", "3/2/2018", "01/01/2030", ""], ["03/01/2018 23:59:59", "04/03/18", "junk", "02/30/2018"]),
    (C.date_format, ["2018-06-10", " 2018-06-10 ", "2024-01-05\r"], ["06/10/2018", "", "2024-02-30", "2024/01/05"]),
    (C.digits, ["", "007"], ["-1", "1.0", "007 "]),
    (C.alphanumeric, ["", "AB12"], ["ab12", "A-1", "A 1"]),
    (C.integer, ["-1", "+1", "123456789012345678901234567890123456789012"], ["", "1.0", " 5"]),
    (C.voucher, ["0000001"], ["00000001", ""]),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_check_cases(spark, case):
    check, passes, fails = CASES[case]
    values = [(v, True) for v in passes] + [(v, False) for v in fails]
    df = spark.createDataFrame(values, "value string, expected boolean")
    got = df.select("value", "expected", check(F.col("value")).alias("ok")).collect()
    for row in got:
        assert row.ok is row.expected, (row.value, row.ok)


def test_null_reads_as_empty(spark):
    # A NULL value behaves as '' and never yields a NULL verdict.
    df = spark.createDataFrame([(None,)], "value string")
    row = df.select(
        C.not_blank("value").alias("a"), C.max_length("value", 0).alias("b"), C.int_range("value", -1000, 0).alias("c")
    ).first()
    assert (row.a, row.b, row.c) == (False, True, True)


def test_pair_checks(spark):
    df = spark.createDataFrame(
        [("1", "3", True), ("2", "4", True), ("1", "5", False), ("9", "3", False), ("", "3", False)],
        "p string, q string, expected boolean",
    )
    got = df.select("expected", C.pair_membership("p", "q", (1, 2), (3, 4)).alias("ok")).collect()
    assert all(r.ok is r.expected for r in got)
    df2 = spark.createDataFrame(
        [("1", "0", True), ("5", "0", True), ("3", "1", False), ("6", "0", False), ("x", "0", False)],
        "p string, q string, expected boolean",
    )
    got2 = df2.select("expected", C.range_and_equals("p", "q", 1, 5, 0).alias("ok")).collect()
    assert all(r.ok is r.expected for r in got2)


def test_long_integers_compare_exactly(spark):
    big = "9" * 45
    df = spark.createDataFrame([(big,), ("-" + big,), ("0" * 50 + "7",)], "value string")
    got = [r.ok for r in df.select(C.int_range("value", 0, 10**40).alias("ok")).collect()]
    assert got == [False, False, True]
    huge_bound = 10**50
    got2 = [r.ok for r in df.select(C.int_range("value", -huge_bound, huge_bound).alias("ok")).collect()]
    assert got2 == [True, True, True]
