"""Single-check reports over driver-score records.

Records are the named, header-free rows of each score-file load; nothing is
trimmed.  Each report lists the records that fail one check with the raw
field text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.functions import checks as C
from roadrule.operators import score_feed as S
from roadrule.sources import tables as T


def score_lines(spark: SparkSession, base: str) -> DataFrame:
    return T.read_lines(spark, T.table_path(base, "score_lines"))


def records(spark: SparkSession, base: str) -> DataFrame:
    return S.score_records(score_lines(spark, base))


def record_failures(recs: DataFrame, column: str, check) -> DataFrame:
    """Records whose ``column`` fails ``check``, with that raw value."""
    return recs.where(~check(F.col(column))).select(*S.KEYS, F.col(column).alias("value"))


def check_required_range(spark: SparkSession, base: str) -> DataFrame:
    """Score periods missing or not an integer from 2 to 14."""
    return record_failures(records(spark, base), "score_period", lambda v: C.required_range(v, 2, 14))


def check_optional_range(spark: SparkSession, base: str) -> DataFrame:
    """Junction scores neither empty nor an integer from 0 to 100."""
    return record_failures(records(spark, base), "junction_score", lambda v: C.optional_range(v, 0, 100))


def check_recent_date(spark: SparkSession, base: str) -> DataFrame:
    """Start dates unreadable or more than 15 weeks before the load was audited."""
    return record_failures(records(spark, base), "start_date", lambda v: C.recent_date(v, F.to_utc_timestamp("loaded_at", F.current_timezone())))


def check_digits(spark: SparkSession, base: str) -> DataFrame:
    """Voucher ids holding anything but ASCII digits."""
    return record_failures(records(spark, base), "voucher_id", C.digits)


def check_alphanumeric(spark: SparkSession, base: str) -> DataFrame:
    """VINs holding anything but upper-case A-Z and digits."""
    return record_failures(records(spark, base), "vin", C.alphanumeric)


def check_voucher(spark: SparkSession, base: str) -> DataFrame:
    """Voucher ids that are not exactly 7 digits."""
    return record_failures(records(spark, base), "voucher_id", C.voucher)


def check_pair_membership(spark: SparkSession, base: str) -> DataFrame:
    """Enrolment flag not 0/1 or invalid-week count not 0/1."""
    recs = records(spark, base)
    ok = C.pair_membership("ig_enrolled", "invalid_weeks", (0, 1), (0, 1))
    return recs.where(~ok).select(*S.KEYS, "ig_enrolled", "invalid_weeks")


def check_range_and_equals(spark: SparkSession, base: str) -> DataFrame:
    """Valid weeks outside 2-12 or invalid weeks other than 0."""
    recs = records(spark, base)
    ok = C.range_and_equals("valid_weeks", "invalid_weeks", 2, 12, 0)
    return recs.where(~ok).select(*S.KEYS, "valid_weeks", "invalid_weeks")
