"""Value checks.

Each function returns the **pass** condition of one check as a Boolean
``Column`` that is never NULL, so a failed check can never be mistaken for a
pass.  Values are the raw field text; NULL reads as ''.  Parameters are
driver-side values (rule slots, fixed bounds) and become literals.

The ten kinds that stored rules can name are listed in ``RULE_KINDS``; the
others serve the score-feed suite and ad-hoc profiling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrule.functions import values as V

# Lower bound of the point-timestamp window (exclusive).
TIMESTAMP_FLOOR = "2013-01-01 00:00:00"
# How far back a score record's start date may lie: 15 weeks.
RECENT_DATE_DAYS = 105

# Stand-ins for unreadable text, as the rule kinds define them.
RANGE_VALUE_STANDIN = -999
RANGE_BOUND_STANDIN = -1
COMPARE_VALUE_STANDIN = -1
COMPARE_TARGET_STANDIN = -999


def _t(c: Column | str) -> Column:
    return V.text(V.col_of(c))


def max_length(c: Column | str, limit: int) -> Column:
    """At most ``limit`` characters (code points), untrimmed."""
    return F.length(_t(c)) <= F.lit(limit)


def not_blank(c: Column | str) -> Column:
    """The trimmed value is not empty."""
    return V.jtrim(_t(c)) != F.lit("")


def int_range(c: Column | str, lo: int, hi: int, unreadable: int | None = RANGE_VALUE_STANDIN) -> Column:
    """Inclusive integer range; unreadable text stands for ``unreadable``."""
    return V.int_between(_t(c), lo, hi, unreadable)


def float_range(c: Column | str, lo: float, hi: float, unreadable: float = float(RANGE_VALUE_STANDIN)) -> Column:
    """Inclusive range on the trimmed decimal value; NaN fails."""
    return V.double_between(_t(c), lo, hi, unreadable)


def string_equals(c: Column | str, target: str) -> Column:
    """Equal to ``target`` ignoring letter case, untrimmed."""
    return F.lower(_t(c)) == F.lit(target.lower())


def int_compare(c: Column | str, op: str, target: int) -> Column:
    """``value <op> target``; unreadable values count as -1, unknown operators fail."""
    if op not in V.COMPARE_OPERATORS:
        return F.lit(False)
    return V.int_compare(_t(c), op, target, COMPARE_VALUE_STANDIN)


def start_format(c: Column | str) -> Column:
    """Trimmed value begins with digits and five '-digits' groups."""
    return F.coalesce(V.jtrim(_t(c)).rlike(r"\A[0-9]+(-[0-9]+){5}"), F.lit(False))


def seconds_in_window(seconds: Column, as_of: Column) -> Column:
    """Naive seconds strictly after 2013-01-01 and strictly before ``as_of``."""
    floor = V.naive_seconds(F.lit(TIMESTAMP_FLOOR).cast("timestamp_ntz"))
    cut = V.naive_seconds(as_of.cast("timestamp_ntz"))
    return F.coalesce((seconds > floor) & (seconds < cut), F.lit(False))


def timestamp_range(c: Column | str, as_of: Column) -> Column:
    """Lenient point timestamp strictly after 2013-01-01 and strictly before ``as_of``."""
    return seconds_in_window(V.lenient_seconds(_t(c)), as_of)


def vin(c: Column | str) -> Column:
    """Trimmed value is 17 upper-case letters or digits."""
    return F.coalesce(V.jtrim(_t(c)).rlike(r"\A[A-Z0-9]{17}\z"), F.lit(False))


def imei(c: Column | str, trimmed: bool = True) -> Column:
    """Exactly 15 ASCII digits (after trimming unless ``trimmed`` is False)."""
    x = V.jtrim(_t(c)) if trimmed else _t(c)
    return F.coalesce(x.rlike(r"\A[0-9]{15}\z"), F.lit(False))


def required_range(c: Column | str, lo: int, hi: int) -> Column:
    """An integer within [lo, hi]; empty, text and decimals fail."""
    return V.int_between(_t(c), lo, hi, None)


def optional_range(c: Column | str, lo: int, hi: int) -> Column:
    """Exactly '' or an integer within [lo, hi]."""
    x = _t(c)
    return (x == F.lit("")) | V.int_between(x, lo, hi, None)


def recent_date(c: Column | str, as_of: Column) -> Column:
    """'' or an M/d/yyyy date (before the first space) at most 15 weeks before ``as_of``."""
    x = _t(c)
    d = V.month_day_year_date(x)
    floor = F.date_sub(F.to_date(as_of), RECENT_DATE_DAYS)
    return (x == F.lit("")) | F.coalesce(d >= floor, F.lit(False))


def date_format(c: Column | str) -> Column:
    """Trimmed value is a real calendar date written yyyy-MM-dd."""
    return V.iso_date(_t(c)).isNotNull()


def digits(c: Column | str) -> Column:
    """ASCII digits only; '' passes."""
    return F.coalesce(_t(c).rlike(r"\A[0-9]*\z"), F.lit(False))


def alphanumeric(c: Column | str) -> Column:
    """Upper-case A-Z and 0-9 only; '' passes."""
    return F.coalesce(_t(c).rlike(r"\A[A-Z0-9]*\z"), F.lit(False))


def integer(c: Column | str) -> Column:
    """An optionally signed run of ASCII digits of any length."""
    return V.is_int_text(_t(c))


def voucher(c: Column | str) -> Column:
    """Exactly 7 ASCII digits."""
    return F.coalesce(_t(c).rlike(r"\A[0-9]{7}\z"), F.lit(False))


def pair_membership(p: Column | str, q: Column | str, p_values: tuple[int, int], q_values: tuple[int, int]) -> Column:
    """32-bit integers p in ``p_values`` and q in ``q_values``; unreadable fails."""
    pi, qi = V.int32(_t(p)), V.int32(_t(q))
    return F.coalesce(pi.isin(*p_values) & qi.isin(*q_values), F.lit(False))


def range_and_equals(p: Column | str, q: Column | str, lo: int, hi: int, target: int) -> Column:
    """32-bit integer p within [lo, hi] and q equal to ``target``; unreadable fails."""
    pi, qi = V.int32(_t(p)), V.int32(_t(q))
    return F.coalesce(pi.between(lo, hi) & (qi == F.lit(target)), F.lit(False))


# The rule kinds a stored rule can name in its rule_type slot (upper-cased).
RULE_KINDS = (
    "VALIDLENGTH",
    "ISBLANK",
    "BETWEEN_INT",
    "BETWEEN_FL",
    "COMPARATOR_STRING",
    "COMPARATOR_NUM",
    "JOURNEYDATEFORMAT",
    "TIMESTAMPFORMAT",
    "VALIDVIN",
    "VALIDIMEI",
)
