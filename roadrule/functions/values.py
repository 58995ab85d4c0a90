"""Readers for untyped feed text.

Feed fields arrive as text and are read with fixed, deliberately narrow
grammars so that the same text always gives the same value, whatever the
locale or the JVM.  Every helper returns a Spark ``Column`` built from
built-in expressions only, so the work stays inside whole-stage codegen.

Parameters that come from rules (bounds, limits, targets) are known when a
plan is built; the ``parse_*`` functions read them on the driver with the
same grammar, which keeps them literals in the plan.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: every code point up to and including U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

INT_PATTERN = r"\A[+-]?[0-9]+\z"
_INT_RE = re.compile(r"\A[+-]?[0-9]+\Z")
# A decimal number: sign, digits with an optional point, optional exponent and
# an optional trailing d/D/f/F; NaN and Infinity are numbers too.
_DECIMAL = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity)"
_DECIMAL_RE = re.compile(r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)\Z")

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
_DEC_DIGITS = 38


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded(pattern: str) -> str:
    """A pattern for the whole text that, without trimming it first, matches where the trimmed one fits ``pattern``."""
    return rf"\A[\x00-\x20]*{pattern}[\x00-\x20]*\z"


def jtrim(c: Column | str) -> Column:
    """Remove every character up to U+0020 from both ends."""
    return F.btrim(col_of(c), F.lit(TRIM_CHARS))


def text(c: Column | str) -> Column:
    """A field as checks see it: NULL reads as ''."""
    return F.coalesce(col_of(c), F.lit(""))


# --------------------------------------------------------------------------
# Integers
# --------------------------------------------------------------------------

def is_int_text(c: Column | str) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return F.coalesce(col_of(c).rlike(INT_PATTERN), F.lit(False))


def int32(c: Column | str) -> Column:
    """32-bit integer of an optionally signed digit run, else NULL."""
    x = col_of(c)
    return F.when(is_int_text(x), x.try_cast("int"))


def parse_int(s: str | None) -> int | None:
    """Driver-side twin of the integer grammar, of any length."""
    if s is None or not _INT_RE.match(s):
        return None
    return int(s)


def parse_int32(s: str | None) -> int | None:
    v = parse_int(s)
    if v is None or v < INT32_MIN or v > INT32_MAX:
        return None
    return v


def _magnitude(x: Column) -> Column:
    """Digits of an integer text without sign and leading zeros ('0' for zero)."""
    return F.regexp_replace(F.regexp_replace(x, r"\A[+-]", ""), r"\A0+(?=[0-9])", "")


def _py_cmp(a: int, b: int) -> int:
    return (a > b) - (a < b)


_OPS = {
    "=": lambda c: c == 0,
    "!=": lambda c: c != 0,
    "<": lambda c: c < 0,
    "<=": lambda c: c <= 0,
    ">": lambda c: c > 0,
    ">=": lambda c: c >= 0,
}

COMPARE_OPERATORS = tuple(_OPS)


def apply_op(a: Column, op: str, b: Column | object) -> Column:
    """``a <op> b`` for one of the six comparison operators."""
    if op == "=":
        return a == b
    if op == "!=":
        return a != b
    if op == "<":
        return a < b
    if op == "<=":
        return a <= b
    if op == ">":
        return a > b
    return a >= b


def _col_cmp(cmp: Column, op: str) -> Column:
    return apply_op(cmp, op, F.lit(0))


def int_value(c: Column | str) -> Column:
    """BIGINT of an integer text, NULL when unreadable or beyond 64 bits."""
    x = col_of(c)
    return F.when(is_int_text(x), x.try_cast("bigint"))


_LONG_LIMIT = 2**63


def clamped_int(c: Column | str) -> Column:
    """BIGINT nearest to an integer text of any length, NULL when unreadable; compare it with ``compare_clamped``."""
    x = col_of(c)
    nearest = F.when(x.startswith("-"), F.lit(-_LONG_LIMIT)).otherwise(F.lit(_LONG_LIMIT - 1))
    return F.when(is_int_text(x), F.coalesce(x.try_cast("bigint"), nearest))


def compare_clamped(value: str, raw: str, op: str, bound: int, unreadable: int) -> Column:
    """``int_compare`` of the text column ``raw`` whose ``clamped_int`` is the column ``value``.

    Clamping moves no value past a bound inside the 64-bit range; other bounds
    are compared with the text itself.
    """
    if not -_LONG_LIMIT < bound < _LONG_LIMIT - 1:
        return int_compare(raw, op, bound, unreadable)
    # One SQL text is built quicker than a column for each operator, which counts where there are many rules.
    return F.expr(f"coalesce(`{value}`, CAST({int(unreadable)} AS BIGINT)) {_SQL_OPS[op]} CAST({int(bound)} AS BIGINT)")


def compare_parsed(valid: Column, value: Column, raw: Column, op: str, bound: int, unreadable: int | None) -> Column:
    """``value <op> bound`` for a parsed integer text; see ``int_compare``.

    ``valid`` says the text is an integer and ``value`` is its BIGINT (NULL
    past 64 bits).  Longer integers are compared as DECIMAL(38,0), and past
    38 digits only their sign matters against a shorter bound.
    """
    if unreadable is None:
        fallback = F.lit(False)
    else:
        fallback = F.lit(_OPS[op](_py_cmp(unreadable, bound)))
    if abs(bound) >= 10**_DEC_DIGITS:
        return F.when(~valid, fallback).otherwise(_magnitude_compare(raw, op, bound))
    if -_LONG_LIMIT <= bound < _LONG_LIMIT:
        fast = apply_op(value, op, F.lit(bound))
    else:
        # Every 64-bit value lies on the near side of a bound this large.
        fast = F.lit(_OPS[op](-1 if bound > 0 else 1))
    wide = raw.try_cast(f"decimal({_DEC_DIGITS},0)")
    beyond = F.when(raw.startswith("-"), F.lit(_OPS[op](-1))).otherwise(F.lit(_OPS[op](1)))
    slow = F.when(wide.isNotNull(), apply_op(wide, op, F.lit(Decimal(bound)))).otherwise(beyond)
    return F.when(~valid, fallback).when(value.isNotNull(), fast).otherwise(slow)


_SQL_OPS = {"=": "=", "!=": "<>", "<": "<", "<=": "<=", ">": ">", ">=": ">="}


def _sql_bool(b: bool) -> str:
    return "true" if b else "false"


def compare_named(valid: str, value: str, raw: str, op: str, bound: int, unreadable: int | None) -> Column:
    """``compare_parsed`` over named columns, as one SQL expression.

    Same result as ``compare_parsed``; the expression is built in one call
    instead of one per operator, which keeps plans with many rules quick to
    construct.  Only the integer bound and fixed operators enter the text.
    """
    if abs(bound) >= 10**_DEC_DIGITS:
        return compare_parsed(F.col(valid), F.col(value), F.col(raw), op, bound, unreadable)
    bound = int(bound)
    fallback = "false" if unreadable is None else _sql_bool(_OPS[op](_py_cmp(unreadable, bound)))
    sql_op = _SQL_OPS[op]
    if abs(bound) < _LONG_LIMIT:
        fast = f"`{value}` {sql_op} CAST({bound} AS BIGINT)"
    else:
        fast = _sql_bool(_OPS[op](-1 if bound > 0 else 1))
    wide = f"try_cast(`{raw}` AS DECIMAL({_DEC_DIGITS},0))"
    beyond = f"CASE WHEN startswith(`{raw}`, '-') THEN {_sql_bool(_OPS[op](-1))} ELSE {_sql_bool(_OPS[op](1))} END"
    return F.expr(
        f"CASE WHEN NOT `{valid}` THEN {fallback} WHEN `{value}` IS NOT NULL THEN {fast} "
        f"WHEN {wide} IS NOT NULL THEN {wide} {sql_op} CAST('{bound}' AS DECIMAL({_DEC_DIGITS},0)) ELSE {beyond} END"
    )


def _magnitude_compare(raw: Column, op: str, bound: int) -> Column:
    """Exact comparison with a bound longer than 38 digits: sign, then length, then digits."""
    mag = _magnitude(raw)
    neg = raw.startswith("-") & (mag != "0")
    bound_mag = str(abs(bound))
    bneg = bound < 0
    mag_cmp = (
        F.when(F.length(mag) != len(bound_mag), F.signum(F.length(mag) - len(bound_mag)))
        .when(mag < F.lit(bound_mag), -1)
        .when(mag > F.lit(bound_mag), 1)
        .otherwise(0)
    )
    cmp = (
        F.when(neg & F.lit(not bneg), -1)
        .when(~neg & F.lit(bneg), 1)
        .when(neg, -mag_cmp)
        .otherwise(mag_cmp)
    ).cast("int")
    return _col_cmp(cmp, op)


def int_compare(c: Column | str, op: str, bound: int, unreadable: int | None) -> Column:
    """Compare an integer text with a driver-side integer, exactly, at any length.

    ``unreadable`` is the stand-in value for text that is not an integer; with
    ``None`` such text fails.  The result is never NULL.
    """
    x = col_of(c)
    return compare_parsed(is_int_text(x), int_value(x), x, op, bound, unreadable)


def between_parsed(valid: Column, value: Column, raw: Column, lo: int, hi: int, unreadable: int | None) -> Column:
    """lo <= value <= hi for a parsed integer text; see ``compare_parsed``."""
    return compare_parsed(valid, value, raw, ">=", lo, unreadable) & compare_parsed(
        valid, value, raw, "<=", hi, unreadable
    )


def int_between(c: Column | str, lo: int, hi: int, unreadable: int | None) -> Column:
    """lo <= value <= hi on integer text, exactly; see ``int_compare``."""
    x = col_of(c)
    return between_parsed(is_int_text(x), int_value(x), x, lo, hi, unreadable)


# --------------------------------------------------------------------------
# Decimal numbers
# --------------------------------------------------------------------------

def dbl(c: Column | str) -> Column:
    """Double of the trimmed text under the decimal grammar, else NULL."""
    x = col_of(c)
    # The cast itself ignores the padding and a trailing d or f.
    return F.when(x.rlike(padded(_DECIMAL)), x.try_cast("double"))


def parse_double(s: str | None) -> float | None:
    if s is None:
        return None
    t = s.strip(TRIM_CHARS)
    if not _DECIMAL_RE.match(t):
        return None
    t = t.rstrip("dDfF") if t[-1] in "dDfF" and not t.endswith("Infinity") else t
    return float(t)


def double_between(c: Column | str, lo: float, hi: float, unreadable: float) -> Column:
    """lo <= value <= hi; NaN on either side fails, as in IEEE comparisons."""
    v = F.coalesce(dbl(c), F.lit(float(unreadable)))
    if math.isnan(lo) or math.isnan(hi):
        return F.lit(False)
    return (~F.isnan(v)) & (v >= F.lit(float(lo))) & (v <= F.lit(float(hi)))


# --------------------------------------------------------------------------
# Dates and times
# --------------------------------------------------------------------------

_LENIENT_TS = r"\A[\x00-\x20]*([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+\.[0-9]+)"


# Days in a 400-year Gregorian cycle; the calendar repeats with this period.
_CYCLE_DAYS = 146097


def naive_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp (whole seconds)."""
    days = F.unix_date(ts.cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def lenient_parts(c: Column | str) -> Column:
    """The seven numbers of lenient 'Y-M-D h:m:s.F' text as strings; empty when unreadable."""
    head = F.regexp_extract(col_of(c), _LENIENT_TS, 1)
    return F.when(head != "", F.regexp_extract_all(head, F.lit("[0-9]+"), F.lit(0))).otherwise(
        F.array().cast("array<string>")
    )


def seconds_from_parts(parts: Column) -> Column:
    """Naive seconds since 1970 of ``lenient_parts``: Y-01-01 + (M-1) months + (D-1) days + h:m:F.

    Parts beyond 32 bits give NULL.  Any year is exact: the year is moved
    into 2000-2399 by whole 400-year cycles, which have a fixed day count.
    """

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int").cast("long")

    year = part(0) + F.floor((part(1) - 1) / 12)
    month = F.pmod(part(1) - 1, F.lit(12)) + 1
    cycles = F.floor(year / 400)
    shifted = year - cycles * 400 + 2000
    first = F.unix_date(F.make_date(shifted.cast("int"), month.cast("int"), F.lit(1))).cast("long")
    days = first + (cycles - 5) * _CYCLE_DAYS + part(2) - 1
    return days * 86400 + part(3) * 3600 + part(4) * 60 + part(6)


def lenient_seconds(c: Column | str) -> Column:
    """Instant of 'Y-M-D h:m:s.F' text read leniently, as naive seconds since 1970.

    The instant is Y-01-01 plus M-1 months, D-1 days, h hours, m minutes and F
    seconds: the group after the point replaces the seconds, and parts beyond
    their range roll over (February 30 is March 1 or 2).  Text may follow.
    Unreadable text, or a part beyond 32 bits, gives NULL.  For many rows,
    compute ``lenient_parts`` in one projection and ``seconds_from_parts`` in
    the next, so the text is matched once.
    """
    return F.get(F.transform(F.array(lenient_parts(c)), seconds_from_parts), 0)


_MDY = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def month_day_year_date(c: Column | str) -> Column:
    """Date of the text before the first space, written M/d/yyyy; else NULL."""
    head = F.substring_index(col_of(c), " ", 1)
    return F.when(head.rlike(_MDY), F.try_to_date(head, "M/d/yyyy"))


_YMD = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(c: Column | str) -> Column:
    """Date of trimmed 'yyyy-MM-dd' text when it is a real calendar date; else NULL."""
    t = jtrim(col_of(c))
    return F.when(t.rlike(_YMD), F.try_to_date(t, "yyyy-MM-dd"))


def point_time(c: Column | str) -> Column:
    """When a journey point was recorded: trimmed text that begins 'yyyy-MM-dd HH:mm:ss', in UTC; else NULL."""
    head = F.substring(jtrim(c), 1, 19)
    return F.when(
        head.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
