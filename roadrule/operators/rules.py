"""Stored rules and their evaluation over journey lines.

A rule has nine text slots (data set, enable flag, error description, field,
operator, two values, rule type, severity) and an optional ``rule_order``.
Rules are configuration: the rule table is small and bounded, so it is read to
the driver once and every rule becomes one Boolean expression of a single
projection.  Rule text only ever passes through ``lit()``; at most an
integer parsed from a rule value is written into an expression's text.

Semantics kept on purpose:

* every rule runs, whatever ``enable`` and ``data_set`` say (filter the rule
  frame first to change that);
* ``rule_type`` is upper-cased but not trimmed; an empty or unknown type fails
  every row; field names are exact, and an unknown field reads as '';
* only severity exactly ``High`` counts towards the score; other severities
  only add their message.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrule.functions import checks as C
from roadrule.functions import values as V
from roadrule.operators import journey as J

# Rule slots in their canonical order (also the tie-break order of rules).
SLOTS = [
    "data_set",
    "enable",
    "error_description",
    "field_one",
    "operator_one",
    "value_one",
    "value_two",
    "rule_type",
    "severity",
]
SEVERE = "High"
MALFORMED_MESSAGE = "malformed record"


@dataclass(frozen=True)
class Rule:
    position: int  # 1-based place in rule order
    rule_order: int | None
    data_set: str
    enable: str
    error_description: str
    field_one: str
    operator_one: str
    value_one: str
    value_two: str
    rule_type: str
    severity: str
    doc_id: str | None = None
    indexed_at: int | None = None  # when it was stored, in microseconds since 1970

    @property
    def kind(self) -> str:
        return self.rule_type.upper()

    @property
    def severe(self) -> bool:
        return self.severity == SEVERE


def fill_rule_defaults(rules: DataFrame) -> DataFrame:
    """NULL slots read as ''."""
    present = [s for s in SLOTS if s in rules.columns]
    return rules.na.fill("", subset=present)


def _sort_key(row: dict) -> tuple:
    order = row.get("rule_order")
    return (order is None, order if order is not None else 0, tuple(row[s] for s in SLOTS))


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Read a rule table to the driver in rule order.

    Order: ``rule_order`` ascending with NULLs last, then the nine slots as
    text.  Rules are configuration: their number does not grow with the feeds.
    """
    cols = [c for c in ["doc_id", "rule_order", *SLOTS] if c in rules.columns]
    if "indexed_at" in rules.columns:
        cols.append(F.unix_micros("indexed_at").alias("indexed_at"))
    rows = fill_rule_defaults(rules).select(*cols).collect()
    dicts = []
    for r in rows:
        d = r.asDict()
        for s in SLOTS:
            d[s] = d.get(s) if d.get(s) is not None else ""
        d.setdefault("rule_order", None)
        dicts.append(d)
    dicts.sort(key=_sort_key)
    return [
        Rule(
            position=i + 1,
            rule_order=d["rule_order"],
            doc_id=d.get("doc_id"),
            indexed_at=d.get("indexed_at"),
            **{s: d[s] for s in SLOTS},
        )
        for i, d in enumerate(dicts)
    ]


def _int_or(s: str, default: int) -> int:
    v = V.parse_int(s)
    return default if v is None else v


def _float_or(s: str, default: float) -> float:
    v = V.parse_double(s)
    return default if v is None else v


def rule_pass(rule: Rule, value: Column, as_of: Column) -> Column:
    """Pass condition of one rule on one field value (never NULL)."""
    kind = rule.kind
    if kind == "VALIDLENGTH":
        limit = V.parse_int32(rule.value_one)
        return C.max_length(value, -1 if limit is None else limit)
    if kind == "ISBLANK":
        return C.not_blank(value)
    if kind == "BETWEEN_INT":
        lo = _int_or(rule.value_one, C.RANGE_BOUND_STANDIN)
        hi = _int_or(rule.value_two, C.RANGE_BOUND_STANDIN)
        return C.int_range(value, lo, hi, C.RANGE_VALUE_STANDIN)
    if kind == "BETWEEN_FL":
        lo = _float_or(rule.value_one, float(C.RANGE_BOUND_STANDIN))
        hi = _float_or(rule.value_two, float(C.RANGE_BOUND_STANDIN))
        return C.float_range(value, lo, hi, float(C.RANGE_VALUE_STANDIN))
    if kind == "COMPARATOR_STRING":
        return C.string_equals(value, rule.value_one)
    if kind == "COMPARATOR_NUM":
        op = rule.operator_one.strip(V.TRIM_CHARS).lower()
        target = _int_or(rule.value_one, C.COMPARE_TARGET_STANDIN)
        return C.int_compare(value, op, target)
    if kind == "JOURNEYDATEFORMAT":
        return C.start_format(value)
    if kind == "TIMESTAMPFORMAT":
        return C.timestamp_range(value, as_of)
    if kind == "VALIDVIN":
        return C.vin(value)
    if kind == "VALIDIMEI":
        return C.imei(value)
    return F.lit(False)


FIELD_PREFIX = "_f_"
# What the text of a field must contain to pass; its padding does not count.
_SHAPES = {
    "ISBLANK": r"[^\x00-\x20]",
    "JOURNEYDATEFORMAT": r"\A[\x00-\x20]*[0-9]+(?:-[0-9]+){5}",
    "VALIDVIN": V.padded("[A-Z0-9]{17}"),
    "VALIDIMEI": V.padded("[0-9]{15}"),
}
_INTEGER = {"BETWEEN_INT", "COMPARATOR_NUM"}


def fields_used(rules: list[Rule]) -> list[str]:
    """Journey columns that the rules address, in first-use order."""
    out: list[str] = []
    for r in rules:
        name = J.RULE_NAMES.get(r.field_one)
        if name is not None and name not in out:
            out.append(name)
    return out


def field_columns(rules: list[Rule]) -> list[Column]:
    """The addressed journey fields of a split frame, as ``_f_<name>`` columns."""
    return [J.field(n).alias(FIELD_PREFIX + n) for n in fields_used(rules)]


def _needs(rules: list[Rule]) -> dict[str, set[str]]:
    kinds: dict[str, set[str]] = {}
    for r in rules:
        name = J.RULE_NAMES.get(r.field_one)
        if name is not None:
            kinds.setdefault(name, set()).add(r.kind)
    return kinds


def parsed_columns(rules: list[Rule]) -> list[Column]:
    """Each addressed field read once per grammar its rules need.

    Over a frame holding ``field_columns``: integer ``_i_``, decimal ``_d_``
    and the parts of a lenient instant ``_tsp_``.  Rules then compare these
    columns, so a field read by several rules is parsed once per row.
    """
    out: list[Column] = []
    for name, kinds in _needs(rules).items():
        f = F.col(FIELD_PREFIX + name)
        if kinds & _INTEGER:
            out.append(V.clamped_int(f).alias("_i_" + name))
        if "BETWEEN_FL" in kinds:
            out.append(V.dbl(f).alias("_d_" + name))
        if "TIMESTAMPFORMAT" in kinds:
            out.append(V.lenient_parts(f).alias("_tsp_" + name))
    return out


def derived_columns(rules: list[Rule]) -> list[Column]:
    """Values computed from ``parsed_columns``: lenient instants ``_ts_``."""
    return [
        V.seconds_from_parts(F.col("_tsp_" + name)).alias("_ts_" + name)
        for name, kinds in _needs(rules).items()
        if "TIMESTAMPFORMAT" in kinds
    ]


def _parsed_pass(rule: Rule, name: str, as_of: Column) -> Column:
    """Pass condition of a rule over the parsed columns of its field."""
    kind = rule.kind
    f = F.col(FIELD_PREFIX + name)
    if kind in _SHAPES:
        return f.rlike(_SHAPES[kind])
    if kind in _INTEGER:
        names = ("_i_" + name, FIELD_PREFIX + name)
        if kind == "BETWEEN_INT":
            lo = _int_or(rule.value_one, C.RANGE_BOUND_STANDIN)
            hi = _int_or(rule.value_two, C.RANGE_BOUND_STANDIN)
            return V.compare_clamped(*names, ">=", lo, C.RANGE_VALUE_STANDIN) & V.compare_clamped(
                *names, "<=", hi, C.RANGE_VALUE_STANDIN
            )
        op = rule.operator_one.strip(V.TRIM_CHARS).lower()
        if op not in V.COMPARE_OPERATORS:
            return F.lit(False)
        target = _int_or(rule.value_one, C.COMPARE_TARGET_STANDIN)
        return V.compare_clamped(*names, op, target, C.COMPARE_VALUE_STANDIN)
    if kind == "BETWEEN_FL":
        lo = _float_or(rule.value_one, float(C.RANGE_BOUND_STANDIN))
        hi = _float_or(rule.value_two, float(C.RANGE_BOUND_STANDIN))
        if math.isnan(lo) or math.isnan(hi):
            return F.lit(False)
        v = F.coalesce(F.col("_d_" + name), F.lit(float(C.RANGE_VALUE_STANDIN)))
        return (~F.isnan(v)) & (v >= F.lit(lo)) & (v <= F.lit(hi))
    if kind == "TIMESTAMPFORMAT":
        return C.seconds_in_window(F.col("_ts_" + name), as_of)
    return rule_pass(rule, f, as_of)


def rule_results(rules: list[Rule], as_of: Column) -> list[Column]:
    """Pass condition of every rule over a frame holding the parsed columns, in rule order."""
    out = []
    for r in rules:
        name = J.RULE_NAMES.get(r.field_one)
        out.append(rule_pass(r, F.lit(""), as_of) if name is None else _parsed_pass(r, name, as_of))
    return out


def score_expr(rules: list[Rule], oks: list[Column], extra: Column | None = None) -> Column:
    """Number of failed severe rules (+1 for a malformed line when ``extra``)."""
    terms = [F.when(~ok, 1).otherwise(0) for r, ok in zip(rules, oks) if r.severe]
    if extra is not None:
        terms.append(F.when(extra, 1).otherwise(0))
    if not terms:
        return F.lit(0)
    # Added up in pairs: with thousands of rules a running sum would nest too deep.
    while len(terms) > 1:
        terms = [reduce(lambda a, b: a + b, terms[i : i + 2]) for i in range(0, len(terms), 2)]
    return terms[0].cast("int")


def messages_expr(rules: list[Rule], oks: list[Column], extra: Column | None = None) -> Column:
    """Each failed rule's description followed by '; ', in rule order."""
    parts = [F.when(~ok, F.lit(r.error_description + "; ")) for r, ok in zip(rules, oks)]
    if extra is not None:
        parts.append(F.when(extra, F.lit(MALFORMED_MESSAGE + "; ")))
    if not parts:
        return F.lit("")
    return F.concat_ws("", *parts)


def failed_rules_array(rules: list[Rule], oks: list[Column]) -> Column:
    """Array of (rule_position, error_description, severity, severe) of failed rules."""
    if not rules:
        return F.array().cast("array<struct<rule_position:int,error_description:string,severity:string,severe:boolean>>")
    items = [
        F.when(
            ~ok,
            F.struct(
                F.lit(r.position).alias("rule_position"),
                F.lit(r.error_description).alias("error_description"),
                F.lit(r.severity).alias("severity"),
                F.lit(r.severe).alias("severe"),
            ),
        )
        for r, ok in zip(rules, oks)
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def rules_frame(spark, rules: list[Rule]) -> DataFrame:
    """The ordered rules as a small frame (rule_position plus slots)."""
    schema = "rule_position int, rule_order int, " + ", ".join(f"{s} string" for s in SLOTS)
    data = [(r.position, r.rule_order, *[getattr(r, s) for s in SLOTS]) for r in rules]
    return spark.createDataFrame(data, schema)
