"""Scoring journey lines against rules and routing them to clean or quarantine.

The scored frame is produced by one projection over the split line.  It then
passes a one-row ``inline`` generator: Catalyst cannot push a filter on the
score below a generator, so routing filters do not re-inline the rule
expressions (and the line split) into the filter condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators import journey as J
from roadrule.operators import rules as R

CLEAN, QUARANTINE = "clean", "quarantine"
ROUTING_COLUMNS = ["file_id", "line_no", "loaded_at", "destination", "score", "rules_failed", "journey_date"]


def as_of_literal(as_of: str) -> Column:
    """A fixed, zone-less audit instant ('yyyy-MM-dd HH:mm:ss')."""
    return F.lit(as_of).cast("timestamp_ntz")


def barrier(df: DataFrame) -> DataFrame:
    """Stop filters from being pushed into the projection below (one-row generator)."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def check_fields(split: DataFrame, keep: list[str], rules: list[R.Rule], outcomes: dict[str, Column]) -> DataFrame:
    """Split lines with the ``outcomes`` of rules as columns: each field is read once, whatever tests it.

    ``outcomes`` are named pass conditions that ``R.rule_results`` gives for
    some of ``rules``.  The result keeps ``keep``, the field array and the field
    count, and says in ``_malformed`` whether a line is too short.
    """
    carry = [*keep, J.PARTS, "n_fields"]
    fields = split.select(*carry, J.malformed().alias("_malformed"), *R.field_columns(rules))
    # Spark compiles what follows a generator as a method of its own; the JVM leaves overlong methods interpreted.
    parsed = barrier(fields.select(*fields.columns, *R.parsed_columns(rules)))
    parsed = parsed.select(*parsed.columns, *R.derived_columns(rules))
    return parsed.select(*carry, "_malformed", *[ok.alias(name) for name, ok in outcomes.items()])


def destination(score: Column) -> Column:
    """The table that a line of this score belongs in."""
    return F.when(score == 0, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))


def score_journeys(
    lines: DataFrame,
    rules: list[R.Rule],
    as_of: Column,
    keep: list[str] | None = None,
    with_failures: bool = False,
) -> DataFrame:
    """Score every line: ``score`` (failed severe rules, +1 if malformed) and ``rules_failed``.

    Output keeps ``keep`` (default the line keys), the split field array, the
    field count, ``score``, ``rules_failed``, ``destination`` and
    ``journey_date``; with ``with_failures`` also the array of failed rules.
    """
    keep = J.KEYS if keep is None else keep
    return score_fields(J.split_lines(lines, keep=keep), rules, as_of, keep, with_failures)


def score_fields(
    split: DataFrame, rules: list[R.Rule], as_of: Column, keep: list[str], with_failures: bool = False
) -> DataFrame:
    """``score_journeys`` for lines that are split already.

    The plan is staged: resolve the addressed fields once, one Boolean per
    rule, then the score and messages from those Booleans.  Each stage reads
    the previous one's columns, so no expression is copied into another.
    """
    oks = R.rule_results(rules, as_of)
    checked = check_fields(split, keep, rules, {f"_ok{i}": ok for i, ok in enumerate(oks)})
    ok_cols = [F.col(f"_ok{i}") for i in range(len(rules))]
    bad_shape = F.col("_malformed")
    score = R.score_expr(rules, ok_cols, bad_shape)
    cols = [
        *[F.col(c) for c in [*keep, J.PARTS, "n_fields"]],
        score.alias("score"),
        R.messages_expr(rules, ok_cols, bad_shape).alias("rules_failed"),
        J.journey_date().alias("journey_date"),
        destination(score).alias("destination"),
    ]
    if with_failures:
        cols.append(R.failed_rules_array(rules, ok_cols).alias("failures"))
    return barrier(checked.select(*cols))


def compare_rule_sets(
    lines: DataFrame,
    before: list[R.Rule],
    after: list[R.Rule],
    as_of: Column,
) -> DataFrame:
    """Score every line under two rule sets in one pass over one split.

    Output: the line keys, the field array, ``journey_date`` and, per side,
    ``score_<side>``, ``rules_failed_<side>`` and ``destination_<side>``.
    """
    sides = {"before": before, "after": after}
    outcomes = {
        f"_{side}{i}": ok for side, rules in sides.items() for i, ok in enumerate(R.rule_results(rules, as_of))
    }
    checked = check_fields(J.split_lines(lines, keep=J.KEYS), J.KEYS, before + after, outcomes)
    cols = [*[F.col(c) for c in [*J.KEYS, J.PARTS, "n_fields"]], J.journey_date().alias("journey_date")]
    bad_shape = F.col("_malformed")
    for side, rules in sides.items():
        oks = [F.col(f"_{side}{i}") for i in range(len(rules))]
        score = R.score_expr(rules, oks, bad_shape)
        cols += [
            score.alias(f"score_{side}"),
            R.messages_expr(rules, oks, bad_shape).alias(f"rules_failed_{side}"),
            destination(score).alias(f"destination_{side}"),
        ]
    return barrier(checked.select(*cols))


def compare_with_loading(lines: DataFrame, rules: list[R.Rule], as_of: Column) -> DataFrame:
    """Each line's destination under the rules stored when it was loaded, and under all of ``rules``.

    At loading, only rules with an ``indexed_at`` up to the line's ``loaded_at``
    count, and ``loaded_at`` is the audit instant.  Each condition is evaluated
    once and masked by its rule's age; only conditions that depend on the audit
    instant are evaluated for both.

    Output: the line keys, ``destination_at_load``, ``destination_now``,
    ``rules_failed_now`` and ``journey_date``.
    """
    loaded = F.unix_micros("loaded_at")
    # Point times are whole seconds, so one lies before an instant if it lies before the next whole second.
    second = F.timestamp_seconds(F.ceil(loaded / F.lit(1_000_000)))
    at_load = R.rule_results(rules, F.to_utc_timestamp(second, F.current_timezone()))
    outcomes = {f"_now{i}": ok for i, ok in enumerate(R.rule_results(rules, as_of))}
    timed = {i: f"_then{i}" for i, r in enumerate(rules) if r.kind == "TIMESTAMPFORMAT"}
    outcomes |= {name: at_load[i] for i, name in timed.items()}
    checked = check_fields(J.split_lines(lines, keep=J.KEYS), J.KEYS, rules, outcomes)
    now = [F.col(f"_now{i}") for i in range(len(rules))]
    then = [
        F.col(timed.get(i, f"_now{i}")) | (F.lit(False) if r.indexed_at is None else loaded < r.indexed_at)
        for i, r in enumerate(rules)
    ]
    bad_shape = F.col("_malformed")
    return barrier(
        checked.select(
            *J.KEYS,
            destination(R.score_expr(rules, then, bad_shape)).alias("destination_at_load"),
            destination(R.score_expr(rules, now, bad_shape)).alias("destination_now"),
            R.messages_expr(rules, now, bad_shape).alias("rules_failed_now"),
            J.journey_date().alias("journey_date"),
        )
    )


def routing(scored: DataFrame) -> DataFrame:
    """Per-line routing record."""
    return scored.select(*ROUTING_COLUMNS)


_DOUBLE_POS = {2, 3}
_INT_POS = set(range(4, 15))


def clean_projection(scored: DataFrame) -> DataFrame:
    """Rows in the clean-table layout: typed sensors, identifiers as text.

    Conversions never reject a row: unreadable numbers become NULL.  The
    accelerometer columns keep their own positions (no layout fallback).
    """
    cols = []
    for pos, name in enumerate(J.POSITIONS[:24]):
        v = J.raw(pos)
        if pos in _DOUBLE_POS:
            v = V.dbl(v)
        elif pos in _INT_POS:
            v = V.int32(v)
        cols.append(v.alias(name))
    return scored.select(*cols, F.col("rules_failed"), F.col("journey_date"))


def quarantine_projection(scored: DataFrame) -> DataFrame:
    """Rows in the quarantine-table layout: raw text, score and messages."""
    cols = [J.raw(pos).alias(name) for pos, name in enumerate(J.POSITIONS[:24])]
    return scored.select(*cols, F.col("score"), F.col("rules_failed"), F.col("journey_date"))


def clean_rows(scored: DataFrame) -> DataFrame:
    return clean_projection(scored.where(F.col("score") == 0))


def quarantine_rows(scored: DataFrame) -> DataFrame:
    return quarantine_projection(scored.where(F.col("score") != 0))


CLEAN_SCHEMA = (
    "journey_id string, date_time string, latitude double, longitude double, bearing int, "
    "gps_fix_status int, vehicle_speed int, engine_rpm int, maf int, x_average int, y_average int, "
    "z_average int, longitudinal_average int, lateral_average int, vertical_average int, "
    "project_identifier string, tsp_sequential_journey_id string, device_sequential_journey_id string, "
    "journey_start_date string, device_id string, vehicle_identifier string, device_id_type string, "
    "vehicle_identifier_type string, file_name string, rules_failed string, journey_date string"
)
QUARANTINE_SCHEMA = (
    ", ".join(f"{n} string" for n in J.POSITIONS[:24]) + ", score int, rules_failed string, journey_date string"
)
