"""Driver-score files: records, the fixed validation suite and per-load audits.

A *load* is the set of rows sharing ``file_id`` and ``loaded_at``.  Its header
is the line at ``line_no`` 1; every row of the load equal to it is a header
copy and is dropped from the records.  Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrule.functions import checks as C
from roadrule.functions import values as V
from roadrule.operators.routing import barrier

LOAD = ["file_id", "loaded_at"]
KEYS = ["file_id", "line_no", "loaded_at"]

# The 29 header names of a driver-score file, in position order.
HEADER = [
    "SCORE_DATE",
    "VOUCHER_ID",
    "IG_ENROLLED",
    "FIRST_NAME",
    "LAST_NAME",
    "VIN",
    "IMEI",
    "FIRST_TRIP",
    "START_DATE",
    "LAST_TRIP_DATE",
    "SCORE_PERIOD",
    "VALID_WEEKS",
    "INVALID_WEEKS",
    "WEEKLY_MILEAGE",
    "TOTAL_MILES",
    "SCORE",
    "SPEED_SCORE",
    "BRAKE_SCORE",
    "ACC_SCORE",
    "CORNER_SCORE",
    "ERROR_CODE",
    "LAST_VALID_SCORE_DATE",
    "LAST_VALID_SCORE",
    "JUNCTION_SCORE",
    "PARKING_SCORE",
    "WEEKEND_SCORE",
    "NIGHT_SCORE",
    "LOCATION_SCORE",
    "TIME_SCORE",
]
COLUMNS = [h.lower() for h in HEADER]
WIDTH = len(HEADER)
ACTUARIAL_VALID = "ACTUARIAL VALID;"
MALFORMED_MESSAGE = "malformed record"


def load_headers(lines: DataFrame) -> DataFrame:
    """One row per load that has a line 1: that line as ``_header``."""
    return lines.where(F.col("line_no") == 1).select(*LOAD, F.col("line").alias("_header")).distinct()


def text_headers(lines: DataFrame) -> DataFrame:
    """``load_headers`` of raw text files, whose lines have a place but no number."""
    return lines.groupBy(*LOAD).agg(F.min_by("line", "place").alias("_header"))


def flag_headers(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Adds ``is_header``: the row equals its load's first line (the line itself included)."""
    joined = lines.join(load_headers(lines) if headers is None else headers, LOAD, "left")
    is_header = F.coalesce(F.col("line") == F.col("_header"), F.lit(False))
    return joined.withColumn("is_header", is_header).drop("_header")


def _named(parts: Column) -> list[Column]:
    return [F.coalesce(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(COLUMNS)]


def split_records(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Split lines into the 29 named fields ('' when absent) plus ``n_fields``."""
    parts = F.split(F.col("line"), ",", -1)
    split = rows.select(*keep, F.col("line"), parts.alias("_parts"))
    return split.select(*keep, F.col("line"), F.size("_parts").alias("n_fields"), *_named(F.col("_parts")))


def score_records(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Named records of every load, header copies dropped, repeated rows kept."""
    flagged = flag_headers(lines).where(~F.col("is_header"))
    recs = split_records(flagged, KEYS)
    return recs if keep_line else recs.drop("line")


# Integer fields of the suite with their inclusive ranges; the flag says
# whether '' is allowed.  Corner score is checked twice on purpose.
_SCORE_RANGE = (10, 100)
_GUARDED_RANGES = [
    ("score_period", 2, 14, False, "invalid SCORE_PERIOD"),
    ("valid_weeks", 2, 12, False, "invalid number of VALID_WEEKS"),
    ("invalid_weeks", 0, 2, False, "invalid number of INVALID_WEEKS"),
    ("brake_score", 0, 100, False, "BRAKE_SCORE invalid"),
    ("acc_score", 0, 100, False, "ACC_SCORE invalid"),
    ("corner_score", 0, 100, False, "CORNER_SCORE invalid"),
    ("corner_score", 0, 100, False, "CORNER_SCORE invalid"),
    ("junction_score", 0, 100, True, "JUNCTION_SCORE invalid"),
    ("parking_score", 0, 100, True, "PARKING_SCORE invalid"),
    ("weekend_score", 0, 100, True, "WEEKEND_SCORE invalid"),
    ("night_score", 0, 100, True, "NIGHT_SCORE invalid"),
    ("location_score", 0, 100, True, "LOCATION_SCORE invalid"),
    ("time_score", 0, 100, True, "TIME_SCORE invalid"),
]
_INT_FIELDS = sorted({"score", "last_valid_score", *[f for f, *_ in _GUARDED_RANGES]})


def _parse_stage(as_of: Column) -> list[Column]:
    """Each integer field read once (validity and value), and the start date's verdict."""
    out = []
    for name in _INT_FIELDS:
        out.append(V.is_int_text(F.col(name)).alias("_iv_" + name))
        out.append(V.int_value(F.col(name)).alias("_i_" + name))
    out.append(C.recent_date("start_date", as_of).alias("_recent_start"))
    return out


def _range(name: str, lo: int, hi: int) -> Column:
    names = ("_iv_" + name, "_i_" + name, name)
    return V.compare_named(*names, ">=", lo, None) & V.compare_named(*names, "<=", hi, None)


def _suite() -> list[tuple[Column, Column | None, str]]:
    """(pass, extra message condition, message) of every check, in message order.

    A failed check adds its message when its extra condition (if any) holds.
    Reads the columns of ``_parse_stage``.
    """
    c = F.col
    score_given = c("score") != ""

    def guarded(ok: Column) -> Column:
        return F.when(score_given, ok).otherwise(F.lit(True))

    def below(name: str, bound: int) -> Column:
        return V.compare_named("_iv_" + name, "_i_" + name, name, "<", bound, None)

    out: list[tuple[Column, Column | None, str]] = [
        (C.imei("imei", trimmed=False), None, "invalid IMEI"),
        (
            guarded(_range("score", *_SCORE_RANGE)),
            ~c("_iv_score") | below("score", 9),
            "SCORE might not be valid",
        ),
        (guarded(c("_recent_start")), None, "invalid START_DATE"),
    ]
    for name, lo, hi, empty_ok, message in _GUARDED_RANGES:
        ok = _range(name, lo, hi)
        if empty_ok:
            ok = (c(name) == "") | ok
        out.append((guarded(ok), None, message))
    last = c("last_valid_score")
    out.append(
        (
            F.when(last != "", _range("last_valid_score", 0, 100)).otherwise(F.lit(True)),
            ~c("_iv_last_valid_score") | below("last_valid_score", 0),
            "LAST_VALID_SCORE might not be valid",
        )
    )
    out.append((c("n_fields") >= WIDTH, None, MALFORMED_MESSAGE))
    return out


def validate_records(records: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Adds ``is_valid`` and ``rules_failed``; ``as_of`` defaults to each row's ``loaded_at``.

    Each integer field is parsed once, then one Boolean column per check,
    then validity and messages from those columns; the result passes a filter
    barrier so later filters on validity do not copy the checks.
    """
    # The check takes the date of this instant in UTC, whatever the session's zone.
    as_of = F.to_utc_timestamp("loaded_at", F.current_timezone()) if as_of is None else as_of
    base_cols = records.columns
    parsed = records.select(*base_cols, *_parse_stage(as_of))
    suite = _suite()
    checked = parsed.select(*parsed.columns, *[ok.alias(f"_ok{i}") for i, (ok, _, _) in enumerate(suite)])
    is_valid = F.lit(True)
    parts = []
    for i, (_, extra, msg) in enumerate(suite):
        ok = F.col(f"_ok{i}")
        is_valid = is_valid & ok
        cond = ~ok if extra is None else (~ok & extra)
        parts.append(F.when(cond, F.lit(msg + "; ")))
    out = checked.select(*base_cols, is_valid.alias("is_valid"), F.concat_ws("", *parts).alias("rules_failed"))
    return barrier(out)


def audit_loads(lines: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per-load audit figures over all rows (header-only loads included)."""
    flagged = flag_headers(lines)
    return audit_figures(validate_records(split_records(flagged, [*KEYS, "is_header"]), as_of))


def audit_figures(recs: DataFrame) -> DataFrame:
    """Per-load figures from validated rows that carry ``is_header``."""
    rec = ~F.col("is_header")
    agg = recs.groupBy(*LOAD).agg(
        F.count_if(rec).alias("record_count"),
        F.count_distinct(F.when(rec, F.col("imei"))).alias("_imeis"),
        F.count_if(rec & (F.col("error_code") == F.lit(ACTUARIAL_VALID))).alias("actuarial_valid_count"),
        F.count_if(rec & ~F.col("is_valid")).alias("failing_count"),
    )
    return agg.select(
        *LOAD,
        "record_count",
        (F.col("_imeis") == F.col("record_count")).alias("imeis_unique"),
        "actuarial_valid_count",
        "failing_count",
        (F.col("failing_count") == 0).alias("file_valid"),
    )
