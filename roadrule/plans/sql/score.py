"""Reference SQL for driver-score records, validation, audits, reports and checks."""

from __future__ import annotations

from roadrule.plans.sql.common import INT, INT32, IS_INT, TRIM, f

_KEYS = "file_id, line_no, loaded_at"
COLUMNS = [
    "score_date", "voucher_id", "ig_enrolled", "first_name", "last_name", "vin", "imei", "first_trip",
    "start_date", "last_trip_date", "score_period", "valid_weeks", "invalid_weeks", "weekly_mileage",
    "total_miles", "score", "speed_score", "brake_score", "acc_score", "corner_score", "error_code",
    "last_valid_score_date", "last_valid_score", "junction_score", "parking_score", "weekend_score",
    "night_score", "location_score", "time_score",
]

FLAGGED = """flagged AS (
  SELECT s.*, coalesce(s.line = h.header, false) AS is_header
  FROM score_lines s
  LEFT JOIN (SELECT DISTINCT file_id, loaded_at, line AS header FROM score_lines WHERE line_no = 1) h
  USING (file_id, loaded_at))"""
_NAMED = ", ".join(f"coalesce(p[{i + 1}], '') AS {c}" for i, c in enumerate(COLUMNS))
ALL_ROWS = f"""{FLAGGED},
all_rows AS (
  SELECT file_id, line_no, loaded_at, line, is_header, CAST(len(p) AS INTEGER) AS n_fields, {_NAMED}
  FROM (SELECT *, string_split(line, ',') AS p FROM flagged)),
records AS (SELECT * FROM all_rows WHERE NOT is_header)"""

SCORE_RECORDS = f"WITH {ALL_ROWS}\nSELECT {_KEYS}, n_fields, {', '.join(COLUMNS)} FROM records"


def _req(x: str, lo: int, hi: int) -> str:
    return f"coalesce({f(INT, x)} BETWEEN {lo} AND {hi}, false)"


def _opt(x: str, lo: int, hi: int) -> str:
    return f"({x} = '' OR {_req(x, lo, hi)})"


def _recent(x: str) -> str:
    head = f"split_part({x}, ' ', 1)"
    return (
        f"({x} = '' OR coalesce(CASE WHEN regexp_full_match({head}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({head}, '%m/%d/%Y') AS DATE) END >= CAST(loaded_at AS DATE) - 105, false))"
    )


def _checks() -> list[tuple[str, str, str]]:
    """(pass, message condition on failure, message) in message order."""
    g = "score <> ''"

    def guarded(ok: str) -> str:
        return f"(NOT ({g}) OR {ok})"

    out = [
        ("coalesce(regexp_full_match(imei, '[0-9]{15}'), false)", "true", "invalid IMEI"),
        (
            guarded(_req("score", 10, 100)),
            f"(NOT {f(IS_INT, 'score')} OR coalesce({f(INT, 'score')} < 9, false))",
            "SCORE might not be valid",
        ),
        (guarded(_recent("start_date")), "true", "invalid START_DATE"),
        (guarded(_req("score_period", 2, 14)), "true", "invalid SCORE_PERIOD"),
        (guarded(_req("valid_weeks", 2, 12)), "true", "invalid number of VALID_WEEKS"),
        (guarded(_req("invalid_weeks", 0, 2)), "true", "invalid number of INVALID_WEEKS"),
    ]
    for c in ["brake_score", "acc_score", "corner_score", "corner_score"]:
        out.append((guarded(_req(c, 0, 100)), "true", f"{c.upper()} invalid"))
    for c in ["junction_score", "parking_score", "weekend_score", "night_score", "location_score", "time_score"]:
        out.append((guarded(_opt(c, 0, 100)), "true", f"{c.upper()} invalid"))
    out.append(
        (
            f"(last_valid_score = '' OR {_req('last_valid_score', 0, 100)})",
            f"(NOT {f(IS_INT, 'last_valid_score')} OR coalesce({f(INT, 'last_valid_score')} < 0, false))",
            "LAST_VALID_SCORE might not be valid",
        )
    )
    out.append(("n_fields >= 29", "true", "malformed record"))
    return out


_VALID = " AND ".join(ok for ok, _, _ in _checks())
_MSGS = " || ".join(f"(CASE WHEN NOT ({ok}) AND {cond} THEN '{msg}; ' ELSE '' END)" for ok, cond, msg in _checks())
VALIDATED = f"""{ALL_ROWS},
validated AS (SELECT *, ({_VALID}) AS is_valid, ({_MSGS}) AS rules_failed FROM all_rows)"""

VALIDATE_RECORDS = (
    f"WITH {VALIDATED}\nSELECT {_KEYS}, line AS record, is_valid, rules_failed FROM validated WHERE NOT is_header"
)

AUDIT = f"""{VALIDATED},
audit AS (
  SELECT file_id, loaded_at, count(*) FILTER (WHERE NOT is_header) AS record_count,
    count(DISTINCT imei) FILTER (WHERE NOT is_header) = count(*) FILTER (WHERE NOT is_header) AS imeis_unique,
    count(*) FILTER (WHERE NOT is_header AND error_code = 'ACTUARIAL VALID;') AS actuarial_valid_count,
    count(*) FILTER (WHERE NOT is_header AND NOT is_valid) AS failing_count,
    count(*) FILTER (WHERE NOT is_header AND NOT is_valid) = 0 AS file_valid
  FROM validated GROUP BY file_id, loaded_at)"""

AUDIT_LOADS = f"WITH {AUDIT}\nSELECT * FROM audit"

REPORT = f"""WITH {AUDIT},
heads AS (SELECT *, CASE WHEN imeis_unique THEN 3 ELSE 2 END AS head FROM audit),
failing AS (
  SELECT file_id, loaded_at, line AS record, rules_failed,
    row_number() OVER (PARTITION BY file_id, loaded_at ORDER BY line) AS k
  FROM validated WHERE NOT is_header AND NOT is_valid)
SELECT file_id, loaded_at, 1 AS line_seq, 'Total record count is : ' || record_count AS text FROM heads
UNION ALL SELECT file_id, loaded_at, 2, 'IMEIs are all unique' FROM heads WHERE imeis_unique
UNION ALL SELECT file_id, loaded_at, head, 'Count of Actuarial Valid is : ' || actuarial_valid_count FROM heads
UNION ALL SELECT file_id, loaded_at, head + 3 * failing_count + 1,
  CASE WHEN file_valid THEN 'File is valid' ELSE 'File is invalid' END FROM heads
UNION ALL SELECT f.file_id, f.loaded_at, h.head + 3 * (f.k - 1) + 1, 'Record: ' || f.record
  FROM failing f JOIN heads h USING (file_id, loaded_at)
UNION ALL SELECT f.file_id, f.loaded_at, h.head + 3 * (f.k - 1) + 2, 'Failed rules: ' || f.rules_failed
  FROM failing f JOIN heads h USING (file_id, loaded_at)
UNION ALL SELECT f.file_id, f.loaded_at, h.head + 3 * (f.k - 1) + 3, 'Status: false'
  FROM failing f JOIN heads h USING (file_id, loaded_at)"""

DUPLICATE_IMEIS = (
    f"WITH {ALL_ROWS}\nSELECT file_id, loaded_at, imei, count(*) AS copies FROM records "
    "GROUP BY file_id, loaded_at, imei HAVING count(*) >= 2"
)
LAYOUT_PROFILE = f"""WITH {FLAGGED}
SELECT file_id, loaded_at, count(*) FILTER (WHERE is_header) AS header_rows,
  count(*) FILTER (WHERE NOT is_header AND len(string_split(line, ',')) = 29) AS records_29,
  count(*) FILTER (WHERE NOT is_header AND len(string_split(line, ',')) = 30 AND ends_with(line, ',')) AS records_30,
  count(*) FILTER (WHERE NOT is_header AND NOT (len(string_split(line, ',')) = 29
    OR (len(string_split(line, ',')) = 30 AND ends_with(line, ',')))) AS other_records,
  count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_rows
FROM flagged GROUP BY file_id, loaded_at"""
STATUS_COUNTS = (
    f"WITH {ALL_ROWS}\nSELECT file_id, loaded_at, error_code, count(*) AS records FROM records "
    "GROUP BY file_id, loaded_at, error_code"
)
FIELD_PROFILE = f"""WITH {ALL_ROWS},
pairs AS (
  SELECT u.position, u.value FROM records,
  LATERAL (SELECT unnest(range(29)) AS position, unnest([{', '.join(COLUMNS)}]) AS value) u
  WHERE n_fields > u.position)
SELECT CAST(pos.position AS INTEGER) AS position, count(p.value) AS present_rows,
  count(*) FILTER (WHERE p.value = '') AS empty_rows,
  count(DISTINCT p.value) FILTER (WHERE p.value <> '') AS distinct_values,
  CAST(min(length(p.value)) FILTER (WHERE p.value <> '') AS INTEGER) AS min_length,
  CAST(max(length(p.value)) FILTER (WHERE p.value <> '') AS INTEGER) AS max_length,
  (['{"', '".join(c.upper() for c in COLUMNS)}'])[pos.position + 1] AS name
FROM (SELECT unnest(range(29)) AS position) pos LEFT JOIN pairs p USING (position)
GROUP BY pos.position"""
LATEST_DEVICE_SCORES = f"""WITH {VALIDATED}
SELECT imei, file_id, loaded_at, line_no, score_date, score, is_valid FROM (
  SELECT *, row_number() OVER (PARTITION BY imei ORDER BY loaded_at DESC, file_id DESC, line_no DESC) AS rn
  FROM validated WHERE NOT is_header AND imei <> '') WHERE rn = 1"""


DEVICE_SCORE_HISTORY = f"""WITH {VALIDATED}
SELECT imei, file_id, loaded_at, line_no, score_date, score, is_valid, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY imei ORDER BY loaded_at, file_id, line_no) AS valid_to
FROM validated WHERE NOT is_header AND imei <> ''"""


def _failures(column: str, fails: str) -> str:
    return f"WITH {ALL_ROWS}\nSELECT {_KEYS}, {column} AS value FROM records WHERE {fails}"


_SCORE_DAY = "split_part(score_date, ' ', 1)"
ROSTER_CHANGES = f"""WITH {ALL_ROWS},
roster AS (
  SELECT DISTINCT CAST(try_strptime({_SCORE_DAY}, '%m/%d/%Y') AS DATE) AS day, {f(TRIM, 'imei')} AS imei
  FROM records
  WHERE regexp_full_match({_SCORE_DAY}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    AND try_strptime({_SCORE_DAY}, '%m/%d/%Y') IS NOT NULL AND regexp_full_match({f(TRIM, 'imei')}, '[0-9]{{15}}')),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous FROM (SELECT DISTINCT day FROM roster))
SELECT d.day AS score_date, r.imei, 'joined' AS change, d.previous AS previous_date
FROM days d JOIN roster r ON r.day = d.day
WHERE d.previous IS NOT NULL AND NOT EXISTS (SELECT 1 FROM roster o WHERE o.imei = r.imei AND o.day = d.previous)
UNION ALL
SELECT d.day, r.imei, 'left', d.previous
FROM days d JOIN roster r ON r.day = d.previous
WHERE NOT EXISTS (SELECT 1 FROM roster o WHERE o.imei = r.imei AND o.day = d.day)"""

SQL = {
    "score_roster_changes": ROSTER_CHANGES,
    "score_records": SCORE_RECORDS,
    "validate_score_records": VALIDATE_RECORDS,
    "audit_score_feed": AUDIT_LOADS,
    "stream_audit_score_files": AUDIT_LOADS,
    "write_audit_report": REPORT,
    "score_duplicate_imeis": DUPLICATE_IMEIS,
    "score_layout_profile": LAYOUT_PROFILE,
    "score_status_counts": STATUS_COUNTS,
    "score_field_profile": FIELD_PROFILE,
    "upsert_device_scores": LATEST_DEVICE_SCORES,
    "device_scores_history": DEVICE_SCORE_HISTORY,
    "check_required_range": _failures("score_period", f"NOT {_req('score_period', 2, 14)}"),
    "check_optional_range": _failures("junction_score", f"NOT {_opt('junction_score', 0, 100)}"),
    "check_recent_date": _failures("start_date", f"NOT {_recent('start_date')}"),
    "check_digits": _failures("voucher_id", "NOT regexp_full_match(voucher_id, '[0-9]*')"),
    "check_alphanumeric": _failures("vin", "NOT regexp_full_match(vin, '[A-Z0-9]*')"),
    "check_voucher": _failures("voucher_id", "NOT regexp_full_match(voucher_id, '[0-9]{7}')"),
    "check_pair_membership": (
        f"WITH {ALL_ROWS}\nSELECT {_KEYS}, ig_enrolled, invalid_weeks FROM records WHERE NOT coalesce("
        f"{f(INT32, 'ig_enrolled')} IN (0, 1) AND {f(INT32, 'invalid_weeks')} IN (0, 1), false)"
    ),
    "check_range_and_equals": (
        f"WITH {ALL_ROWS}\nSELECT {_KEYS}, valid_weeks, invalid_weeks FROM records WHERE NOT coalesce("
        f"{f(INT32, 'valid_weeks')} BETWEEN 2 AND 12 AND {f(INT32, 'invalid_weeks')} = 0, false)"
    ),
}
