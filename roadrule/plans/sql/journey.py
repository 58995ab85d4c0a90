"""Reference SQL for the journey-feed checks, scoring, ingest and quality summaries."""

from __future__ import annotations

from roadrule.plans.sql.common import DBL, ENABLED_RULES, INT, INT32, IS_INT, PUBLISHED_RULES, TRIM, f, lenient_ts, scored_ctes

_KEYS = "file_id, line_no, loaded_at"


def _field_failures(pos: int, fails: str) -> str:
    """Lines whose raw field at ``pos`` (as ``value``) fails: ``fails`` is over ``value``."""
    return (
        f"SELECT {_KEYS}, value FROM (SELECT {_KEYS}, coalesce(string_split(line, ',')[{pos + 1}], '') AS value "
        f"FROM journey_lines) WHERE {fails}"
    )


PROJECT_IDENTIFIER_TOO_LONG = _field_failures(15, "length(value) > 20")
BLANK_JOURNEY_ID = _field_failures(0, f"{f(TRIM, 'value')} = ''")
BEARING_OUT_OF_RANGE = _field_failures(4, f"NOT (coalesce({f(INT, 'value')}, -999) BETWEEN 0 AND 360)")
LATITUDE_OUT_OF_RANGE = _field_failures(
    2, f"NOT (NOT isnan(coalesce({f(DBL, 'value')}, -999)) AND coalesce({f(DBL, 'value')}, -999) BETWEEN -90 AND 90)"
)
DEVICE_TYPE_NOT_IMEI = _field_failures(21, "lower(value) <> 'imei'")
SPEED_ABOVE_LIMIT = _field_failures(6, f"NOT (coalesce({f(INT, 'value')}, -1) <= 200)")
START_DATE_MISSHAPEN = _field_failures(
    18, f"NOT coalesce(regexp_matches({f(TRIM, 'value')}, '^[0-9]+(-[0-9]+){{5}}'), false)"
)
POINT_TIME_OUT_OF_RANGE = _field_failures(
    1,
    f"NOT coalesce({lenient_ts('value')} > TIMESTAMP '2013-01-01 00:00:00' "
    f"AND {lenient_ts('value')} < TIMESTAMP '2024-04-01 00:00:00', false)",
)
BAD_VIN = _field_failures(20, f"NOT coalesce(regexp_full_match({f(TRIM, 'value')}, '[A-Z0-9]{{17}}'), false)")
BAD_IMEI = _field_failures(19, f"NOT coalesce(regexp_full_match({f(TRIM, 'value')}, '[0-9]{{15}}'), false)")
RPM_NOT_INTEGER = _field_failures(7, f"NOT {f(IS_INT, 'value')}")
JOURNEY_DATE_NOT_A_DATE = _field_failures(
    24,
    f"NOT coalesce(regexp_full_match({f(TRIM, 'value')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"AND TRY_CAST({f(TRIM, 'value')} AS DATE) IS NOT NULL, false)",
)

_FIELDS = [
    ("journey_id", 0), ("date_time", 1), ("latitude", 2), ("longitude", 3), ("bearing", 4),
    ("gps_fix_status", 5), ("vehicle_speed", 6), ("engine_rpm", 7), ("maf", 8),
]
_ACCEL = [("x_average", 9, 12), ("y_average", 10, 13), ("z_average", 11, 14)]
_REST = [
    ("project_identifier", 15), ("tsp_sequential_journey_id", 16), ("device_sequential_journey_id", 17),
    ("journey_start_date", 18), ("device_id", 19), ("vehicle_identifier", 20), ("device_id_type", 21),
    ("vehicle_identifier_type", 22), ("file_name", 23),
]


def _v(i: int) -> str:
    return f"coalesce(p[{i + 1}], '')"


_ALT = " AND ".join(f"{_v(i)} = ''" for i in (9, 10, 11))
NAMED_JOURNEY_FIELDS = (
    f"SELECT {_KEYS}, n_fields, "
    + ", ".join(f"{_v(i)} AS {n}" for n, i in _FIELDS)
    + ", "
    + ", ".join(f"CASE WHEN {_ALT} THEN {_v(a)} ELSE {_v(pr)} END AS {n}" for n, pr, a in _ACCEL)
    + ", "
    + ", ".join(f"{_v(i)} AS {n}" for n, i in _REST)
    + " FROM (SELECT *, string_split(line, ',') AS p, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields "
    "FROM journey_lines)"
)

_SCORED = "WITH " + scored_ctes()

LINE_SCORES = _SCORED + f"\nSELECT {_KEYS}, score, rules_failed FROM scored"
ROUTING = _SCORED + f"\nSELECT {_KEYS}, destination, score, rules_failed, journey_date FROM routed"

_RAW = [
    "journey_id", "date_time", "latitude", "longitude", "bearing", "gps_fix_status", "vehicle_speed", "engine_rpm",
    "maf", "x_average", "y_average", "z_average", "longitudinal_average", "lateral_average", "vertical_average",
    "project_identifier", "tsp_sequential_journey_id", "device_sequential_journey_id", "journey_start_date",
    "device_id", "vehicle_identifier", "device_id_type", "vehicle_identifier_type", "file_name",
]


def _clean_col(i: int, name: str) -> str:
    raw = f"p[{i + 1}]"
    if i in (2, 3):
        return f"{f(DBL, raw)} AS {name}"
    if 4 <= i <= 14:
        return f"{f(INT32, raw)} AS {name}"
    return f"{raw} AS {name}"


CLEAN_ROWS = (
    _SCORED
    + "\nSELECT "
    + ", ".join(_clean_col(i, n) for i, n in enumerate(_RAW))
    + ", rules_failed, journey_date FROM routed WHERE score = 0"
)
QUARANTINE_ROWS = (
    _SCORED
    + "\nSELECT "
    + ", ".join(f"p[{i + 1}] AS {n}" for i, n in enumerate(_RAW))
    + ", score, rules_failed, journey_date FROM routed WHERE score <> 0"
)
RULE_FAILURES = (
    _SCORED
    + f"\nSELECT l.file_id, l.line_no, l.loaded_at, e.pos AS rule_position, e.descr AS error_description, "
    "e.sev AS severity, e.sev = 'High' AS severe FROM ev e JOIN lines l USING (rid) WHERE NOT e.ok"
)
RULE_FAILURE_COUNTS = (
    _SCORED
    + """
SELECT r.pos AS rule_position, r.descr AS error_description, r.sev AS severity,
  CAST(count(x.rid) AS BIGINT) AS failed_rows,
  CAST(count(x.rid) FILTER (WHERE x.destination = 'clean') AS BIGINT) AS failed_in_clean,
  CAST(count(x.rid) FILTER (WHERE x.destination = 'quarantine') AS BIGINT) AS failed_in_quarantine
FROM rules r LEFT JOIN (SELECT e.pos, e.rid, s.destination FROM ev e JOIN routed s USING (rid) WHERE NOT e.ok) x
  ON x.pos = r.pos
GROUP BY r.pos, r.descr, r.sev"""
)
QUALITY_BY_JOURNEY_DATE = (
    _SCORED
    + """
SELECT journey_date, count(*) AS rows, count(*) FILTER (WHERE destination = 'clean') AS clean_rows,
  count(*) FILTER (WHERE destination = 'quarantine') AS quarantined_rows,
  count(*) FILTER (WHERE destination = 'clean' AND rules_failed <> '') AS clean_with_warnings
FROM routed GROUP BY journey_date"""
)
QUALITY_BY_FILE = (
    _SCORED
    + """
SELECT file_id, count(*) AS rows, count(*) FILTER (WHERE destination = 'clean') AS clean_rows,
  count(*) FILTER (WHERE destination = 'quarantine') AS quarantined_rows,
  count(*) FILTER (WHERE destination = 'quarantine') / count(*) AS quarantine_rate
FROM routed GROUP BY file_id"""
)
QUALITY_BY_PROVIDER = (
    _SCORED
    + f"""
SELECT m.provider, count(*) AS rows, count(*) FILTER (WHERE destination = 'quarantine') AS quarantined_rows,
  count(*) FILTER (WHERE destination = 'quarantine') / count(*) AS quarantine_rate,
  count(*) FILTER (WHERE {_ALT}) AS alternate_layout_rows
FROM routed s LEFT JOIN feed_files m USING (file_id) GROUP BY m.provider"""
)
TOP_FAILING_DEVICES = (
    _SCORED
    + """
SELECT CAST(row_number() OVER (ORDER BY quarantined_rows DESC, device_id) AS INTEGER) AS rank, device_id,
  quarantined_rows, rows
FROM (SELECT coalesce(p[20], '') AS device_id, count(*) FILTER (WHERE destination = 'quarantine') AS quarantined_rows,
        count(*) AS rows FROM routed GROUP BY 1)
ORDER BY quarantined_rows DESC, device_id LIMIT 20"""
)
QUALITY_BY_DEVICE_DAY = (
    _SCORED
    + """
SELECT coalesce(p[20], '') AS device_id, journey_date, count(*) AS rows,
  count(*) FILTER (WHERE destination = 'quarantine') AS quarantined_rows
FROM routed GROUP BY 1, 2"""
)

ROUTING_FIRST_LOAD = (
    "WITH "
    + scored_ctes(
        lines_source=(
            "SELECT DISTINCT j.file_id, j.line_no, j.loaded_at, j.line FROM journey_lines j "
            "JOIN (SELECT file_id, min(loaded_at) AS loaded_at FROM journey_lines GROUP BY file_id) f "
            "USING (file_id, loaded_at)"
        )
    )
    + f"\nSELECT {_KEYS}, destination, score, rules_failed, journey_date FROM routed"
)
ROUTING_ENABLED_RULES = (
    "WITH " + scored_ctes(rules_source=ENABLED_RULES)
    + f"\nSELECT {_KEYS}, destination, score, rules_failed, journey_date FROM routed"
)
_FEBRUARY = ", ".join(f"'2024-02-{d:02d}'" for d in range(1, 30))
ROUTING_FEBRUARY = ROUTING + f" WHERE journey_date IN ({_FEBRUARY})"

_IMPACT = (
    "WITH "
    + scored_ctes(prefix="b_")
    + ",\n"
    + scored_ctes(rules_source=PUBLISHED_RULES, prefix="a_", shared_lines="b_lines")
    + """,
moved AS (
  SELECT b.file_id, b.line_no, b.loaded_at, b.journey_date, b.destination AS destination_before,
    a.destination AS destination_after, b.rules_failed AS rules_failed_before, a.rules_failed AS rules_failed_after
  FROM b_routed b JOIN a_routed a USING (rid)
  WHERE b.destination <> a.destination)"""
)
RULE_CHANGE_IMPACT = (
    _IMPACT
    + f"\nSELECT {_KEYS}, destination_before, destination_after, rules_failed_before, rules_failed_after FROM moved"
)
PROMOTED = (
    _IMPACT
    + f"\nSELECT {_KEYS}, journey_date, rules_failed_after AS rules_failed FROM moved "
    "WHERE destination_before = 'quarantine' AND destination_after = 'clean'"
)

QUARANTINE_RATE_BY_HOUR = (
    _SCORED
    + """
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS rows,
  count(*) FILTER (WHERE destination = 'quarantine') AS quarantined_rows
FROM routed GROUP BY 1"""
)

RULE_COVERAGE = (
    _SCORED
    + """
SELECT c.field_one, c.rules, c.severe_rules, c.known_field, coalesce(x.failed_rows, 0) AS failed_rows
FROM (SELECT field AS field_one, count(*) AS rules, count(*) FILTER (WHERE sev = 'High') AS severe_rules,
        field IN ('Journey ID', 'Timestamp', 'LATITUDE', 'LONGITUDE', 'BEARING', 'GPS_FIX_STATUS', 'VEHICLE_SPEED',
          'ENGINE_RPM', 'MAF', 'X_AVERAGE', 'Y_AVERAGE', 'Z_AVERAGE', 'Project Identifier', 'TSP Sequential Journey ID',
          'Device Sequential Journey ID', 'Journey Start Date', 'Device Identifier', 'Vehicle Identifier',
          'Device Identifier Type', 'Vehicle Identifier Type', 'fileName') AS known_field
      FROM rules GROUP BY field) c
LEFT JOIN (SELECT r.field AS field_one, count(DISTINCT e.rid) AS failed_rows
           FROM ev e JOIN rules r USING (pos) WHERE NOT e.ok GROUP BY r.field) x USING (field_one)"""
)

QUARANTINE_BACKLOG = (
    _SCORED
    + """
SELECT m.provider, s.journey_date, count(*) AS quarantined_rows, min(s.loaded_at) AS first_loaded_at,
  max(s.loaded_at) AS last_loaded_at,
  (epoch(TIMESTAMP '2024-04-01 00:00:00') - epoch(min(s.loaded_at))) / 3600.0 AS max_wait_hours
FROM routed s LEFT JOIN feed_files m USING (file_id)
WHERE s.destination = 'quarantine'
GROUP BY m.provider, s.journey_date"""
)

FAILING_VALUES = (
    "WITH " + scored_ctes().replace("r.pos, r.descr, r.sev, r.kind", "r.doc_id, r.pos, r.descr, r.sev, r.kind")
    .replace("SELECT r.rid, r.pos, r.descr, r.sev,", "SELECT r.rid, r.doc_id, r.val, r.pos, r.descr, r.sev,")
    .replace("AS pos,", "AS pos, doc_id,")
    + "\nSELECT doc_id, val AS value, count(*) AS lines FROM ev WHERE NOT ok GROUP BY ALL"
)

SQL = {
    "failing_values": FAILING_VALUES,
    "quarantine_backlog": QUARANTINE_BACKLOG,
    "rule_coverage": RULE_COVERAGE,
    "stream_quarantine_rate_by_hour": QUARANTINE_RATE_BY_HOUR,
    "stream_rule_failure_counts": RULE_FAILURE_COUNTS,
    "check_max_length": PROJECT_IDENTIFIER_TOO_LONG,
    "check_not_blank": BLANK_JOURNEY_ID,
    "check_int_range": BEARING_OUT_OF_RANGE,
    "check_float_range": LATITUDE_OUT_OF_RANGE,
    "check_string_equals": DEVICE_TYPE_NOT_IMEI,
    "check_int_compare": SPEED_ABOVE_LIMIT,
    "check_start_format": START_DATE_MISSHAPEN,
    "check_timestamp_range": POINT_TIME_OUT_OF_RANGE,
    "check_vin": BAD_VIN,
    "check_imei": BAD_IMEI,
    "check_integer": RPM_NOT_INTEGER,
    "check_date_format": JOURNEY_DATE_NOT_A_DATE,
    "name_journey_fields": NAMED_JOURNEY_FIELDS,
    "score_journey_lines": LINE_SCORES,
    "ingest_journeys": ROUTING,
    "journey_clean_rows": CLEAN_ROWS,
    "journey_quarantine_rows": QUARANTINE_ROWS,
    "journey_rule_failures": RULE_FAILURES,
    "rule_failure_counts": RULE_FAILURE_COUNTS,
    "quality_by_journey_date": QUALITY_BY_JOURNEY_DATE,
    "quality_by_file": QUALITY_BY_FILE,
    "quality_by_provider": QUALITY_BY_PROVIDER,
    "top_failing_devices": TOP_FAILING_DEVICES,
    "quality_by_device_day": QUALITY_BY_DEVICE_DAY,
    "ingest_journeys_first_load": ROUTING_FIRST_LOAD,
    "ingest_journeys_enabled_rules": ROUTING_ENABLED_RULES,
    "reingest_date_range": ROUTING_FEBRUARY,
    "ingest_new_files": ROUTING,
    "stream_ingest_journeys": ROUTING,
}
