"""Reference SQL for feed health, rule administration and profiles."""

from __future__ import annotations

from roadrule.plans.sql.common import DBL, INT32, TRIM, f, lenient_ts
from roadrule.plans.sql.score import ALL_ROWS

_KEYS = "file_id, line_no, loaded_at"
_BOTH = (
    "(SELECT file_id, line_no, loaded_at, line, 'journey' AS feed FROM journey_lines "
    "UNION ALL SELECT file_id, line_no, loaded_at, line, 'score' AS feed FROM score_lines)"
)

MANIFEST_RECONCILIATION = f"""
SELECT coalesce(m.file_id, l.file_id) AS file_id, m.feed, m.declared_lines,
  coalesce(l.loaded_lines, 0) AS loaded_lines, coalesce(l.loads, 0) AS loads,
  CASE WHEN m.file_id IS NULL THEN 'not announced'
       WHEN coalesce(l.loads, 0) = 0 THEN 'not loaded'
       WHEN m.declared_lines IS NOT NULL AND m.declared_lines <> coalesce(l.loaded_lines, 0) THEN 'count mismatch'
       ELSE 'ok' END AS status
FROM feed_files m
FULL OUTER JOIN (SELECT file_id, count(DISTINCT line_no) AS loaded_lines, count(DISTINCT loaded_at) AS loads
                 FROM {_BOTH} GROUP BY file_id) l ON m.file_id = l.file_id"""

MISSING_FILES = f"""
SELECT file_id, file_name, feed, provider, arrived_at, arrived_at + INTERVAL 24 HOUR AS deadline FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM {_BOTH} l WHERE l.file_id = f.file_id
                  AND l.loaded_at BETWEEN f.arrived_at AND f.arrived_at + INTERVAL 24 HOUR)"""

REDELIVERED_FILES = f"""
SELECT file_id, feed, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at, CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM (SELECT file_id, feed, line_no, loaded_at, line, count(*) AS n FROM {_BOTH} GROUP BY ALL)
GROUP BY file_id, feed
HAVING count(DISTINCT loaded_at) >= 2 OR sum(n - 1) > 0"""


def _jv(i: int) -> str:
    return f"coalesce(string_split(line, ',')[{i + 1}], '')"


DUPLICATE_POINTS = f"""
SELECT device_id, journey_id, point_time, count(*) AS rows, count(DISTINCT line) AS distinct_lines,
  count(DISTINCT file_id) AS files
FROM (SELECT {f(TRIM, _jv(19))} AS device_id, {f(TRIM, _jv(0))} AS journey_id, {f(TRIM, _jv(1))} AS point_time,
        line, file_id FROM journey_lines)
WHERE journey_id <> '' AND point_time <> ''
GROUP BY ALL HAVING count(*) >= 2"""

_HEAD = f"substr({f(TRIM, _jv(1))}, 1, 19)"
LATE_LINES = f"""
SELECT j.file_id, j.line_no, j.loaded_at, j.point_time, m.arrived_at,
  (epoch_us(m.arrived_at) - epoch_us(j.point_time)) / 3600e6 AS lag_hours
FROM (SELECT {_KEYS}, CASE WHEN regexp_full_match({_HEAD}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({_HEAD}, '%Y-%m-%d %H:%M:%S') END AS point_time FROM journey_lines) j
JOIN feed_files m USING (file_id)
WHERE j.point_time IS NOT NULL AND (epoch_us(m.arrived_at) - epoch_us(j.point_time)) / 3600e6 > 48"""

PROVIDER_LATENESS = f"""
SELECT provider, CAST(point_time AS DATE) AS point_date, count(*) AS points,
  count(*) FILTER (arrived_at > point_time + INTERVAL 48 HOUR) AS late_points,
  count(*) FILTER (arrived_at > point_time + INTERVAL 48 HOUR) / count(*) AS late_share
FROM (SELECT DISTINCT {_KEYS}, CASE WHEN regexp_full_match({_HEAD}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({_HEAD}, '%Y-%m-%d %H:%M:%S') END AS point_time
      FROM journey_lines j
      WHERE loaded_at = (SELECT min(loaded_at) FROM journey_lines f WHERE f.file_id = j.file_id)) p
JOIN feed_files USING (file_id)
WHERE point_time > TIMESTAMP '2013-01-01 00:00:00' AND point_time < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY ALL"""

_SLOTS = ["data_set", "enable", "error_description", "operator_one", "value_one", "value_two", "rule_type", "severity"]
_CHANGES = ", ".join(
    f"CASE WHEN coalesce(d.{s}, '') <> coalesce(p.{s}, '') THEN '{s}' END" for s in _SLOTS
)
RULE_VERSIONS = f"""
WITH v AS (SELECT *, coalesce(field_one, '') AS field, CAST(row_number() OVER (
    PARTITION BY rule_order, coalesce(field_one, '') ORDER BY indexed_at, doc_id) AS INTEGER) AS version FROM rule_log)
SELECT d.doc_id, d.rule_order, d.field AS field_one, d.version, d.indexed_at, n.indexed_at AS replaced_at,
  CASE WHEN d.version > 1 THEN [x FOR x IN [{_CHANGES}] IF x IS NOT NULL] END AS changed_slots
FROM v d
LEFT JOIN v p ON p.rule_order IS NOT DISTINCT FROM d.rule_order AND p.field = d.field AND p.version = d.version - 1
LEFT JOIN v n ON n.rule_order IS NOT DISTINCT FROM d.rule_order AND n.field = d.field AND n.version = d.version + 1"""

JOURNEY_DATE_MISMATCH = f"""
SELECT {_KEYS}, string_split(line, ',')[25] AS journey_date, {_jv(18)} AS journey_start_date
FROM journey_lines
WHERE len(string_split(line, ',')) >= 25 AND {f(TRIM, _jv(24))} <> '' AND {f(TRIM, _jv(18))} <> ''
  AND {f(TRIM, _jv(24))} <> substr({f(TRIM, _jv(18))}, 1, 10)"""

MALFORMED_LINES = f"""
SELECT {_KEYS}, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, line FROM journey_lines
WHERE len(string_split(line, ',')) <> 25"""

FIELD_COUNTS = """
SELECT file_id, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, count(*) AS rows
FROM journey_lines GROUP BY ALL"""

JOURNEY_FIELD_PROFILE = """
WITH pairs AS (
  SELECT u.position, u.value FROM (SELECT string_split(line, ',') AS p FROM journey_lines) l,
  LATERAL (SELECT unnest(range(len(l.p))) AS position, unnest(l.p) AS value) u
  WHERE u.position < 25)
SELECT CAST(pos.position AS INTEGER) AS position, count(p.value) AS present_rows,
  count(*) FILTER (WHERE p.value = '') AS empty_rows,
  count(DISTINCT p.value) FILTER (WHERE p.value <> '') AS distinct_values,
  CAST(min(length(p.value)) FILTER (WHERE p.value <> '') AS INTEGER) AS min_length,
  CAST(max(length(p.value)) FILTER (WHERE p.value <> '') AS INTEGER) AS max_length
FROM (SELECT unnest(range(25)) AS position) pos LEFT JOIN pairs p USING (position)
GROUP BY pos.position"""

_PAIRS = f"""pairs AS (
  SELECT device_id, vin, count(*) AS n FROM (
    SELECT {f(TRIM, _jv(19))} AS device_id, {f(TRIM, _jv(20))} AS vin FROM journey_lines)
  WHERE regexp_full_match(device_id, '[0-9]{{15}}') AND regexp_full_match(vin, '[A-Z0-9]{{17}}')
  GROUP BY ALL)"""

DEVICE_VIN_CONFLICTS = f"""WITH {_PAIRS}
SELECT device_id, list_sort(list(vin)) AS vins, CAST(sum(n) AS BIGINT) AS rows FROM pairs
GROUP BY device_id HAVING count(*) >= 2"""

SCORE_VIN_MISMATCH = f"""WITH {_PAIRS}, {ALL_ROWS}
SELECT r.file_id, r.line_no, r.loaded_at, r.imei, r.vin FROM records r
WHERE r.imei IN (SELECT device_id FROM pairs)
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.device_id = r.imei AND p.vin = r.vin)"""

SCORED_WITHOUT_JOURNEYS = f"""WITH {ALL_ROWS}
SELECT imei, count(*) AS records, count(DISTINCT file_id) AS files FROM records
WHERE regexp_full_match(imei, '[0-9]{{15}}')
  AND imei NOT IN (SELECT {f(TRIM, _jv(19))} FROM journey_lines)
GROUP BY imei"""

JOURNEYS_WITHOUT_SCORES = f"""WITH {ALL_ROWS}
SELECT device_id, count(*) AS rows FROM (SELECT {f(TRIM, _jv(19))} AS device_id FROM journey_lines)
WHERE regexp_full_match(device_id, '[0-9]{{15}}') AND device_id NOT IN (SELECT imei FROM records)
GROUP BY device_id"""

_FILLED = (
    "SELECT doc_id, rule_order, indexed_at, coalesce(data_set, '') AS data_set, coalesce(enable, '') AS enable, "
    "coalesce(error_description, '') AS error_description, coalesce(field_one, '') AS field_one, "
    "coalesce(operator_one, '') AS operator_one, coalesce(value_one, '') AS value_one, "
    "coalesce(value_two, '') AS value_two, coalesce(rule_type, '') AS rule_type, coalesce(severity, '') AS severity "
    "FROM rule_store"
)
_KINDS = (
    "'VALIDLENGTH', 'ISBLANK', 'BETWEEN_INT', 'BETWEEN_FL', 'COMPARATOR_STRING', 'COMPARATOR_NUM', "
    "'JOURNEYDATEFORMAT', 'TIMESTAMPFORMAT', 'VALIDVIN', 'VALIDIMEI'"
)
_NAMES = (
    "'Journey ID', 'Timestamp', 'LATITUDE', 'LONGITUDE', 'BEARING', 'GPS_FIX_STATUS', 'VEHICLE_SPEED', "
    "'ENGINE_RPM', 'MAF', 'X_AVERAGE', 'Y_AVERAGE', 'Z_AVERAGE', 'Project Identifier', "
    "'TSP Sequential Journey ID', 'Device Sequential Journey ID', 'Journey Start Date', 'Device Identifier', "
    "'Vehicle Identifier', 'Device Identifier Type', 'Vehicle Identifier Type', 'fileName'"
)
_BAD_PARAM = f"""CASE upper(rule_type)
  WHEN 'VALIDLENGTH' THEN {f(INT32, 'value_one')} IS NULL
  WHEN 'BETWEEN_INT' THEN NOT regexp_full_match(value_one, '[+-]?[0-9]+')
       OR NOT regexp_full_match(value_two, '[+-]?[0-9]+')
  WHEN 'BETWEEN_FL' THEN {f(DBL, 'value_one')} IS NULL OR {f(DBL, 'value_two')} IS NULL
  WHEN 'COMPARATOR_NUM' THEN NOT regexp_full_match(value_one, '[+-]?[0-9]+')
       OR {f(TRIM, 'operator_one')} NOT IN ('=', '!=', '<', '<=', '>', '>=')
  WHEN 'COMPARATOR_STRING' THEN value_one = ''
  ELSE false END"""
LINT_RULES = f"""WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY rule_order, data_set, enable, error_description, field_one, operator_one,
    value_one, value_two, rule_type, severity) AS copies FROM ({_FILLED}))
SELECT doc_id, problem FROM (
  SELECT doc_id, 'unknown type' AS problem FROM r WHERE upper(rule_type) NOT IN ({_KINDS})
  UNION ALL SELECT doc_id, 'unknown field' FROM r WHERE field_one NOT IN ({_NAMES})
  UNION ALL SELECT doc_id, 'bad parameter' FROM r WHERE {_BAD_PARAM}
  UNION ALL SELECT doc_id, 'unknown severity' FROM r WHERE severity NOT IN ('High', 'Low')
  UNION ALL SELECT doc_id, 'disabled' FROM r WHERE lower({f(TRIM, 'enable')}) = 'false'
  UNION ALL SELECT doc_id, 'other data set' FROM r WHERE lower({f(TRIM, 'data_set')}) NOT IN ('journey', '')
  UNION ALL SELECT doc_id, 'duplicate' FROM r WHERE copies > 1
  UNION ALL SELECT doc_id, 'no order' FROM r WHERE rule_order IS NULL)"""

DUPLICATE_RULES = """
SELECT data_set, enable, error_description, field_one, operator_one, value_one, value_two, rule_type, severity,
  count(*) AS copies, list_sort(list(doc_id)) AS doc_ids, min(indexed_at) AS first_indexed_at
FROM rule_store GROUP BY ALL HAVING count(*) >= 2"""

JOURNEY_GAPS = f"""
WITH pts AS (
  SELECT {f(TRIM, _jv(19))} AS device_id, {f(TRIM, _jv(0))} AS journey_id,
    CASE WHEN regexp_full_match({_HEAD}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime({_HEAD}, '%Y-%m-%d %H:%M:%S') END AS t
  FROM journey_lines
  WHERE {lenient_ts(_jv(1))} > TIMESTAMP '2013-01-01 00:00:00' AND {lenient_ts(_jv(1))} < TIMESTAMP '2024-04-01 00:00:00'),
seq AS (
  SELECT device_id, journey_id, t AS gap_start,
    lead(t) OVER (PARTITION BY device_id, journey_id ORDER BY t) AS gap_end
  FROM pts WHERE t IS NOT NULL AND journey_id <> '')
SELECT device_id, journey_id, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 60.0 AS gap_minutes
FROM seq WHERE gap_end IS NOT NULL AND (epoch(gap_end) - epoch(gap_start)) / 60.0 > 30"""

_FOLDED = "translate({x}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
MISTYPED_IDENTIFIERS = f"""WITH {ALL_ROWS},
scored AS (SELECT DISTINCT {f(TRIM, 'imei')} AS imei, {f(TRIM, 'vin')} AS vin FROM records),
known AS (
  SELECT 'IMEI' AS kind, imei AS known_value, vin AS other FROM scored WHERE regexp_full_match(imei, '[0-9]{{15}}')
  UNION ALL SELECT 'VIN', vin, imei FROM scored WHERE regexp_full_match(vin, '[A-Z0-9]{{17}}')),
pairs AS (SELECT {f(TRIM, _jv(19))} AS device, {f(TRIM, _jv(20))} AS vehicle FROM journey_lines),
seen AS (
  SELECT 'IMEI' AS kind, device AS value, vehicle AS other FROM pairs WHERE device <> ''
  UNION ALL SELECT 'VIN', vehicle, device FROM pairs WHERE vehicle <> ''),
near AS (
  SELECT kind, value, known_value, CASE WHEN {f(_FOLDED, 'value')} = known_value THEN 0 ELSE 1 END AS distance
  FROM (SELECT DISTINCT kind, value FROM seen) s JOIN (SELECT DISTINCT kind, known_value FROM known) k USING (kind)
  WHERE damerau_levenshtein({f(_FOLDED, 'value')}, known_value) <= 1
    AND NOT EXISTS (SELECT 1 FROM known x WHERE x.kind = s.kind AND x.known_value = s.value))
SELECT n.kind, n.value, n.known_value, n.distance, count(*) AS lines,
  count(*) FILTER (s.other <> '' AND EXISTS (
    SELECT 1 FROM known k WHERE k.kind = n.kind AND k.known_value = n.known_value AND k.other = s.other)) AS paired_lines
FROM near n JOIN seen s USING (kind, value) GROUP BY ALL"""

SQL = {
    "provider_lateness": PROVIDER_LATENESS,
    "journey_gaps": JOURNEY_GAPS,
    "manifest_reconciliation": MANIFEST_RECONCILIATION,
    "stream_missing_files": MISSING_FILES,
    "redelivered_files": REDELIVERED_FILES,
    "duplicate_journey_points": DUPLICATE_POINTS,
    "late_journey_lines": LATE_LINES,
    "journey_date_mismatch": JOURNEY_DATE_MISMATCH,
    "malformed_journey_lines": MALFORMED_LINES,
    "field_count_profile": FIELD_COUNTS,
    "journey_field_profile": JOURNEY_FIELD_PROFILE,
    "device_vin_conflicts": DEVICE_VIN_CONFLICTS,
    "score_vin_mismatch": SCORE_VIN_MISMATCH,
    "score_devices_without_journeys": SCORED_WITHOUT_JOURNEYS,
    "journey_devices_without_scores": JOURNEYS_WITHOUT_SCORES,
    "mistyped_identifiers": MISTYPED_IDENTIFIERS,
}
