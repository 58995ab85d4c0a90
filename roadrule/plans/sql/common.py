"""Shared SQL text for the DuckDB reference queries.

The reference queries restate each job's result in plain SQL over the same
tables (registered as views under their table names), so that tests can
compare the Spark jobs with an independent formulation.  Fragments here are
text templates; ``{x}`` stands for the value expression.
"""

from __future__ import annotations

# Trim every character up to U+0020 from both ends.
TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
# Integer text: an optionally signed run of ASCII digits.
IS_INT = r"coalesce(regexp_full_match({x}, '[+-]?[0-9]+'), false)"
INT = r"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS HUGEINT) END)"
INT32 = r"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"
DECIMAL_RE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)"
DBL = (
    "(CASE WHEN regexp_full_match(" + TRIM + ", '" + DECIMAL_RE + "') "
    "THEN TRY_CAST(regexp_replace(" + TRIM + r", '[dDfF]$', '') AS DOUBLE) END)"
)


def f(template: str, x: str) -> str:
    return template.replace("{x}", x)


def lenient_ts(x: str) -> str:
    """Instant of lenient 'Y-M-D h:m:s.F' text (F replaces the seconds), else NULL."""
    t = f(TRIM, x)
    pat = r"'^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)\.([0-9]+)'"

    def g(i: int) -> str:
        return f"TRY_CAST(regexp_extract({t}, {pat}, {i}) AS INTEGER)"

    return (
        f"TRY(make_timestamp({g(1)}, 1, 1, 0, 0, 0) + to_months({g(2)} - 1) + to_days({g(3)} - 1)"
        f" + to_hours({g(4)}) + to_minutes({g(5)}) + to_seconds({g(7)}))"
    )


def journey_value(p: str, pos: int) -> str:
    """Journey field text at a zero-based position ('' past the end)."""
    return f"coalesce({p}[{pos + 1}], '')"


def accel(p: str, primary: int, alternate: int) -> str:
    alt = " AND ".join(f"{journey_value(p, i)} = ''" for i in (9, 10, 11))
    return f"(CASE WHEN {alt} THEN {journey_value(p, alternate)} ELSE {journey_value(p, primary)} END)"


# Rule name -> value expression over the split array ``p``.
RULE_FIELD_SQL = {
    "Journey ID": journey_value("p", 0),
    "Timestamp": journey_value("p", 1),
    "LATITUDE": journey_value("p", 2),
    "LONGITUDE": journey_value("p", 3),
    "BEARING": journey_value("p", 4),
    "GPS_FIX_STATUS": journey_value("p", 5),
    "VEHICLE_SPEED": journey_value("p", 6),
    "ENGINE_RPM": journey_value("p", 7),
    "MAF": journey_value("p", 8),
    "X_AVERAGE": accel("p", 9, 12),
    "Y_AVERAGE": accel("p", 10, 13),
    "Z_AVERAGE": accel("p", 11, 14),
    "Project Identifier": journey_value("p", 15),
    "TSP Sequential Journey ID": journey_value("p", 16),
    "Device Sequential Journey ID": journey_value("p", 17),
    "Journey Start Date": journey_value("p", 18),
    "Device Identifier": journey_value("p", 19),
    "Vehicle Identifier": journey_value("p", 20),
    "Device Identifier Type": journey_value("p", 21),
    "Vehicle Identifier Type": journey_value("p", 22),
    "fileName": journey_value("p", 23),
}


def field_case(field_col: str) -> str:
    whens = " ".join(f"WHEN {field_col} = '{name}' THEN {expr}" for name, expr in RULE_FIELD_SQL.items())
    return f"(CASE {whens} ELSE '' END)"


def _compare(a: str, op_col: str, b: str) -> str:
    ops = ["=", "!=", "<", "<=", ">", ">="]
    sql_ops = {"=": "=", "!=": "<>", "<": "<", "<=": "<=", ">": ">", ">=": ">="}
    whens = " ".join(f"WHEN '{o}' THEN {a} {sql_ops[o]} {b}" for o in ops)
    return f"(CASE lower({f(TRIM, op_col)}) {whens} ELSE false END)"


def rule_check(val: str, as_of: str) -> str:
    """Pass condition of rule row ``r`` on value ``val``."""
    v = val
    dv, lo, hi = f(DBL, v), f(DBL, "r.v1"), f(DBL, "r.v2")
    return f"""(CASE r.kind
  WHEN 'VALIDLENGTH' THEN length({v}) <= coalesce({f(INT32, 'r.v1')}, -1)
  WHEN 'ISBLANK' THEN {f(TRIM, v)} <> ''
  WHEN 'BETWEEN_INT' THEN coalesce({f(INT, v)}, -999) BETWEEN coalesce({f(INT, 'r.v1')}, -1) AND coalesce({f(INT, 'r.v2')}, -1)
  WHEN 'BETWEEN_FL' THEN NOT isnan(coalesce({dv}, -999)) AND NOT isnan(coalesce({lo}, -1)) AND NOT isnan(coalesce({hi}, -1))
       AND coalesce({dv}, -999) BETWEEN coalesce({lo}, -1) AND coalesce({hi}, -1)
  WHEN 'COMPARATOR_STRING' THEN lower({v}) = lower(r.v1)
  WHEN 'COMPARATOR_NUM' THEN {_compare(f"coalesce({f(INT, v)}, -1)", 'r.op', f"coalesce({f(INT, 'r.v1')}, -999)")}
  WHEN 'JOURNEYDATEFORMAT' THEN regexp_matches({f(TRIM, v)}, '^[0-9]+(-[0-9]+){{5}}')
  WHEN 'TIMESTAMPFORMAT' THEN coalesce({lenient_ts(v)} > TIMESTAMP '2013-01-01 00:00:00' AND {lenient_ts(v)} < TIMESTAMP '{as_of}', false)
  WHEN 'VALIDVIN' THEN regexp_full_match({f(TRIM, v)}, '[A-Z0-9]{{17}}')
  WHEN 'VALIDIMEI' THEN regexp_full_match({f(TRIM, v)}, '[0-9]{{15}}')
  ELSE false END)"""


SLOT_ORDER = (
    "coalesce(data_set, ''), coalesce(enable, ''), coalesce(error_description, ''), coalesce(field_one, ''), "
    "coalesce(operator_one, ''), coalesce(value_one, ''), coalesce(value_two, ''), coalesce(rule_type, ''), "
    "coalesce(severity, '')"
)

STORED_RULES = "SELECT * FROM rule_store"
ENABLED_RULES = (
    "SELECT DISTINCT rule_order, data_set, enable, error_description, field_one, operator_one, value_one, "
    "value_two, rule_type, severity FROM rule_store "
    f"WHERE lower({f(TRIM, 'coalesce(enable, ' + chr(39) * 2 + ')')}) <> 'false' "
    f"AND lower({f(TRIM, 'coalesce(data_set, ' + chr(39) * 2 + ')')}) IN ('journey', '')"
)


def _json_text(key: str) -> str:
    return (
        f"(CASE json_type(line, '$.{key}') WHEN 'VARCHAR' THEN json_extract_string(line, '$.{key}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(line, '$.{key}') AS VARCHAR) END)"
    )


PUBLISHED_RULES = f"""SELECT line_no,
  {_json_text('dataSet')} AS data_set, {_json_text('enable')} AS enable,
  {_json_text('errorDescription')} AS error_description, {_json_text('fieldOne')} AS field_one,
  {_json_text('operatorOne')} AS operator_one, {_json_text('valueOne')} AS value_one,
  {_json_text('valueTwo')} AS value_two, {_json_text('ruleType')} AS rule_type, {_json_text('severity')} AS severity,
  CAST(CASE WHEN json_type(line, '$.rule_order') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.rule_order') AS INTEGER)
       WHEN json_type(line, '$.rule_order') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.rule_order'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(line, '$.rule_order') AS INTEGER) END AS INTEGER) AS rule_order
FROM rule_docs
WHERE coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT'"""


def scored_ctes(rules_source: str = STORED_RULES, lines_source: str = "SELECT * FROM journey_lines",
                as_of: str = "2024-04-01 00:00:00", prefix: str = "", shared_lines: str | None = None) -> str:
    """CTEs ending in ``{prefix}routed`` (one row per line) and ``{prefix}ev`` (line x rule outcome).

    ``shared_lines`` names an existing lines CTE to score instead of a new one,
    so two rule sets can be compared row by row.
    """
    return _scored_body(rules_source, lines_source, as_of, prefix, shared_lines)


def _scored_body(rules_source: str, lines_source: str, as_of: str, prefix: str, shared_lines: str | None) -> str:
    r = f"{prefix}rules"
    lines_name = shared_lines or f"{prefix}lines"
    lines_cte = "" if shared_lines else f"""{prefix}lines AS (
  SELECT row_number() OVER () AS rid, file_id, line_no, loaded_at, line, string_split(line, ',') AS p,
    CAST(len(string_split(line, ',')) AS INTEGER) AS n
  FROM ({lines_source})),
"""
    return f"""{r} AS (
  SELECT CAST(row_number() OVER (ORDER BY rule_order NULLS LAST, {SLOT_ORDER}) AS INTEGER) AS pos,
    coalesce(error_description, '') AS descr, coalesce(field_one, '') AS field, coalesce(operator_one, '') AS op,
    coalesce(value_one, '') AS v1, coalesce(value_two, '') AS v2, upper(coalesce(rule_type, '')) AS kind,
    coalesce(severity, '') AS sev
  FROM ({rules_source})),
{lines_cte}{prefix}ev0 AS (
  SELECT l.rid, r.pos, r.descr, r.sev, r.kind, r.op, r.v1, r.v2, {field_case('r.field')} AS val
  FROM {lines_name} l CROSS JOIN {r} r),
{prefix}ev AS (
  SELECT r.rid, r.pos, r.descr, r.sev, {rule_check('r.val', as_of)} AS ok
  FROM {prefix}ev0 r),
{prefix}agg AS (
  SELECT rid,
    CAST(sum(CASE WHEN NOT ok AND sev = 'High' THEN 1 ELSE 0 END) AS INTEGER) AS failed_severe,
    string_agg(CASE WHEN NOT ok THEN descr || '; ' END, '' ORDER BY pos) AS msgs
  FROM {prefix}ev GROUP BY rid),
{prefix}scored AS (
  SELECT l.rid, l.file_id, l.line_no, l.loaded_at, l.line, l.p, l.n,
    (l.n < 10 OR (l.n < 12 AND coalesce(l.p[10], '') || coalesce(l.p[11], '') = '')) AS malformed,
    CAST(coalesce(a.failed_severe, 0) + CASE WHEN (l.n < 10 OR (l.n < 12 AND coalesce(l.p[10], '') || coalesce(l.p[11], '') = '')) THEN 1 ELSE 0 END AS INTEGER) AS score,
    coalesce(a.msgs, '') || CASE WHEN (l.n < 10 OR (l.n < 12 AND coalesce(l.p[10], '') || coalesce(l.p[11], '') = '')) THEN 'malformed record; ' ELSE '' END AS rules_failed,
    l.p[25] AS journey_date
  FROM {lines_name} l LEFT JOIN {prefix}agg a USING (rid)),
{prefix}routed AS (
  SELECT *, CASE WHEN score = 0 THEN 'clean' ELSE 'quarantine' END AS destination FROM {prefix}scored)"""
