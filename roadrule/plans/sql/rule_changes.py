"""Reference SQL for what changes to the stored rules mean for lines already loaded."""

from __future__ import annotations

from roadrule.plans.sql.common import PUBLISHED_RULES, field_case, rule_check, scored_ctes

# The audit instant of a line's first verdict is its own load time.
_CHECK_AT_LOAD = rule_check("r.val", "load").replace("TIMESTAMP 'load'", "r.loaded_at")

STALE_VERDICTS = f"""WITH {scored_ctes()},
severe AS (
  SELECT indexed_at, coalesce(field_one, '') AS field, coalesce(operator_one, '') AS op, coalesce(value_one, '') AS v1,
    coalesce(value_two, '') AS v2, upper(coalesce(rule_type, '')) AS kind
  FROM rule_store WHERE severity = 'High'),
in_force AS (
  SELECT l.rid, l.loaded_at, r.*, {field_case('r.field')} AS val
  FROM lines l JOIN severe r ON r.indexed_at <= l.loaded_at),
failed_at_load AS (SELECT DISTINCT rid FROM in_force r WHERE NOT {_CHECK_AT_LOAD}),
verdicts AS (
  SELECT n.*, CASE WHEN malformed OR f.rid IS NOT NULL THEN 'quarantine' ELSE 'clean' END AS destination_at_load
  FROM routed n LEFT JOIN failed_at_load f USING (rid))
SELECT file_id, line_no, loaded_at, destination_at_load, destination AS destination_now,
  rules_failed AS rules_failed_now, journey_date
FROM verdicts WHERE destination_at_load <> destination"""

_SLOTS = [
    "data_set", "enable", "error_description", "field_one", "operator_one", "value_one", "value_two", "rule_type", "severity"
]
_RULE = "rule_order, " + ", ".join(f"coalesce({s}, '') AS {s}" for s in _SLOTS)
RULE_SYNC = f"""
SELECT CASE WHEN max(old) = 0 THEN 'add' WHEN max(new) = 0 THEN 'remove' ELSE 'keep' END AS action,
  rule_order, {", ".join(_SLOTS)}, CAST(sum(old) AS BIGINT) AS stored
FROM (SELECT {_RULE}, 1 AS old, 0 AS new FROM rule_store
      UNION ALL SELECT {_RULE}, 0, 1 FROM ({PUBLISHED_RULES}))
GROUP BY ALL"""

SQL = {}
