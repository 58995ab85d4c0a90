"""Reference SQL (DuckDB dialect) stating what each query returns."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the tables registered as views by name."""
    from roadrule.plans.sql import health, journey, rule_changes, score, trips

    out: dict[str, str] = {}
    for module in (journey, score, health, rule_changes, trips):
        out.update(module.SQL)
    return out
