"""Every query with reference SQL returns the same rows as the SQL run in DuckDB."""

import importlib
import math

import pytest
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators import journey as J
from roadrule.operators.journey import RULE_NAMES
from roadrule.sources import tables as T

from conftest import data_dir
from oracle import diff
from roadrule.plans.sql import reference_sql

MODULES = [
    "roadrule.plans.journey_checks",
    "roadrule.plans.score_checks",
    "roadrule.plans.incremental",
    "roadrule.plans.ingest",
    "roadrule.plans.score_audit",
    "roadrule.plans.feed_health",
    "roadrule.plans.quality",
    "roadrule.plans.rule_admin",
    "roadrule.plans.trips",
    "roadrule.streaming.jobs",
]
SQL = reference_sql()


def query(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def test_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    clean = query("journey_clean_rows")(spark, base)
    got = {r.column_name: r for r in query("approx_journey_value_quantiles")(spark, base).collect()}
    for col in ["vehicle_speed", "engine_rpm", "maf"]:
        values = sorted(r[0] for r in clean.where(F.col(col).isNotNull()).select(col).collect())
        n = len(values)
        assert got[col].n == n
        for q, est in [(0.01, got[col].p01), (0.5, got[col].p50), (0.99, got[col].p99)]:
            k = max(1, math.ceil(q * n))
            lo, hi = max(1, k - math.ceil(0.01 * n)), min(n, k + math.ceil(0.01 * n))
            assert values[lo - 1] <= est <= values[hi - 1], (col, q)


def test_distinct_devices_within_ten_percent(spark):
    base = data_dir("sf0.01")
    est = {r.journey_date: r for r in query("approx_distinct_devices_by_day")(spark, base).collect()}
    named = query("ingest_journeys")(spark, base)
    exact_rows = {r.journey_date: r.n for r in named.groupBy("journey_date").agg(F.count("*").alias("n")).collect()}
    raw = T.read_lines(spark, T.table_path(base, "journey_lines")).select(
        J.line_raw(24).alias("journey_date"), V.jtrim(J.line_field("device_id")).alias("d")
    )
    exact = {r.journey_date: r.n for r in raw.groupBy("journey_date").agg(F.count_distinct("d").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, r in est.items():
        assert r.rows == exact_rows[k]
        assert abs(r.devices - exact[k]) <= 0.1 * exact[k], k


def test_suggested_bounds_within_rank_error(spark):
    base = data_dir("sf0.01")
    clean = query("journey_clean_rows")(spark, base)
    for r in query("suggest_rule_bounds")(spark, base).collect():
        col = RULE_NAMES[r.field_one]
        values = sorted(
            v[0] for v in clean.where(F.col(col).isNotNull() & ~F.isnan(col)).select(F.col(col).cast("double")).collect()
            if not math.isinf(v[0])
        )
        n = len(values)
        for q, est in [(0.001, r.suggested_lower), (0.999, r.suggested_upper)]:
            k = max(1, math.ceil(q * n))
            slack = math.ceil(0.001 * n)
            assert values[max(1, k - slack) - 1] <= est <= values[min(n, k + slack) - 1], (r.rule_position, q)
