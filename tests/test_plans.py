"""Plan checks: no Python UDFs anywhere, scans read only the columns they need,
small lookups are broadcast, and scoring splits each line once."""

import importlib

import pytest

from conftest import data_dir

READ_ONLY = {
    "roadrule.plans.journey_checks": [
        "check_max_length", "check_not_blank", "check_int_range", "check_float_range", "check_string_equals",
        "check_int_compare", "check_start_format", "check_timestamp_range", "check_vin", "check_imei",
        "check_integer", "check_date_format",
    ],
    "roadrule.plans.score_checks": [
        "check_required_range", "check_optional_range", "check_recent_date", "check_digits", "check_alphanumeric",
        "check_voucher", "check_pair_membership", "check_range_and_equals",
    ],
    "roadrule.plans.ingest": [
        "name_journey_fields", "score_journey_lines", "journey_clean_rows", "journey_quarantine_rows",
        "journey_rule_failures", "rule_failure_counts", "rule_coverage",
    ],
    "roadrule.plans.quality": [
        "quality_by_journey_date", "quality_by_file", "quality_by_provider", "top_failing_devices",
        "quality_by_device_day", "approx_distinct_devices_by_day", "quarantine_backlog",
    ],
    "roadrule.plans.feed_health": [
        "manifest_reconciliation", "redelivered_files", "duplicate_journey_points", "late_journey_lines",
        "journey_date_mismatch", "malformed_journey_lines", "field_count_profile", "journey_field_profile",
        "device_vin_conflicts", "score_vin_mismatch", "score_devices_without_journeys",
        "journey_devices_without_scores",
    ],
    "roadrule.plans.score_audit": [
        "score_records", "validate_score_records", "score_duplicate_imeis", "score_layout_profile",
        "score_status_counts", "score_field_profile",
    ],
}
CASES = [(m, n) for m, names in READ_ONLY.items() for n in names]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES)
def test_plan_has_no_python_and_reads_only_line_tables(spark, module, name):
    df = getattr(importlib.import_module(module), name)(spark, data_dir("sf0.001"))
    plan = _plan(df)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan, name
    # Feed scans read at most the four line columns; never a whole unrelated table.
    for line in plan.split("\n"):
        if "FileScan parquet" in line and "_lines.parquet" in line:
            cols = line.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
            assert len(cols) <= 4, (name, line)


def test_score_feed_header_lookup_is_broadcast(spark):
    from roadrule.plans import score_audit

    records = score_audit.score_records(spark, data_dir("sf0.001"))
    records.collect()  # adaptive execution decides on sizes seen
    plan = _plan(records).split("Initial Plan")[0]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scoring_splits_each_line_once(spark):
    from roadrule.plans import ingest

    df = ingest.journey_quarantine_rows(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(line") == 1


def test_timestamp_check_matches_each_point_time_once(spark):
    from roadrule.plans import journey_checks

    plan = journey_checks.check_timestamp_range(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    # Once to see whether it is readable and once to split it, both in one expression.
    assert plan.toString().count("regexp_extract(") == 2


def test_building_score_records_starts_no_job(spark):
    from roadrule.plans import score_audit

    spark.sparkContext.setJobGroup("planning", "planning only")
    score_audit.score_records(spark, data_dir("sf0.001"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
