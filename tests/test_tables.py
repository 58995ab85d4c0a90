"""Writes of the clean and quarantine tables: round trips, reruns and partition rewrites."""

import os
import threading
from pyspark.sql import functions as F

from conftest import data_dir
from roadrule.operators import routing as RT
from roadrule.plans import ingest as I
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.sources import tables as T

BASE = data_dir("sf0.001")


def _lines(spark):
    return T.read_lines(spark, T.table_path(BASE, "journey_lines"))


def _read(spark, path, schema):
    return spark.read.schema(schema).parquet(path)


def test_ingest_round_trip_and_append(spark, scratch):
    lines = _lines(spark)
    rules = I.stored_rules(spark, BASE)
    clean, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    routing = I.ingest(lines, rules, clean, quarantine, JOURNEY_AS_OF).collect()
    n = lines.count()
    c, q = _read(spark, clean, RT.CLEAN_SCHEMA), _read(spark, quarantine, RT.QUARANTINE_SCHEMA)
    assert c.count() + q.count() == n == len(routing)
    assert c.count() == sum(1 for r in routing if r.destination == "clean")
    # Lines too short for a journey date land in the NULL partition.
    short = sum(1 for r in routing if r.journey_date is None or r.journey_date == "")
    nulls = c.where(F.col("journey_date").isNull()).count() + q.where(F.col("journey_date").isNull()).count()
    assert nulls == short
    # A rerun appends again, as a second delivery would.
    I.ingest(lines, rules, clean, quarantine, JOURNEY_AS_OF)
    assert _read(spark, clean, RT.CLEAN_SCHEMA).count() + _read(spark, quarantine, RT.QUARANTINE_SCHEMA).count() == 2 * n


def test_first_load_rerun_is_idempotent(spark, scratch):
    lines = I.first_loads(_lines(spark))
    rules = I.stored_rules(spark, BASE)
    clean, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    I.ingest(lines, rules, clean, quarantine, JOURNEY_AS_OF, replace=True)
    first = sorted(_read(spark, clean, RT.CLEAN_SCHEMA).collect())
    I.ingest(lines, rules, clean, quarantine, JOURNEY_AS_OF, replace=True)
    assert sorted(_read(spark, clean, RT.CLEAN_SCHEMA).collect()) == first
    assert _read(spark, clean, RT.CLEAN_SCHEMA).count() + _read(spark, quarantine, RT.QUARANTINE_SCHEMA).count() == lines.count()


def test_reingest_replaces_only_its_dates(spark, scratch):
    lines = _lines(spark)
    rules = I.stored_rules(spark, BASE)
    clean, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    I.ingest(lines, rules, clean, quarantine, JOURNEY_AS_OF)
    before = sorted(_read(spark, clean, RT.CLEAN_SCHEMA).collect())
    for _ in range(2):
        I.reingest(lines, rules, "2024-02-01", "2024-02-29", clean, quarantine, JOURNEY_AS_OF)
    assert sorted(_read(spark, clean, RT.CLEAN_SCHEMA).collect()) == before


def test_a_second_audit_replaces_the_reports(spark, scratch):
    from roadrule.operators.report import write_reports

    report = spark.createDataFrame(
        [(1, "2024-01-05", 1, "first"), (1, "2024-01-05", 2, "second")], "file_id long, loaded_at string, line_seq int, text string"
    )
    for _ in range(2):
        write_reports(report, f"{scratch}/reports")
    assert [r.value for r in spark.read.text(f"{scratch}/reports/*/*").collect()] == ["first", "second"]


def test_results_do_not_follow_the_session_time_zone(spark):
    from roadrule.plans import feed_health, score_checks

    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            lag = feed_health.late_journey_lines(spark, BASE).agg(F.count("*"), F.round(F.sum("lag_hours"), 3))
            found.append((tuple(lag.first()), score_checks.check_recent_date(spark, BASE).count()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_reingest_clears_a_date_that_moves_table(spark, scratch):
    # Made-up lines: after a rule change the only line of 2024-02-03 moves from clean to quarantine.
    import datetime as dt

    from roadrule.operators import rules as R

    fields = ["J1", "2024-02-03 08:30:15.000", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "", "", "",
              "", "1", "1", "2024-02-03-08-00-00", "000000000000001", "TESTVIN0000000001", "IMEI", "VIN",
              "f.csv", "2024-02-03"]
    other = list(fields)
    other[24] = "2024-03-03"
    lines = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 2, 4), ",".join(fields)), (1, 2, dt.datetime(2024, 2, 4), ",".join(other))],
        "file_id bigint, line_no int, loaded_at timestamp, line string",
    )
    lenient = [R.Rule(1, 1, "", "", "no id", "Journey ID", "", "", "", "ISBLANK", "High")]
    strict = lenient + [R.Rule(2, 2, "", "", "no project", "Project Identifier", "", "", "", "ISBLANK", "High")]
    clean, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    I.ingest(lines, lenient, clean, quarantine, JOURNEY_AS_OF)
    for _ in range(2):
        I.reingest(lines, strict, "2024-02-01", "2024-02-29", clean, quarantine, JOURNEY_AS_OF)
    c = [r.journey_date for r in _read(spark, clean, RT.CLEAN_SCHEMA).collect()]
    q = [r.journey_date for r in _read(spark, quarantine, RT.QUARANTINE_SCHEMA).collect()]
    assert c == ["2024-03-03"] and q == ["2024-02-03"]


def test_folders_of_text_files_are_listed_in_few_tasks(spark, scratch):
    sc = spark.sparkContext
    few = 4 * sc.defaultParallelism
    files = max(few, 32) + 20
    for i in range(files):
        os.makedirs(f"{scratch}/text/file_id={i}")
        with open(f"{scratch}/text/file_id={i}/feed.csv", "w", encoding="utf-8") as fh:
            fh.write(f"line {i}\n")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    sc.setJobGroup("listing", "listing only")
    lines = T.read_text_lines(spark, f"{scratch}/text")
    sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= few
    assert spark.conf.get(setting) == before
    assert {(r.file_id, r.line) for r in lines.collect()} == {(i, f"line {i}") for i in range(files)}


def test_scored_lines_are_stored_as_text(spark):
    rules, as_of = I.stored_rules(spark, BASE), RT.as_of_literal(JOURNEY_AS_OF)
    scored = I.score_and_store(_lines(spark), rules, as_of)
    held = spark.read.parquet(*scored.inputFiles())
    assert "line" in held.columns and not [f for f in held.schema if f.dataType.typeName() == "array"]
    expected = RT.score_journeys(_lines(spark), rules, as_of).select(*scored.columns)
    assert expected.exceptAll(scored).isEmpty() and scored.exceptAll(expected).isEmpty()


def test_text_feed_reader_keeps_lines_whole(spark, scratch):
    import os

    os.makedirs(f"{scratch}/text")
    with open(f"{scratch}/text/feed.csv", "w", encoding="utf-8") as fh:
        fh.write('a,b,,\n"x,y",z\n\n')
    rows = T.read_text_lines(spark, f"{scratch}/text").collect()
    assert sorted(r.line for r in rows) == ["", '"x,y",z', "a,b,,"]
    assert len({r.file_id for r in rows}) == 1
