"""Jobs that keep tables over several runs: new loads, stopped runs, merges and replaced dates."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roadrule.operators import routing as RT
from roadrule.operators import rules as R
from roadrule.plans import incremental
from roadrule.plans import ingest as I
from roadrule.plans import score_audit as SA
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.sources import tables as T
from roadrule.streaming.journeys import IngestLayout, read_clean, read_quarantine

BASE = data_dir("sf0.001")
NO_ID = R.Rule(1, 1, "", "", "no id", "Journey ID", "", "", "", "ISBLANK", "High")
NO_PROJECT = R.Rule(2, 2, "", "", "no project", "Project Identifier", "", "", "", "ISBLANK", "High")


def made_up_lines(spark, *rows):
    """Lines made up for these tests, from (file, line number, day of loading, journey id, journey date)."""
    data = [
        (file_id, line_no, dt.datetime(2024, 3, day), f"{journey},,1,1,1,1,1,1,1,1,1,1,,,,,1,1,,1,V,IMEI,VIN,f.csv,{date}")
        for file_id, line_no, day, journey, date in rows
    ]
    return spark.createDataFrame(data, T.LINES_SCHEMA)


def contents(spark, layout):
    tables = read_clean(spark, layout), read_quarantine(spark, layout)
    return [sorted(r[0] for r in t.select("journey_id").collect()) for t in tables]


def test_a_later_load_of_a_known_file_is_taken_once(spark, scratch):
    layout = IngestLayout(f"{scratch}/ingest")
    first = made_up_lines(spark, (1, 1, 1, "a", "2024-03-01"), (1, 1, 1, "a", "2024-03-01"), (1, 2, 1, "", "2024-03-01"))
    grown = first.union(made_up_lines(spark, (1, 1, 2, "b", "2024-03-01"), (2, 1, 2, "c", "2024-03-02")))
    incremental.ingest_new_loads(first, [NO_ID], JOURNEY_AS_OF, layout)
    # The same rows stored in other files are no new loads.
    for feed in (grown, grown.repartition(5), grown):
        routing = incremental.ingest_new_loads(feed, [NO_ID], JOURNEY_AS_OF, layout)
        assert routing.count() == 5
        assert contents(spark, layout) == [["a", "a", "b", "c"], [""]]


def test_a_run_stopped_between_its_tables_is_done_again(spark, scratch, monkeypatch):
    layout = IngestLayout(f"{scratch}/ingest")
    lines = made_up_lines(spark, (1, 1, 1, "a", "2024-03-01"), (1, 2, 1, "", "2024-03-01"))
    incremental.ingest_new_loads(lines, [NO_ID], JOURNEY_AS_OF, layout)
    lines = lines.union(made_up_lines(spark, (2, 1, 2, "b", "2024-03-02"), (2, 2, 2, "", "2024-03-02")))

    def stop(scored):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(RT, "quarantine_rows", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.ingest_new_loads(lines, [NO_ID], JOURNEY_AS_OF, layout)
    assert contents(spark, layout) == [["a", "b"], [""]]
    incremental.ingest_new_loads(lines, [NO_ID], JOURNEY_AS_OF, layout)
    assert contents(spark, layout) == [["a", "b"], ["", ""]]


def test_loads_merge_into_device_scores_in_any_order(spark, scratch):
    records = SA.validated(SA.score_lines(spark, BASE)).cache()
    loads = sorted(r[0] for r in records.select("loaded_at").distinct().collect())[-4:]
    want = sorted(SA.latest_device_scores(records.where(F.col("loaded_at").isin(*loads))).collect())
    for name, order in [("forward", loads), ("backward", loads[::-1])]:
        for load in order:
            table = SA.merge_device_scores(records.where(F.col("loaded_at") == load), f"{scratch}/{name}")
        assert sorted(table.collect()) == want
    records.unpersist()


def test_text_audit_finds_each_header_and_ignores_line_ends(spark, scratch):
    # Made-up score records; the header comes again inside the first file.
    record = "01/05/2024,1234567,1,A,B,V,{},,,,,,,,,,,,,,ACTUARIAL VALID;,,,,,,,,"
    header = ",".join(SA.S.HEADER)
    files = {1: "\r\n".join([header, record.format("1" * 15), header, record.format("2" * 15), ""]), 2: header + "\n"}
    for file_id, text in files.items():
        folder = f"{scratch}/files/file_id={file_id}/loaded_at=2024-01-05 06%3A00%3A00"
        os.makedirs(folder)
        with open(f"{folder}/scores.csv", "w", newline="", encoding="utf-8") as out:
            out.write(text)
    for _ in range(2):
        rows = SA.run_text_audit_job(spark, f"{scratch}/files", f"{scratch}/reports").orderBy("file_id").collect()
    assert [(r.record_count, r.imeis_unique, r.actuarial_valid_count, r.file_valid) for r in rows] == [
        (2, True, 2, True), (0, True, 0, True)
    ]
    assert rows[0].loaded_at == dt.datetime(2024, 1, 5, 6)
    reports = spark.read.text(f"{scratch}/reports")
    assert reports.where("value = 'File is valid'").count() == 2


def test_text_files_append_to_existing_catalog_tables(spark, scratch):
    names = {"clean_points": RT.CLEAN_SCHEMA, "bad_points": RT.QUARANTINE_SCHEMA}
    for name, schema in names.items():
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY (journey_date) LOCATION '{scratch}/{name}'")
    try:
        lines = made_up_lines(spark, (1, 1, 1, "a", "2024-03-01"), (1, 2, 1, "", "2024-03-01"), (1, 3, 1, "b", ""))
        lines.select("line").write.text(f"{scratch}/text")
        rules = T.table_path(BASE, "rule_store")
        for run in (1, 2):
            added = I.run_text_ingest_job(spark, f"{scratch}/text", rules, *names, JOURNEY_AS_OF)
            assert added.count() == 3
            assert sum(spark.table(n).count() for n in names) == 3 * run
        assert {r.journey_date for r in added.collect()} == {"2024-03-01", None}
    finally:
        for name in names:
            spark.sql(f"DROP TABLE {name}")
