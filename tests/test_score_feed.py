"""Driver-score records: the validation suite, per-load audits and report layout."""

import datetime as dt

from pyspark.sql import functions as F

from roadrule.operators import report as RP
from roadrule.operators import score_feed as S

# A made-up score record; names and identifiers are invented for the test.
BASE = [
    "06/11/2018", "00000001", "1", "TEST", "DRIVER", "TESTVIN0000000001", "000000000000001", "05/08/2018 09:00:00",
    "05/07/2018 00:00:00", "06/10/2018 18:00:00", "5", "4", "1", "100", "500", "50", "", "50", "50", "50",
    "ACTUARIAL VALID;", "", "", "", "", "", "", "", "",
]
HEADER = ",".join(S.HEADER)
LOADED = dt.datetime(2018, 6, 15)


def _rec(changes):
    f = list(BASE)
    for k, v in changes.items():
        f[k] = v
    return ",".join(f)


CASES = [
    ({}, True, ""),
    ({17: ""}, False, "BRAKE_SCORE invalid; "),
    ({15: "9"}, False, ""),
    ({15: "8"}, False, "SCORE might not be valid; "),
    ({15: "101"}, False, ""),
    ({15: "", 17: "999"}, True, ""),
    ({6: " 000000000000001"}, False, "invalid IMEI; "),
    ({8: "03/01/2018 00:00:00", 10: "15"}, False, "invalid START_DATE; invalid SCORE_PERIOD; "),
    ({19: "101"}, False, "CORNER_SCORE invalid; CORNER_SCORE invalid; "),
    ({16: "999"}, True, ""),
    ({26: "50.5"}, False, "NIGHT_SCORE invalid; "),
    ({15: "", 22: "-1"}, False, "LAST_VALID_SCORE might not be valid; "),
    ({22: "101"}, False, ""),
    ({15: "abc"}, False, "SCORE might not be valid; "),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, line_no int, loaded_at timestamp, line string")


def _load(lines_text, file_id=1, loaded=LOADED):
    return [(file_id, i + 1, loaded, t) for i, t in enumerate(lines_text)]


def test_suite_cases(spark):
    lines = _lines(spark, _load([HEADER] + [_rec(c) for c, *_ in CASES]))
    got = {r.line_no: r for r in S.validate_records(S.score_records(lines, keep_line=True)).collect()}
    for i, (changes, valid, msgs) in enumerate(CASES, 2):
        assert (got[i].is_valid, got[i].rules_failed) == (valid, msgs), changes


def test_short_record_is_malformed(spark):
    lines = _lines(spark, _load([HEADER, ",".join(BASE[:20])]))
    row = S.validate_records(S.score_records(lines, keep_line=True)).first()
    assert not row.is_valid and row.rules_failed.endswith("malformed record; ")


def test_file_level_audits(spark):
    rows = (
        _load([HEADER, _rec({}), HEADER, _rec({})], file_id=1)
        + _load([HEADER], file_id=2)
        + _load([HEADER, _rec({17: ""}), _rec({6: "000000000000002"})], file_id=3)
    )
    got = {r.file_id: r for r in S.audit_loads(_lines(spark, rows)).collect()}
    one = got[1]
    assert (one.record_count, one.imeis_unique, one.actuarial_valid_count, one.file_valid) == (2, False, 2, True)
    two = got[2]
    assert (two.record_count, two.imeis_unique, two.failing_count, two.file_valid) == (0, True, 0, True)
    three = got[3]
    assert (three.record_count, three.imeis_unique, three.failing_count, three.file_valid) == (2, True, 1, False)


def test_report_layout(spark):
    bad_b, bad_a = _rec({17: ""}), _rec({15: "9", 6: "000000000000003"})
    lines = _lines(spark, _load([HEADER, bad_b, _rec({6: "000000000000002"}), bad_a]))
    audit = S.audit_loads(lines)
    failures = S.validate_records(S.score_records(lines, keep_line=True)).where(~F.col("is_valid")).select(
        *S.LOAD, F.col("line").alias("record"), "rules_failed"
    )
    text = [r.text for r in RP.report_lines(audit, failures).orderBy("line_seq").collect()]
    first, second = sorted([bad_a, bad_b])
    msgs = {bad_b: "BRAKE_SCORE invalid; ", bad_a: ""}
    assert text == [
        "Total record count is : 3",
        "IMEIs are all unique",
        "Count of Actuarial Valid is : 3",
        "Record: " + first, "Failed rules: " + msgs[first], "Status: false",
        "Record: " + second, "Failed rules: " + msgs[second], "Status: false",
        "File is invalid",
    ]


def test_report_files_keep_line_order(spark):
    import glob
    import os
    import tempfile

    rows = [(1, LOADED, i + 1, f"line {i + 1:04d}") for i in range(300)] + [(2, LOADED, 1, "other load")]
    lines = spark.createDataFrame(rows, "file_id bigint, loaded_at timestamp, line_seq int, text string")
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "reports")
    RP.write_reports(lines.repartition(7), target)
    folders = sorted(glob.glob(os.path.join(target, "file_id=1", "*")))
    assert len(folders) == 1
    text = []
    for part in sorted(glob.glob(os.path.join(folders[0], "part-*"))):
        with open(part, encoding="utf-8") as fh:
            text += fh.read().splitlines()
    assert text == [f"line {i + 1:04d}" for i in range(300)]
