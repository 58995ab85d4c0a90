"""Findings about pairs of rules, checked against every short text."""

from itertools import permutations, product

from pyspark.sql import functions as F

from roadrule.operators import routing as RT
from roadrule.operators import rules as R
from roadrule.operators.rule_conflicts import rule_conflicts
from roadrule.plans.journey_checks import JOURNEY_AS_OF


def as_of():
    return RT.as_of_literal(JOURNEY_AS_OF)


def rule(doc, kind, one="", two="", op="", severity="High", field="MAF"):
    return R.Rule(1, 1, "", "", "", field, op, one, two, kind, severity, doc)


def test_findings_match_trying_every_short_text(spark):
    rules = [
        rule("small", "BETWEEN_INT", "1", "3"), rule("wide", "BETWEEN_INT", "-2", "7"), rule("high", "BETWEEN_INT", "5", "9"),
        rule("junk", "BETWEEN_INT", "-1000", "2"), rule("half", "BETWEEN_FL", "0.5", "2.5"), rule("three", "COMPARATOR_NUM", "3", op="="),
        rule("not 3", "COMPARATOR_NUM", "3", op="!="), rule("short", "VALIDLENGTH", "1"), rule("filled", "ISBLANK"),
        rule("d", "COMPARATOR_STRING", "D"), rule("low", "BETWEEN_INT", "-2", "7", severity="Low"), rule("none", "OTHER"),
    ]
    texts = ["".join(t) for n in range(5) for t in product("012358 .-dD"[: 11 if n < 4 else 3], repeat=n)]
    texts += [a + b for a in "0123456789" for b in ("", ".4", ".5", ".6")]
    shown = spark.createDataFrame([(t,) for t in texts], "text string")
    found = shown.select("text", *[R.rule_pass(r, F.col("text"), as_of()).alias(f"r{i}") for i, r in enumerate(rules)]).collect()
    passing = {r.doc_id: {row.text for row in found if row[f"r{i}"]} for i, r in enumerate(rules)}
    severe = {r.doc_id: r.severe for r in rules}
    want = {}
    for a, b in permutations(passing, 2):
        if not passing[a] & passing[b]:
            want[a, b] = "contradictory"
        elif passing[b] <= passing[a] and (severe[b] or not severe[a]):
            want[a, b] = "redundant"
    rows = rule_conflicts(spark, rules, as_of()).collect()
    assert {(r.doc_id, r.other_doc_id): r.finding for r in rows} == want
    by_id = {r.doc_id: r for r in rules}
    told = [r for r in rows if r.witness is not None]
    checks = [R.rule_pass(by_id[x], F.lit(r.witness), as_of()) for r in told for x in (r.doc_id, r.other_doc_id)]
    verdicts = spark.range(1).select(*[c.alias(f"c{i}") for i, c in enumerate(checks)]).first()
    assert all(verdicts[2 * i] != verdicts[2 * i + 1] for i in range(len(told)))
    assert {(r.doc_id, r.other_doc_id) for r in rows if r.witness is None} == {("wide", "low"), ("low", "wide")} & set(want)


def test_forms_of_different_kinds(spark):
    rules = [
        rule("imei", "VALIDIMEI"), rule("vin", "VALIDVIN"), rule("ten", "VALIDLENGTH", "10"), rule("twenty", "VALIDLENGTH", "20"),
        rule("time", "TIMESTAMPFORMAT"), rule("start", "JOURNEYDATEFORMAT"), rule("elsewhere", "OTHER", field="LATITUDE"),
        rule("unknown", "OTHER", field="no field"),
    ]
    found = {(r.doc_id, r.other_doc_id): r.finding for r in rule_conflicts(spark, rules, as_of()).collect()}
    never = [("imei", "vin"), ("imei", "ten"), ("vin", "ten"), ("time", "ten"), ("time", "imei"), ("time", "vin"),
             ("start", "imei"), ("start", "vin"), ("start", "ten"), ("start", "time")]
    assert found == {p: "contradictory" for pair in never for p in (pair, pair[::-1])} | {("twenty", "ten"): "redundant"}
    assert rule_conflicts(spark, [], as_of()).collect() == []
