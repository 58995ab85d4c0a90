"""The job that puts repaired journey lines in place of the damaged ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.operators import journey as J
from roadrule.operators import repair as RP
from roadrule.operators import routing as RT
from roadrule.operators import rules as R
from roadrule.plans.ingest import ingest, journey_lines, stored_rules
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.session import work_dir
from roadrule.sources.changes import append_once, kept, remove_once


def replace_damaged_lines(
    lines: DataFrame, rules: list[R.Rule], as_of: str, clean_target: str, quarantine_target: str, log: str | None = None
) -> DataFrame:
    """Ingest repaired lines in place of the damaged ones that both tables hold.

    Returns the line keys, ``outcome``, ``failed_tests``, ``fields`` and
    ``destination`` of every damaged line.  Ambiguous ones stay in the tables as
    they are; their fields and destination are null, and they await review.  A
    stopped run that kept a ``log`` can be started again.
    """
    log = log or work_dir(lines.sparkSession, "repair")
    found = RP.repair_lines(lines).withColumnRenamed("fields", J.PARTS).withColumn("n_fields", F.lit(J.WIDTH))
    keep = [*J.KEYS, "line", "outcome", "failed_tests"]
    scored = kept(RT.score_fields(found, rules, RT.as_of_literal(as_of), keep), f"{log}/repairs")
    repaired = scored.where(F.col("outcome") == RP.REPAIRED)
    append_once(RT.clean_rows(repaired), clean_target, RT.CLEAN_SCHEMA, "journey_date", f"{log}/clean")
    append_once(RT.quarantine_rows(repaired), quarantine_target, RT.QUARANTINE_SCHEMA, "journey_date", f"{log}/quarantine")

    # Stored rows are told by their fields; rules may have been reworded since.
    damaged = J.split_lines(repaired.select("line"), keep=[]).withColumns(
        {"rules_failed": F.lit(""), "score": F.lit(0), "journey_date": J.journey_date()}
    )
    typed = RT.clean_projection(damaged).drop("rules_failed")
    remove_once(typed, clean_target, RT.CLEAN_SCHEMA, "journey_date", "rules_failed", f"{log}/from-clean")
    raw = RT.quarantine_projection(damaged).drop("rules_failed", "score")
    remove_once(raw, quarantine_target, RT.QUARANTINE_SCHEMA, "journey_date", "score", f"{log}/from-quarantine")

    sure = F.col("outcome") == RP.REPAIRED
    return scored.select(
        *J.KEYS, "outcome", "failed_tests",
        F.when(sure, F.col(J.PARTS)).alias("fields"),
        F.when(sure, F.col("destination")).alias("destination"),
    )


def repair_shifted_lines(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the feed, then repair its shifted lines in both tables."""
    out = work_dir(spark, "repair")
    lines, rules = journey_lines(spark, base), stored_rules(spark, base)
    ingest(lines, rules, f"{out}/clean", f"{out}/quarantine", JOURNEY_AS_OF)
    return replace_damaged_lines(lines, rules, JOURNEY_AS_OF, f"{out}/clean", f"{out}/quarantine", f"{out}/log")
