"""Journey ingest: score every line against the stored rules and route it.

The job reads the feed and the rule store, scores each line once, and appends
score-0 lines to the clean table and all others to the quarantine table, both
partitioned by the raw journey date.  The scored lines are stored once, so both
tables and the routing rows see the same verdicts from one scan.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators import journey as J
from roadrule.operators import routing as RT
from roadrule.operators import rules as R
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.session import stored, work_dir
from roadrule.sources import sinks
from roadrule.sources import tables as T
from roadrule.sources.changes import append_once, kept


def journey_lines(spark: SparkSession, base: str) -> DataFrame:
    return T.read_feed(spark, T.table_path(base, "journey_lines"))


def stored_rules(spark: SparkSession, base: str) -> list[R.Rule]:
    return R.collect_rules(T.read_rule_store(spark, T.table_path(base, "rule_store")))


def scored_feed(spark: SparkSession, base: str, as_of: str = JOURNEY_AS_OF, with_failures: bool = False) -> DataFrame:
    return RT.score_journeys(
        journey_lines(spark, base), stored_rules(spark, base), RT.as_of_literal(as_of), with_failures=with_failures
    )


# ---------------------------------------------------------------------------
# The ingest job
# ---------------------------------------------------------------------------


def score_and_store(
    lines: DataFrame, rules: list[R.Rule], as_of: str | Column, dates: list[str | None] | None = None
) -> DataFrame:
    """Every line scored once, kept in the shared folder for all the tables fed from it.

    With ``dates``, only lines whose journey date is one of them; None stands for an empty or no date.
    """
    as_of_col = RT.as_of_literal(as_of) if isinstance(as_of, str) else as_of
    split = J.split_lines(lines, keep=[*J.KEYS, "line"])
    if dates is not None:
        # Above the barrier, so that the date is read from the split line.
        split = RT.barrier(split).withColumn("_date", F.nullif(J.journey_date(), F.lit("")))
        split = split.where(sinks.in_partitions("_date", dates)).drop("_date")
    scored = RT.score_fields(split, rules, as_of_col, [*J.KEYS, "line"]).drop(J.PARTS, "n_fields")
    # A line is written and split again in less time than its fields are written and read as an array.
    scored = stored(scored, "scored")
    return J.split_lines(scored, keep=[c for c in scored.columns if c != "line"])


def write_tables(
    scored: DataFrame, clean_target: str, quarantine_target: str, replace: bool = False, log: str | None = None
) -> None:
    """Append scored lines to the clean and quarantine tables, or ``replace`` both tables.

    With the ``log`` of a run, lines that a stopped attempt has appended are not appended again.
    """
    tables = [
        (RT.clean_rows(scored), clean_target, RT.CLEAN_SCHEMA),
        (RT.quarantine_rows(scored), quarantine_target, RT.QUARANTINE_SCHEMA),
    ]
    if log and not replace:
        for i, (rows, target, schema) in enumerate(tables):
            append_once(rows, target, schema, "journey_date", f"{log}/table-{i}")
        return

    def write(rows: DataFrame, target: str, _: str) -> None:
        sinks.write_partitioned(rows, target, "journey_date", "overwrite" if replace else "append", dynamic=not replace)

    # At once, so that the many small files of one table keep no core from working on the other.
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(inheritable_thread_target(scored.sparkSession)(lambda table: write(*table)), tables))


def ingest(
    lines: DataFrame,
    rules: list[R.Rule],
    clean_target: str,
    quarantine_target: str,
    as_of: str | Column,
    replace: bool = False,
    log: str | None = None,
) -> DataFrame:
    """Score, route and write one batch of journey lines; returns the routing rows.

    Appends to both tables, partitioned by ``journey_date``, or replaces them.
    A run that keeps a ``log``, a folder of its own on shared storage, can be
    stopped anywhere and started again: each line is then still stored once,
    with the verdict that it first got.
    """
    if log:
        as_of_col = RT.as_of_literal(as_of) if isinstance(as_of, str) else as_of
        scored = kept(RT.score_journeys(lines, rules, as_of_col), f"{log}/scored")
    else:
        scored = score_and_store(lines, rules, as_of)
    write_tables(scored, clean_target, quarantine_target, replace, log)
    return RT.routing(scored)


def run_ingest_job(
    spark: SparkSession,
    feed_path: str,
    rule_store_path: str,
    clean_target: str,
    quarantine_target: str,
    as_of: str,
    log: str | None = None,
) -> DataFrame:
    """The journey-ingest job over stored locations: feed, rule store, two targets and the run's ``log``."""
    lines = T.read_feed(spark, feed_path)
    rules = R.collect_rules(T.read_rule_store(spark, rule_store_path))
    return ingest(lines, rules, clean_target, quarantine_target, as_of, log=log)


TEXT_INGEST_COLUMNS = [
    "journey_id", "date_time", "project_identifier", "journey_start_date", "device_id", "vehicle_identifier",
    "file_name", "score", "rules_failed", "journey_date",
]


def run_text_ingest_job(
    spark: SparkSession, text_path: str, rule_store_path: str, clean_table: str, quarantine_table: str, as_of: str
) -> DataFrame:
    """Ingest raw journey text files into two existing catalog tables.

    Returns the rows that this run added, read back from the tables: those in
    files that the touched partitions did not hold before.
    """
    rules = R.collect_rules(T.read_rule_store(spark, rule_store_path))
    scored = score_and_store(T.read_text_lines(spark, text_path).select(*J.KEYS, "line"), rules, as_of)
    touched = sinks.in_partitions("journey_date", sinks.partition_values(scored, "journey_date"))

    def rows(table: str) -> DataFrame:
        return spark.table(table).where(touched).withColumn("_file", F.col("_metadata.file_path"))

    tables = {RT.CLEAN: clean_table, RT.QUARANTINE: quarantine_table}
    before = {name: stored(rows(table).select("_file").distinct(), "files") for name, table in tables.items()}
    write_tables(scored, clean_table, quarantine_table)
    with T.listing_in_few_tasks(spark):
        # Spark keeps the list of files, so that reading the rows does not list the folders again.
        for table in tables.values():
            rows(table).inputFiles()
    added = {name: rows(table).join(before[name], "_file", "left_anti") for name, table in tables.items()}
    added[RT.CLEAN] = added[RT.CLEAN].withColumn("score", F.lit(0))
    clean, quarantine = (
        df.select(F.lit(name).alias("destination"), *TEXT_INGEST_COLUMNS) for name, df in added.items()
    )
    return clean.unionByName(quarantine)


def ingest_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Route every journey line to clean or quarantine and append both tables."""
    out = work_dir(spark, "ingest")
    return run_ingest_job(
        spark,
        T.table_path(base, "journey_lines"),
        T.table_path(base, "rule_store"),
        f"{out}/clean",
        f"{out}/quarantine",
        JOURNEY_AS_OF,
        f"{out}/log",
    )


# ---------------------------------------------------------------------------
# Views of the scoring
# ---------------------------------------------------------------------------


def name_journey_fields(spark: SparkSession, base: str) -> DataFrame:
    """Each line split into its fields, with the 21 rule names resolved."""
    return J.name_journey_fields(journey_lines(spark, base))


def score_journey_lines(spark: SparkSession, base: str) -> DataFrame:
    """Severe-failure score and failure messages of every journey line."""
    return scored_feed(spark, base).select(*J.KEYS, "score", "rules_failed")


def journey_clean_rows(spark: SparkSession, base: str) -> DataFrame:
    """The rows ingest writes to the clean table."""
    return RT.clean_rows(scored_feed(spark, base))


def journey_quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """The rows ingest writes to the quarantine table."""
    return RT.quarantine_rows(scored_feed(spark, base))


def journey_rule_failures(spark: SparkSession, base: str) -> DataFrame:
    """One row per line and failed rule (the malformed-line penalty is not a rule)."""
    scored = scored_feed(spark, base, with_failures=True)
    return scored.select(*J.KEYS, F.inline("failures")).select(
        *J.KEYS, "rule_position", "error_description", "severity", "severe"
    )


def rule_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per stored rule: failing lines in total and split by destination.

    Failed rules are exploded per line and counted by rule position; map-side
    partial aggregation leaves at most one row per rule per task to shuffle.
    """
    lines = journey_lines(spark, base)
    rules = stored_rules(spark, base)
    return failure_counts(lines, rules, RT.as_of_literal(JOURNEY_AS_OF))


def failing_values(spark: SparkSession, base: str) -> DataFrame:
    """The field values on which each stored rule fails, with the number of lines.

    Counts combine map-side, so a frequent value costs one row for each task.
    """
    store = R.fill_rule_defaults(T.read_rule_store(spark, T.table_path(base, "rule_store")))
    rules = R.collect_rules(store)
    scored = RT.score_journeys(journey_lines(spark, base), rules, RT.as_of_literal(JOURNEY_AS_OF), with_failures=True)
    values = [
        F.struct(F.lit(r.position).alias("rule_position"),
                 (J.field(J.RULE_NAMES[r.field_one]) if r.field_one in J.RULE_NAMES else F.lit("")).alias("value"))
        for r in rules
    ]
    failed = F.transform("failures", lambda f: F.element_at("_values", f["rule_position"]))
    counts = (
        scored.select("failures", F.array(*values).alias("_values"))
        .select(F.inline(failed))
        .groupBy("rule_position", "value")
        .agg(F.count("*").alias("lines"))
    )
    # A rule stored twice has two positions and two documents, with the same counts.
    same = R.rules_frame(spark, rules).groupBy(*R.SLOTS).agg(F.min("rule_position").alias("rule_position"))
    return store.join(same, R.SLOTS).join(counts, "rule_position").select("doc_id", "value", "lines")


def failure_counts(lines: DataFrame, rules: list[R.Rule], as_of: Column) -> DataFrame:
    scored = RT.score_journeys(lines, rules, as_of, with_failures=True)
    return failure_counts_of(scored, rules)


def failure_counts_of(scored: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """Aggregate per-rule failure counters from a scored frame with ``failures``."""
    spark = scored.sparkSession
    exploded = scored.select("destination", F.explode("failures").alias("f")).select(
        F.col("f.rule_position").alias("rule_position"), "destination"
    )
    counts = exploded.groupBy("rule_position").agg(
        F.count("*").alias("failed_rows"),
        F.count_if(F.col("destination") == RT.CLEAN).alias("failed_in_clean"),
        F.count_if(F.col("destination") == RT.QUARANTINE).alias("failed_in_quarantine"),
    )
    catalog = R.rules_frame(spark, rules).select("rule_position", "error_description", "severity")
    out = catalog.join(counts, "rule_position", "left")
    return out.select(
        "rule_position",
        "error_description",
        "severity",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["failed_rows", "failed_in_clean", "failed_in_quarantine"]],
    )


# ---------------------------------------------------------------------------
# Ingest variants
# ---------------------------------------------------------------------------


def first_loads(lines: DataFrame) -> DataFrame:
    """Rows of each file's earliest load, exact repeats once.

    The earliest load per file is a small per-file table joined back; the
    repeats are removed by an aggregation on the row key, which combines
    map-side, so many copies of one row never meet in one task.
    """
    first = lines.groupBy("file_id").agg(F.min("loaded_at").alias("loaded_at"))
    kept = lines.join(first, ["file_id", "loaded_at"], "left_semi")
    return kept.dropDuplicates(J.KEYS)


def ingest_journeys_first_load(spark: SparkSession, base: str) -> DataFrame:
    """Idempotent ingest of each file's first load, exact repeats once.

    Both tables are replaced from a full recomputation, so rerunning on the
    same or a grown feed, or under changed rules, leaves each line in one table.
    """
    out = work_dir(spark, "first_load")
    lines = first_loads(journey_lines(spark, base))
    return ingest(
        lines, stored_rules(spark, base), f"{out}/clean", f"{out}/quarantine", JOURNEY_AS_OF, replace=True
    )


def enabled_journey_rules(rules: DataFrame) -> DataFrame:
    """Enabled rules of the journey data set, each distinct rule once."""
    r = R.fill_rule_defaults(rules)
    enabled = F.lower(V.jtrim("enable")) != "false"
    journey = F.lower(V.jtrim("data_set")).isin("journey", "")
    return r.where(enabled & journey).select("rule_order", *R.SLOTS).distinct()


def ingest_journeys_enabled_rules(spark: SparkSession, base: str) -> DataFrame:
    """Journey ingest with only the enabled rules of the journey data set."""
    out = work_dir(spark, "enabled_rules")
    store = T.read_rule_store(spark, T.table_path(base, "rule_store"))
    rules = R.collect_rules(enabled_journey_rules(store))
    return ingest(journey_lines(spark, base), rules, f"{out}/clean", f"{out}/quarantine", JOURNEY_AS_OF)


def date_texts(first: str, last: str) -> list[str]:
    """Every 'yyyy-MM-dd' text from ``first`` to ``last`` inclusive."""
    start, end = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    return [(start + _dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def reingest_dates(
    lines: DataFrame, rules: list[R.Rule], dates: list[str | None], clean_target: str, quarantine_target: str, as_of: str
) -> DataFrame:
    """Recompute the clean and quarantine partitions of some journey dates.

    Only rows whose raw journey date is exactly one of ``dates`` are scored
    (None stands for lines with an empty or no date); they replace the content
    of those dates in both tables.  Every other date keeps its files, and a
    second run leaves the same tables.
    """
    scored = score_and_store(lines, rules, as_of, dates)
    sinks.replace_partitions(RT.clean_rows(scored), clean_target, RT.CLEAN_SCHEMA, "journey_date", dates)
    sinks.replace_partitions(RT.quarantine_rows(scored), quarantine_target, RT.QUARANTINE_SCHEMA, "journey_date", dates)
    return RT.routing(scored)


def reingest(
    lines: DataFrame, rules: list[R.Rule], first: str, last: str, clean_target: str, quarantine_target: str, as_of: str
) -> DataFrame:
    """``reingest_dates`` for every date from ``first`` to ``last``."""
    return reingest_dates(lines, rules, date_texts(first, last), clean_target, quarantine_target, as_of)


REINGEST_FIRST, REINGEST_LAST = "2024-02-01", "2024-02-29"


def reingest_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild February 2024 in both tables after a full ingest."""
    out = work_dir(spark, "reingest")
    lines = journey_lines(spark, base)
    rules = stored_rules(spark, base)
    ingest(lines, rules, f"{out}/clean", f"{out}/quarantine", JOURNEY_AS_OF)
    return reingest(lines, rules, REINGEST_FIRST, REINGEST_LAST, f"{out}/clean", f"{out}/quarantine", JOURNEY_AS_OF)


def rule_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per field named by stored rules: how many rules test it and how many lines fail on it.

    A line counts once per field even when several rules on that field fail.
    The failed fields of a line are de-duplicated inside the row, so the
    count is one map-side-combined aggregation with no distinct over lines.
    """
    rules = stored_rules(spark, base)
    scored = RT.score_journeys(journey_lines(spark, base), rules, RT.as_of_literal(JOURNEY_AS_OF), with_failures=True)
    field_of = F.create_map(*[x for r in rules for x in (F.lit(r.position), F.lit(r.field_one))]) if rules else None
    catalog_rows: dict[str, list[int]] = {}
    for r in rules:
        counts = catalog_rows.setdefault(r.field_one, [0, 0])
        counts[0] += 1
        counts[1] += 1 if r.severe else 0
    catalog = spark.createDataFrame(
        [(f, n, s, f in J.RULE_NAMES) for f, (n, s) in catalog_rows.items()],
        "field_one string, rules bigint, severe_rules bigint, known_field boolean",
    )
    if field_of is None:
        return catalog.withColumn("failed_rows", F.lit(0).cast("bigint"))
    failed = scored.select(
        F.explode(F.array_distinct(F.transform("failures", lambda x: F.element_at(field_of, x["rule_position"])))).alias(
            "field_one"
        )
    )
    counts = failed.groupBy("field_one").agg(F.count("*").alias("failed_rows"))
    return catalog.join(counts, "field_one", "left").select(
        "field_one", "rules", "severe_rules", "known_field",
        F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows"),
    )
