"""Driver-score feed: records, validation, per-load audits and reports.

The audit of a load is computed from one scan: header copies are flagged by a
lookup of each load's first line, every record is validated once, and one
grouped aggregation gives all figures.  The as-of instant of a load is its
``loaded_at``: a file is audited when it is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators import report as RP
from roadrule.operators import score_feed as S
from roadrule.operators.sequence import number_within_groups
from roadrule.session import checkpoint_root, stored, work_dir
from roadrule.sources import sinks
from roadrule.sources import tables as T


def score_lines(spark: SparkSession, base: str) -> DataFrame:
    return T.read_feed(spark, T.table_path(base, "score_lines"))


def score_records(spark: SparkSession, base: str) -> DataFrame:
    """Named records of every load, every header copy dropped."""
    return S.score_records(score_lines(spark, base))


def validated(lines: DataFrame) -> DataFrame:
    recs = S.score_records(lines, keep_line=True)
    return S.validate_records(recs)


def validate_score_records(spark: SparkSession, base: str) -> DataFrame:
    """Validity and failure messages of every record under the fixed suite."""
    v = validated(score_lines(spark, base))
    return v.select(*S.KEYS, F.col("line").alias("record"), "is_valid", "rules_failed")


def audit(lines: DataFrame) -> DataFrame:
    return S.audit_loads(lines)


def report(lines: DataFrame) -> DataFrame:
    """Report lines of every load.

    Every row is validated once and the result checkpointed (lineage cut in
    the session's checkpoint folder); the figures and the failing records
    are both read from it.
    """
    checked = S.validate_records(S.split_records(S.flag_headers(lines), [*S.KEYS, "is_header"])).checkpoint()
    failures = checked.where(~F.col("is_header") & ~F.col("is_valid")).select(
        *S.LOAD, F.col("line").alias("record"), "rules_failed"
    )
    return RP.report_lines(S.audit_figures(checked), failures)


def audit_and_report(flagged: DataFrame, report_target: str) -> DataFrame:
    """Audit every load of lines with ``is_header``, write each load's report, return the figures."""
    checkpoint_root(flagged.sparkSession)
    checked = S.validate_records(S.split_records(flagged, [*S.KEYS, "is_header"])).checkpoint()
    figures = S.audit_figures(checked).checkpoint()
    failures = checked.where(~F.col("is_header") & ~F.col("is_valid")).select(
        *S.LOAD, F.col("line").alias("record"), "rules_failed"
    )
    RP.write_reports(RP.report_lines(figures, failures), report_target)
    return figures


def run_audit_job(spark: SparkSession, score_path: str, report_target: str) -> DataFrame:
    """Audit every load of a stored score feed."""
    return audit_and_report(S.flag_headers(T.read_feed(spark, score_path)), report_target)


def run_text_audit_job(spark: SparkSession, text_path: str, report_target: str) -> DataFrame:
    """Audit raw score text files (see ``read_text_lines`` for their folders)."""
    lines = T.read_text_lines(spark, text_path)
    return audit_and_report(S.flag_headers(lines, S.text_headers(lines)), report_target)


def audit_score_feed(spark: SparkSession, base: str) -> DataFrame:
    """Per-load record count, IMEI uniqueness, valid count, failures and verdict."""
    out = work_dir(spark, "audit")
    return run_audit_job(spark, T.table_path(base, "score_lines"), f"{out}/reports")


def write_audit_report(spark: SparkSession, base: str) -> DataFrame:
    """The report text of every load, one row per line."""
    checkpoint_root(spark)
    return report(score_lines(spark, base)).select(*RP.REPORT_COLUMNS)


def score_duplicate_imeis(spark: SparkSession, base: str) -> DataFrame:
    """IMEIs held by two or more records of one load."""
    recs = score_records(spark, base)
    return (
        recs.groupBy(*S.LOAD, "imei")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def score_layout_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per load: header copies, 29- and 30-field records, other widths, CR endings."""
    flagged = S.flag_headers(score_lines(spark, base))
    n = F.size(F.split(F.col("line"), ",", -1))
    rec = ~F.col("is_header")
    return flagged.groupBy(*S.LOAD).agg(
        F.count_if(F.col("is_header")).alias("header_rows"),
        F.count_if(rec & (n == 29)).alias("records_29"),
        F.count_if(rec & (n == 30) & F.col("line").endswith(",")).alias("records_30"),
        F.count_if(rec & ~((n == 29) | ((n == 30) & F.col("line").endswith(",")))).alias("other_records"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_rows"),
    )


def score_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per load and raw error code."""
    return score_records(spark, base).groupBy(*S.LOAD, "error_code").agg(F.count("*").alias("records"))


def field_profile(named: DataFrame, n_col: str, columns: list[str]) -> DataFrame:
    """Presence, emptiness, exact distinct values and lengths of each position.

    Fields are unpivoted to (position, value) pairs and aggregated by
    position; the exact distinct count is a two-level aggregation
    (position, value) then position, so no value set is gathered in one task.
    """
    pairs = named.select(
        F.col(n_col).alias("_n"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(columns)])).alias("p"),
    ).select("p.position", "p.value", "_n")
    present = pairs.where(F.col("_n") > F.col("position"))
    per_value = present.groupBy("position", "value").agg(F.count("*").alias("_rows"))
    prof = per_value.groupBy("position").agg(
        F.sum("_rows").alias("present_rows"),
        F.sum(F.when(F.col("value") == "", F.col("_rows")).otherwise(0)).alias("empty_rows"),
        F.count_if(F.col("value") != "").alias("distinct_values"),
        F.min(F.when(F.col("value") != "", F.length("value"))).alias("min_length"),
        F.max(F.when(F.col("value") != "", F.length("value"))).alias("max_length"),
    )
    positions = named.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("position"))
    return positions.join(prof, "position", "left").select(
        "position",
        F.coalesce("present_rows", F.lit(0)).cast("bigint").alias("present_rows"),
        F.coalesce("empty_rows", F.lit(0)).cast("bigint").alias("empty_rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def score_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the 29 score-record positions."""
    recs = score_records(spark, base)
    prof = field_profile(recs, "n_fields", S.COLUMNS)
    names = spark.createDataFrame([(i, h) for i, h in enumerate(S.HEADER)], "position int, name string")
    return prof.join(F.broadcast(names), "position").orderBy("position")


def latest_device_scores(validated_records: DataFrame) -> DataFrame:
    """The latest record per raw IMEI by (loaded_at, file_id, line_no)."""
    keyed = validated_records.where(F.col("imei") != "")
    # max_by over a struct keeps the aggregation map-side combinable.
    order_key = F.struct("loaded_at", "file_id", "line_no")
    payload = F.struct("file_id", "loaded_at", "line_no", "score_date", "score", "is_valid")
    best = keyed.groupBy("imei").agg(F.max_by(payload, order_key).alias("r"))
    return best.select("imei", "r.file_id", "r.loaded_at", "r.line_no", "r.score_date", "r.score", "r.is_valid")


DEVICE_SCORE_SCHEMA = (
    "imei string, file_id bigint, loaded_at timestamp, line_no int, score_date string, score string, is_valid boolean"
)


# Buckets of the device-score table; a stored table keeps the number it was made with.
SCORE_BUCKETS = 64


def merge_device_scores(new_records: DataFrame, target: str) -> DataFrame:
    """Merge validated records into the device-score table at ``target``, one row per IMEI.

    A row is replaced only by a later record in (loaded_at, file_id, line_no)
    order, so merging loads in any order, one at a time or all at once, ends
    in the same table.  The table is partitioned by a hash of the IMEI, and
    only the partitions that receive records are rewritten.
    """
    spark = new_records.sparkSession
    incoming = stored(latest_device_scores(new_records).withColumn("bucket", score_bucket()), "new-scores")
    current = sinks.read_existing(spark, target, f"{DEVICE_SCORE_SCHEMA}, bucket int")
    if current is not None:
        buckets = [r[0] for r in incoming.select("bucket").distinct().collect()]
        both = current.where(F.col("bucket").isin(*buckets)).unionByName(incoming)
        # A table cannot be overwritten from a read of itself.
        incoming = stored(latest_device_scores(both).withColumn("bucket", score_bucket()), "merged-scores")
    sinks.write_partitioned(incoming, target, "bucket", "overwrite")
    return sinks.read_table(spark, target, f"{DEVICE_SCORE_SCHEMA}, bucket int").drop("bucket")


def score_bucket() -> Column:
    return F.pmod(F.xxhash64("imei"), F.lit(SCORE_BUCKETS)).cast("int")


def upsert_device_scores(spark: SparkSession, base: str) -> DataFrame:
    """The current score record of every device after merging every load."""
    return merge_device_scores(validated(score_lines(spark, base)), f"{work_dir(spark, 'device_scores')}/table")


def device_score_history(validated_records: DataFrame) -> DataFrame:
    """Every score record per raw IMEI with the period it was current.

    Records of one IMEI are ordered by (loaded_at, file_id, line_no); a record
    is current from its ``loaded_at`` until the next record's (NULL for the
    latest).  Numbering is distributed (a global range sort), and each record
    meets its successor through an equi-join on (imei, position), so a device
    with very many records never lands in a single task.
    """
    recs = validated_records.where(F.col("imei") != "").select(
        "imei", "file_id", "loaded_at", "line_no", "score_date", "score", "is_valid"
    )
    numbered = number_within_groups(recs, ["imei"], ["loaded_at", "file_id", "line_no"], "_pos")
    successor = numbered.select("imei", (F.col("_pos") - 1).alias("_pos"), F.col("loaded_at").alias("valid_to"))
    return numbered.join(successor, ["imei", "_pos"], "left").select(
        "imei", "file_id", "loaded_at", "line_no", "score_date", "score", "is_valid",
        F.col("loaded_at").alias("valid_from"), "valid_to",
    )


def device_scores_history(spark: SparkSession, base: str) -> DataFrame:
    """The full history of every device's score records with validity periods."""
    return device_score_history(validated(score_lines(spark, base)))


def score_roster_changes(spark: SparkSession, base: str) -> DataFrame:
    """Devices that join or leave the score feed from one score date to the next.

    A device has at most one roster row per score date, so its window is as
    short as the list of dates.
    """
    imei = V.jtrim("imei")
    roster = (
        score_records(spark, base)
        .select(V.month_day_year_date("score_date").alias("score_date"), imei.alias("imei"))
        .where(F.col("score_date").isNotNull() & F.col("imei").rlike(r"\A[0-9]{15}\z"))
        .distinct()
    )
    by_date = Window.orderBy("score_date")
    dates = roster.select("score_date").distinct().select(
        "score_date",
        F.lag("score_date").over(by_date).alias("previous_date"),
        F.lead("score_date").over(by_date).alias("next_date"),
    )
    of_device = Window.partitionBy("imei").orderBy("score_date")
    seen = roster.join(dates, "score_date").select(
        "*",
        F.lag("score_date").over(of_device).alias("seen_before"),
        F.lead("score_date").over(of_device).alias("seen_after"),
    )
    joined = F.col("previous_date").isNotNull() & ~F.col("seen_before").eqNullSafe(F.col("previous_date"))
    left = F.col("next_date").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("next_date"))
    changes = F.array(
        F.when(joined, F.struct("score_date", F.lit("joined").alias("change"), "previous_date")),
        F.when(left, F.struct(F.col("next_date").alias("score_date"), F.lit("left").alias("change"),
                              F.col("score_date").alias("previous_date"))),
    )
    found = seen.select("imei", F.explode(changes).alias("c")).where(F.col("c").isNotNull())
    return found.select("c.score_date", "imei", "c.change", "c.previous_date")
