"""Streaming jobs over the journey and score feeds.

Each job reads its feed as a stream of Parquet files (a folder, or a glob
such as ``<base>/journey_lines.parquet*`` for a one-file table) and runs
until it has caught up.  With the same work folder, a later run takes only
files that arrived since, and a stopped run resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrule.operators import routing as RT
from roadrule.plans.ingest import stored_rules
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.session import work_dir
from roadrule.sources import tables as T
from roadrule.streaming import arrivals
from roadrule.streaming import audit as A
from roadrule.streaming import journeys as SJ


def feed_glob(base: str, name: str) -> str:
    """A stream path that matches a table stored as one file or as a folder of files."""
    return T.table_path(base, name) + "*"


def stream_ingest_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Streamed journey ingest into clean and quarantine tables; routing once caught up."""
    layout = SJ.IngestLayout(work_dir(spark, "stream_ingest"))
    return SJ.run_ingest_until_caught_up(
        spark, feed_glob(base, "journey_lines"), stored_rules(spark, base), JOURNEY_AS_OF, layout
    )


def stream_quarantine_rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Rows and quarantined rows per hour of loading, over the streamed feed."""
    root = work_dir(spark, "quarantine_rate")
    lines = SJ.feed_stream(spark, feed_glob(base, "journey_lines"))
    q = SJ.start_quarantine_rate_by_hour(
        lines, stored_rules(spark, base), RT.as_of_literal(JOURNEY_AS_OF), f"{root}/result", f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return spark.read.schema("hour_start timestamp, rows bigint, quarantined_rows bigint").parquet(f"{root}/result")


def stream_rule_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running per-rule failure counts over the streamed feed."""
    root = work_dir(spark, "rule_failures")
    lines = SJ.feed_stream(spark, feed_glob(base, "journey_lines"))
    q = SJ.start_rule_failure_counts(
        lines, stored_rules(spark, base), RT.as_of_literal(JOURNEY_AS_OF), f"{root}/result", f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return spark.read.schema(
        "rule_position int, error_description string, severity string, failed_rows bigint, "
        "failed_in_clean bigint, failed_in_quarantine bigint"
    ).parquet(f"{root}/result")


def stream_audit_score_files(spark: SparkSession, base: str) -> DataFrame:
    """Per-load score-file audits kept current over the streamed score feed."""
    layout = SJ.IngestLayout(work_dir(spark, "stream_audit"))
    lines = SJ.feed_stream(spark, feed_glob(base, "score_lines"))
    A.start_audit_stream(lines, layout).awaitTermination()
    return A.read_audit(spark, layout)


# Later than any deadline.
END_OF_FEEDS = "9000-01-01 00:00:00"


def stream_missing_files(spark: SparkSession, base: str) -> DataFrame:
    """Announced files of which no line was loaded within a day, over the streamed manifest and feeds.

    The stream first runs until it has caught up, then once more with the
    feeds declared complete, which releases the alerts still waiting.
    """
    layout = arrivals.AlertLayout(work_dir(spark, "missing_files"))
    feeds = [feed_glob(base, "journey_lines"), feed_glob(base, "score_lines")]
    for complete_to in (None, END_OF_FEEDS):
        arrivals.mark_time(spark, layout, complete_to)
        arrivals.start_missing_file_alerts(spark, feed_glob(base, "feed_files"), feeds, layout).awaitTermination()
    return arrivals.read_alerts(spark, layout)
