"""Journey ingest and monitoring as Structured Streaming jobs.

Feed files land in a folder (or match a glob); the file source remembers
which files it has processed in its checkpoint, so each run or micro-batch
takes only new loads.  Ingest is a chain of three exactly-once file-sink
queries: lines are scored once into a scored table, and the clean and
quarantine tables are fed from that table's committed files.  A stopped
chain restarts from its checkpoints with no duplicate or missing rows.

Monitors keep running counts in Spark's state store (no watermark, so no row
is ever dropped as late; state holds one row per hour or per rule) and
replace their small result table on every micro-batch, which makes a
replayed batch harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrule.operators import journey as J
from roadrule.operators import routing as RT
from roadrule.operators import rules as R
from roadrule.sources import tables as T

SCORED_SCHEMA = (
    "file_id bigint, line_no int, loaded_at timestamp, _parts array<string>, n_fields int, "
    "score int, rules_failed string, journey_date string, destination string"
)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw journey or score lines arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(T.LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


@dataclass(frozen=True)
class IngestLayout:
    """Where a streaming ingest keeps its tables and checkpoints."""

    root: str

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_scoring(
    lines: DataFrame, rules: list[R.Rule], as_of: Column, layout: IngestLayout, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Score arriving lines into the scored table (exactly-once file sink)."""
    scored = RT.score_journeys(lines, rules, as_of).select(
        *J.KEYS, J.PARTS, "n_fields", "score", "rules_failed", "journey_date", "destination"
    )
    writer = scored.writeStream.format("parquet").option("checkpointLocation", layout.checkpoint("scored"))
    return _trigger(writer, available_now, interval).start(layout.scored)


def start_routing(
    spark: SparkSession, layout: IngestLayout, available_now: bool = True, interval: str = "1 minute"
) -> list[StreamingQuery]:
    """Feed the clean and quarantine tables from the scored table's committed files."""
    queries = []
    for name, target, project in [
        ("clean", layout.clean, RT.clean_rows),
        ("quarantine", layout.quarantine, RT.quarantine_rows),
    ]:
        scored = spark.readStream.schema(SCORED_SCHEMA).parquet(layout.scored)
        writer = (
            project(scored)
            .writeStream.format("parquet")
            .partitionBy("journey_date")
            .option("checkpointLocation", layout.checkpoint(name))
        )
        queries.append(_trigger(writer, available_now, interval).start(target))
    return queries


def run_ingest_until_caught_up(
    spark: SparkSession, feed_path: str, rules: list[R.Rule], as_of: str, layout: IngestLayout,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every load not yet ingested, then stop; returns all routing rows so far.

    Rerunning with the same ``layout`` picks up only new feed files; a run
    that was stopped resumes from its checkpoints.
    """
    lines = feed_stream(spark, feed_path, max_files_per_trigger)
    start_scoring(lines, rules, RT.as_of_literal(as_of), layout).awaitTermination()
    for q in start_routing(spark, layout):
        q.awaitTermination()
    return routing_of(spark, layout)


def routing_of(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Routing rows of every committed scored line."""
    return spark.read.schema(SCORED_SCHEMA).parquet(layout.scored).select(*RT.ROUTING_COLUMNS)


def read_clean(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(RT.CLEAN_SCHEMA).parquet(layout.clean)


def read_quarantine(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(RT.QUARANTINE_SCHEMA).parquet(layout.quarantine)


# ---------------------------------------------------------------------------
# Monitors
# ---------------------------------------------------------------------------


def _replace_result(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def start_quarantine_rate_by_hour(
    lines: DataFrame, rules: list[R.Rule], as_of: Column, target: str, checkpoint: str, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running rows and quarantined rows per hour of loading."""
    scored = RT.score_journeys(lines, rules, as_of)
    # Whole hours of UTC, whatever the session's zone.
    hour = F.timestamp_seconds(F.floor(F.unix_micros("loaded_at") / F.lit(3_600_000_000)) * 3600)
    counts = scored.groupBy(hour.alias("hour_start")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("destination") == RT.QUARANTINE).alias("quarantined_rows"),
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_result(target))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_rule_failure_counts(
    lines: DataFrame, rules: list[R.Rule], as_of: Column, target: str, checkpoint: str, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running per-rule failure counts, split by destination; every rule listed."""
    scored = RT.score_journeys(lines, rules, as_of, with_failures=True)
    exploded = scored.select("destination", F.explode("failures").alias("f")).select(
        F.col("f.rule_position").alias("rule_position"), "destination"
    )
    counts = exploded.groupBy("rule_position").agg(
        F.count("*").alias("failed_rows"),
        F.count_if(F.col("destination") == RT.CLEAN).alias("failed_in_clean"),
        F.count_if(F.col("destination") == RT.QUARANTINE).alias("failed_in_quarantine"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        catalog = R.rules_frame(batch.sparkSession, rules).select("rule_position", "error_description", "severity")
        # A join may skip partitions without rules, but the state is only saved where all counts are read.
        both = catalog.unionByName(batch, allowMissingColumns=True).groupBy("rule_position")
        names = [F.max(c).alias(c) for c in ["error_description", "severity"]]
        totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["failed_rows", "failed_in_clean", "failed_in_quarantine"]]
        out = both.agg(*names, *totals).where(F.col("severity").isNotNull())
        out.write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
