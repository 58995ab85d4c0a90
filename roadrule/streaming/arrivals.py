"""Alerts for announced files that do not arrive, as a join of streams.

The manifest and the loaded lines are read as streams and meet in an outer
join: a file is reported once the watermark, the time up to which all feeds
are known, has passed its deadline without a line of it.  The watermark moves
with the slowest feed.  When a feed falls silent or ends, a mark in the clock
folder says up to which time all feeds are complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrule.sources import tables as T
from roadrule.streaming.journeys import _trigger, feed_stream

HOURS_TO_LOAD = 24
# The file id of clock marks, which no file has.
MARK_ID = -(2**63)
# How far a feed may depart from the order of its times.
DISORDER = "1 hour"
ALERT_SCHEMA = (
    "file_id bigint, file_name string, feed string, provider string, arrived_at timestamp, deadline timestamp"
)


@dataclass(frozen=True)
class AlertLayout:
    """Where the alerts, the clock marks and the progress of their stream are kept."""

    root: str

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def clock(self) -> str:
        return f"{self.root}/clock"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def mark_time(spark: SparkSession, layout: AlertLayout, complete_to: str | None) -> None:
    """States that every feed is complete up to a time (UTC); None only prepares the clock folder."""
    marks = spark.range(0 if complete_to is None else 1)
    marks.select(F.lit(f"{complete_to}Z").try_cast("timestamp").alias("at")).write.mode("append").parquet(layout.clock)


def start_missing_file_alerts(
    spark: SparkSession, manifest_path: str, line_paths: list[str], layout: AlertLayout, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Appends one alert for each announced file of which no line was loaded within ``HOURS_TO_LOAD`` hours."""

    def timed(feed: DataFrame, time: str) -> DataFrame:
        """The feed with clock marks among its rows, which move its watermark on.

        A mark looks like a file loaded on arrival, so it raises no alert.  It needs an id: rows without one are
        filtered out before the watermark sees them.
        """
        marks = spark.readStream.schema("at timestamp").parquet(layout.clock)
        marks = marks.select(F.lit(MARK_ID).cast("bigint").alias("file_id"), F.col("at").alias(time))
        return feed.unionByName(marks, allowMissingColumns=True).withWatermark(time, DISORDER)

    manifest = timed(spark.readStream.schema(T.FEED_FILES_SCHEMA).parquet(manifest_path), "arrived_at")
    lines = [timed(feed_stream(spark, path).select("file_id", "loaded_at"), "loaded_at") for path in line_paths]
    loads = lines[0]
    for more in lines[1:]:
        loads = loads.union(more)
    # One row for each load; tasks combine their lines before the shuffle.
    loads = loads.groupBy(F.col("file_id").alias("loaded_id"), "loaded_at").count()
    deadline: Column = F.col("arrived_at") + F.expr(f"INTERVAL {HOURS_TO_LOAD} HOURS")
    in_time = (
        (F.col("file_id") == F.col("loaded_id")) & (F.col("loaded_at") >= F.col("arrived_at")) & (F.col("loaded_at") <= deadline)
    )
    missing = manifest.join(loads, in_time, "left_outer").where("loaded_id IS NULL")
    alerts = missing.select("file_id", "file_name", "feed", "provider", "arrived_at", deadline.alias("deadline"))
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", layout.checkpoint)
    return _trigger(writer, available_now, interval).start(layout.alerts)


def read_alerts(spark: SparkSession, layout: AlertLayout) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(layout.alerts)
