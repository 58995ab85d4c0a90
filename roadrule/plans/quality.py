"""Data-quality summaries over the routed journey feed.

All summaries derive from the same scored frame ``ingest`` routes, so their
counts agree with what the clean and quarantine tables receive.  Grouped
counts aggregate map-side first; approximate figures use Spark's sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary), which merge
across tasks in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators import journey as J
from roadrule.operators import routing as RT
from roadrule.plans.ingest import scored_feed, stored_rules
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.sources import tables as T


def _quarantined():
    return F.col("destination") == RT.QUARANTINE


def _clean_row():
    return F.col("destination") == RT.CLEAN


def quality_by_journey_date(spark: SparkSession, base: str) -> DataFrame:
    """Rows, clean, quarantined and clean-with-warning rows per raw journey date."""
    return scored_feed(spark, base).groupBy("journey_date").agg(
        F.count("*").alias("rows"),
        F.count_if(_clean_row()).alias("clean_rows"),
        F.count_if(_quarantined()).alias("quarantined_rows"),
        F.count_if(_clean_row() & (F.col("rules_failed") != "")).alias("clean_with_warnings"),
    )


def quality_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Rows, clean and quarantined counts and quarantine rate per file."""
    agg = scored_feed(spark, base).groupBy("file_id").agg(
        F.count("*").alias("rows"),
        F.count_if(_clean_row()).alias("clean_rows"),
        F.count_if(_quarantined()).alias("quarantined_rows"),
    )
    return agg.withColumn("quarantine_rate", F.col("quarantined_rows") / F.col("rows"))


def quality_by_provider(spark: SparkSession, base: str) -> DataFrame:
    """Rows, quarantine rate and alternate-layout use per sending provider."""
    scored = scored_feed(spark, base)
    per_file = scored.groupBy("file_id").agg(
        F.count("*").alias("rows"),
        F.count_if(_quarantined()).alias("quarantined_rows"),
        F.count_if(J.alternate_layout()).alias("alternate_layout_rows"),
    )
    manifest = T.read_feed_files(spark, T.table_path(base, "feed_files")).select("file_id", "provider")
    per_provider = (
        per_file.join(manifest, "file_id", "left")
        .groupBy("provider")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("quarantined_rows").cast("bigint").alias("quarantined_rows"),
            F.sum("alternate_layout_rows").cast("bigint").alias("alternate_layout_rows"),
        )
    )
    return per_provider.select(
        "provider",
        "rows",
        "quarantined_rows",
        (F.col("quarantined_rows") / F.col("rows")).alias("quarantine_rate"),
        "alternate_layout_rows",
    )


TOP_DEVICES = 20


def top_failing_devices(spark: SparkSession, base: str) -> DataFrame:
    """The 20 devices with the most quarantined lines (ties by device id)."""
    per_device = scored_feed(spark, base).groupBy(J.raw_text(19).alias("device_id")).agg(
        F.count_if(_quarantined()).alias("quarantined_rows"), F.count("*").alias("rows")
    )
    top = per_device.orderBy(F.desc("quarantined_rows"), F.asc("device_id")).limit(TOP_DEVICES)
    w = Window.orderBy(F.desc("quarantined_rows"), F.asc("device_id"))
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "quarantined_rows", "rows")


def quality_by_device_day(spark: SparkSession, base: str) -> DataFrame:
    """Rows and quarantined rows per raw device id and journey date."""
    return scored_feed(spark, base).groupBy(J.raw_text(19).alias("device_id"), "journey_date").agg(
        F.count("*").alias("rows"), F.count_if(_quarantined()).alias("quarantined_rows")
    )


# HyperLogLog++ relative standard deviation; keeps estimates well within 10%.
DEVICE_RSD = 0.02


def approx_distinct_devices_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct devices and exact rows per raw journey date."""
    return scored_feed(spark, base).groupBy("journey_date").agg(
        F.approx_count_distinct(V.jtrim(J.raw_text(19)), rsd=DEVICE_RSD).cast("double").alias("devices"),
        F.count("*").alias("rows"),
    )


# Quantile-summary accuracy: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return RT.clean_rows(scored_feed(spark, base))


def approx_journey_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of speed, rpm and air flow on clean rows."""
    clean = _clean(spark, base)
    cols = ["vehicle_speed", "engine_rpm", "maf"]
    pairs = clean.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("p")
    ).select("p.column_name", "p.v").where(F.col("v").isNotNull())
    q = pairs.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", [0.01, 0.5, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("column_name", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


_NUMERIC = [
    "latitude",
    "longitude",
    "bearing",
    "gps_fix_status",
    "vehicle_speed",
    "engine_rpm",
    "maf",
    "x_average",
    "y_average",
    "z_average",
]


def suggest_rule_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Data-driven 0.1% / 99.9% bounds for the stored numeric range rules."""
    rules = stored_rules(spark, base)
    wanted = [
        r
        for r in rules
        if r.kind in ("BETWEEN_INT", "BETWEEN_FL") and J.RULE_NAMES.get(r.field_one) in _NUMERIC
    ]
    rule_rows = spark.createDataFrame(
        [(r.position, r.field_one, r.value_one, r.value_two, J.RULE_NAMES[r.field_one]) for r in wanted],
        "rule_position int, field_one string, value_one string, value_two string, column_name string",
    )
    cols = sorted({J.RULE_NAMES[r.field_one] for r in wanted})
    if not cols:
        return rule_rows.select(
            "rule_position", "field_one", "value_one", "value_two",
            F.lit(None).cast("double").alias("suggested_lower"), F.lit(None).cast("double").alias("suggested_upper"),
        )
    clean = _clean(spark, base)
    pairs = clean.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("p")
    ).select("p.column_name", "p.v")
    finite = pairs.where(F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != float("inf")))
    q = finite.groupBy("column_name").agg(F.percentile_approx("v", [0.001, 0.999], QUANTILE_ACCURACY).alias("q"))
    out = rule_rows.join(q, "column_name", "left")
    return out.select(
        "rule_position",
        "field_one",
        "value_one",
        "value_two",
        F.col("q")[0].alias("suggested_lower"),
        F.col("q")[1].alias("suggested_upper"),
    )



def quarantine_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined journey lines waiting per provider and journey date, and for how long.

    Per (provider, raw journey date) with at least one quarantined line: the
    count, the earliest and latest load time, and the longest wait in hours
    up to the audit instant.  Providers come from the manifest (NULL when the
    file is not listed); the manifest is a small per-file lookup.
    """
    scored = scored_feed(spark, base).where(_quarantined())
    per_file = scored.groupBy("file_id", "journey_date").agg(
        F.count("*").alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    manifest = T.read_feed_files(spark, T.table_path(base, "feed_files")).select("file_id", "provider")
    joined = per_file.join(manifest, "file_id", "left")
    out = joined.groupBy("provider", "journey_date").agg(
        F.sum("rows").cast("bigint").alias("quarantined_rows"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    as_of_seconds = F.unix_seconds(F.lit(JOURNEY_AS_OF).cast("timestamp"))
    wait = (as_of_seconds - F.unix_seconds("first_loaded_at")) / F.lit(3600.0)
    return out.withColumn("max_wait_hours", wait)
