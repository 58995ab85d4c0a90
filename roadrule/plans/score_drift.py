"""How far the spread of each score column moves from one driver-score load to the next.

Each load is summarised once, by evenly spaced quantiles of its columns.
Loads are then compared by their summaries, so old lines are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators import score_feed as S
from roadrule.session import work_dir
from roadrule.sources import sinks
from roadrule.sources import tables as T

MEASURED = [c for c in S.COLUMNS if c in ("weekly_mileage", "total_miles", "score") or c.endswith("_score")]
# The share of values up to any number is known to within one step.
STEPS = 100
SUMMARY_SCHEMA = "file_id bigint, loaded_at timestamp, column_name string, n bigint, quantiles array<double>"


def summarise_loads(lines: DataFrame) -> DataFrame:
    """For each load and measured column the number of whole-number values and their quantiles.

    The sketches behind the quantiles combine map-side, so a large load is no
    burden for one task.
    """
    rows = S.split_records(S.flag_headers(lines), [*S.LOAD, "is_header"])
    value = {c: F.when(~F.col("is_header") & V.is_int_text(F.col(c)), F.col(c).try_cast("double")) for c in MEASURED}
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in value.items()])
    shares = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    return rows.select(*S.LOAD, F.inline(columns)).groupBy(*S.LOAD, "column_name").agg(
        F.count("value").alias("n"), F.percentile_approx("value", shares, 100 * STEPS).alias("quantiles")
    )


def compare_loads(summaries: DataFrame) -> DataFrame:
    """Each load beside the one before it: ``drift`` is the greatest difference between their shares of values up to any number."""
    # One row for each load, so a column's history fits one task.
    before = Window.partitionBy("column_name").orderBy("loaded_at", "file_id")
    names = ["file_id", "loaded_at", "n", "quantiles"]
    pairs = summaries.select("*", *[F.lag(c).over(before).alias(f"previous_{c}") for c in names])
    # As many quantiles lie at or below a number as steps fit into the share of values there.
    apart = F.expr(
        """array_max(transform(array_distinct(concat(quantiles, previous_quantiles)), x ->
            abs(size(filter(quantiles, q -> q <= x)) - size(filter(previous_quantiles, q -> q <= x)))))"""
    )
    return pairs.where("previous_file_id IS NOT NULL").select(
        *S.LOAD, "column_name", "previous_file_id", "previous_loaded_at", "n", "previous_n",
        F.when((F.col("n") > 0) & (F.col("previous_n") > 0), apart / STEPS).alias("drift"),
    )


def track_drift(lines: DataFrame, target: str) -> DataFrame:
    """Add the summaries of new loads to the table ``target`` and compare all loads that it holds.

    ``lines`` need only hold the new loads; loads summarised before are skipped.
    """
    spark = lines.sparkSession
    known = sinks.read_existing(spark, target, SUMMARY_SCHEMA)
    new = lines if known is None else lines.join(known.select(*S.LOAD).distinct(), S.LOAD, "left_anti")
    sinks.write_table(summarise_loads(new), target)
    return compare_loads(sinks.read_table(spark, target, SUMMARY_SCHEMA))


def score_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each score column moved from one load of driver scores to the next."""
    return track_drift(T.read_lines(spark, T.table_path(base, "score_lines")), f"{work_dir(spark, 'drift')}/summaries")
