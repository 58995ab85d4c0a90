"""Trip reports: journeys as trips, trips that overlap, and trips behind each driver score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators import score_feed as S
from roadrule.operators import trips as TR
from roadrule.plans.ingest import journey_clean_rows
from roadrule.session import stored
from roadrule.sources import tables as T


def build_trips(spark: SparkSession, base: str) -> DataFrame:
    """The trip table: when each clean journey started and ended and how far it went."""
    return TR.trips(stored(TR.journey_points(journey_clean_rows(spark, base)), "points"))


def simultaneous_trips(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which one device was on several trips at once, a sign of a copied identifier."""
    return TR.overlaps(stored(build_trips(spark, base), "trips"))


def score_period_trips(spark: SparkSession, base: str) -> DataFrame:
    """Each driver score beside the trips begun in the period that it covers."""
    records = S.score_records(T.read_lines(spark, T.table_path(base, "score_lines"))).select(
        *S.KEYS,
        V.jtrim("imei").alias("imei"),
        V.month_day_year_date("start_date").alias("period_start"),
        V.month_day_year_date("score_date").alias("period_end"),
        "score",
    )
    readable = records.where(
        F.col("imei").rlike(r"\A[0-9]{15}\z") & F.col("period_start").isNotNull() & F.col("period_end").isNotNull()
    )
    return TR.trips_in_periods(readable, build_trips(spark, base))
