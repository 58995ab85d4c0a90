"""Single-check reports over the journey feed.

Each report lists the journey lines whose named field fails one check, with
the raw field text, so that a data team can see exactly which values a rule
would reject.  Every line counts, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.functions import checks as C
from roadrule.functions import values as V
from roadrule.operators import journey as J
from roadrule.operators.routing import as_of_literal, barrier
from roadrule.sources import tables as T

# The audit instant of the journey feed data set.
JOURNEY_AS_OF = "2024-04-01 00:00:00"


def field_failures(lines: DataFrame, field_name: str, check) -> DataFrame:
    """Lines whose named field fails ``check`` (a function of the value column)."""
    value = J.line_field(field_name)
    return lines.select(*J.KEYS, value.alias("value")).where(~check(F.col("value")))


def _journey_lines(spark: SparkSession, base: str) -> DataFrame:
    return T.read_lines(spark, T.table_path(base, "journey_lines"))


def check_max_length(spark: SparkSession, base: str) -> DataFrame:
    """Project identifiers longer than 20 characters."""
    return field_failures(_journey_lines(spark, base), "project_identifier", lambda v: C.max_length(v, 20))


def check_not_blank(spark: SparkSession, base: str) -> DataFrame:
    """Blank journey ids."""
    return field_failures(_journey_lines(spark, base), "journey_id", C.not_blank)


def check_int_range(spark: SparkSession, base: str) -> DataFrame:
    """Bearings that are not an integer from 0 to 360."""
    return field_failures(_journey_lines(spark, base), "bearing", lambda v: C.int_range(v, 0, 360))


def check_float_range(spark: SparkSession, base: str) -> DataFrame:
    """Latitudes that are not a number from -90 to 90."""
    return field_failures(_journey_lines(spark, base), "latitude", lambda v: C.float_range(v, -90.0, 90.0))


def check_string_equals(spark: SparkSession, base: str) -> DataFrame:
    """Device identifier types other than IMEI, ignoring case."""
    return field_failures(_journey_lines(spark, base), "device_id_type", lambda v: C.string_equals(v, "IMEI"))


def check_int_compare(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle speeds above 200."""
    return field_failures(_journey_lines(spark, base), "vehicle_speed", lambda v: C.int_compare(v, "<=", 200))


def check_start_format(spark: SparkSession, base: str) -> DataFrame:
    """Journey start dates not shaped yyyy-MM-dd-HH-mm-ss."""
    return field_failures(_journey_lines(spark, base), "journey_start_date", C.start_format)


def check_timestamp_range(spark: SparkSession, base: str, as_of: str = JOURNEY_AS_OF) -> DataFrame:
    """Point timestamps unreadable or outside (2013-01-01, as_of)."""
    cut: Column = as_of_literal(as_of)
    lines = _journey_lines(spark, base).select(*J.KEYS, J.line_field("date_time").alias("value"))
    # Match the text once, then do the calendar arithmetic on the parts, then compare.
    parts = lines.select("*", V.lenient_parts("value").alias("_parts"))
    secs = parts.select(*J.KEYS, "value", V.seconds_from_parts(F.col("_parts")).alias("_seconds"))
    return barrier(secs).where(~C.seconds_in_window(F.col("_seconds"), cut)).select(*J.KEYS, "value")


def check_vin(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle identifiers that are not 17 upper-case letters or digits."""
    return field_failures(_journey_lines(spark, base), "vehicle_identifier", C.vin)


def check_imei(spark: SparkSession, base: str) -> DataFrame:
    """Device identifiers that are not 15 digits."""
    return field_failures(_journey_lines(spark, base), "device_id", C.imei)


def check_integer(spark: SparkSession, base: str) -> DataFrame:
    """Engine rpm values that are not optionally signed integers."""
    return field_failures(_journey_lines(spark, base), "engine_rpm", C.integer)


def check_date_format(spark: SparkSession, base: str) -> DataFrame:
    """Journey dates (position 24) that are not real yyyy-MM-dd dates."""
    lines = _journey_lines(spark, base)
    value = F.coalesce(J.line_raw(J.JOURNEY_DATE_POS), F.lit(""))
    return lines.select(*J.KEYS, value.alias("value")).where(~C.date_format(F.col("value")))
