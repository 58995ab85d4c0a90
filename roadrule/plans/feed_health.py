"""Feed health: manifest reconciliation, redeliveries, duplicates, lateness and shape.

These reports read the raw line tables directly.  Distinct counts are always
two-level aggregations (key and value first, then key), so a hot file or
device never gathers its value set in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.functions import checks as C
from roadrule.functions import values as V
from roadrule.operators import dependencies as D
from roadrule.operators import journey as J
from roadrule.operators import misspellings as M
from roadrule.operators import routing as RT
from roadrule.operators import score_feed as S
from roadrule.operators.sequence import number_within_groups
from roadrule.plans.ingest import first_loads
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.plans.score_audit import field_profile
from roadrule.sources import tables as T


def _lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    return T.read_lines(spark, T.table_path(base, name))


def _both_feeds(spark: SparkSession, base: str) -> DataFrame:
    j = _lines(spark, base, "journey_lines").withColumn("feed", F.lit("journey"))
    s = _lines(spark, base, "score_lines").withColumn("feed", F.lit("score"))
    return j.unionByName(s)


def manifest_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Files never loaded, loaded but never announced, or with a wrong declared count."""
    lines = _both_feeds(spark, base).select("file_id", "line_no", "loaded_at")
    per_file = lines.groupBy("file_id").agg(
        F.count_distinct("line_no").alias("loaded_lines"),
        F.count_distinct("loaded_at").alias("loads"),
    )
    manifest = T.read_feed_files(spark, T.table_path(base, "feed_files")).select(
        "file_id", "feed", "declared_lines", F.lit(True).alias("_listed")
    )
    joined = manifest.join(per_file, "file_id", "full_outer")
    loaded_lines = F.coalesce("loaded_lines", F.lit(0)).cast("bigint")
    loads = F.coalesce("loads", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("not announced"))
        .when(loads == 0, F.lit("not loaded"))
        .when(F.col("declared_lines").isNotNull() & (F.col("declared_lines") != loaded_lines), F.lit("count mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_id", "feed", "declared_lines", loaded_lines.alias("loaded_lines"), loads.alias("loads"), status.alias("status")
    )


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Files loaded more than once, or holding rows recorded twice."""
    # Rows equal in file, line number and load time are copies of one line, so
    # the line text need not travel through the shuffle to find repeats.
    lines = _both_feeds(spark, base).select("file_id", "feed", "line_no", "loaded_at")
    groups = lines.groupBy("file_id", "feed", "line_no", "loaded_at").agg(F.count("*").alias("_n"))
    per_file = groups.groupBy("file_id", "feed").agg(
        F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
    )
    return per_file.where((F.col("loads") >= 2) | (F.col("repeated_rows") > 0)).select(
        "file_id", "feed", "loads", "first_loaded_at", "last_loaded_at", "repeated_rows"
    )


def duplicate_journey_points(spark: SparkSession, base: str) -> DataFrame:
    """Journey points (device, journey, time) held by two or more rows, and whether copies agree."""
    lines = _lines(spark, base, "journey_lines")
    # Copies are told by a strong hash, so that the text need not travel.
    keyed = lines.select(
        V.jtrim(J.line_field("device_id")).alias("device_id"),
        V.jtrim(J.line_field("journey_id")).alias("journey_id"),
        V.jtrim(J.line_field("date_time")).alias("point_time"),
        F.unhex(F.sha2("line", 256)).alias("line"),
        "file_id",
    ).where((F.col("journey_id") != "") & (F.col("point_time") != ""))
    key = ["device_id", "journey_id", "point_time"]
    return (
        keyed.groupBy(*key)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("line").alias("distinct_lines"),
            F.count_distinct("file_id").alias("files"),
        )
        .where(F.col("rows") >= 2)
    )


LATE_HOURS = 48


def _point_time() -> Column:
    return V.point_time(J.line_field("date_time"))


def late_journey_lines(spark: SparkSession, base: str) -> DataFrame:
    """Journey points whose file arrived more than 48 hours after they were recorded."""
    lines = _lines(spark, base, "journey_lines")
    pts = lines.select(*J.KEYS, _point_time().alias("point_time")).where(F.col("point_time").isNotNull())
    manifest = T.read_feed_files(spark, T.table_path(base, "feed_files")).select("file_id", "arrived_at")
    joined = pts.join(manifest, "file_id")
    lag = (F.unix_micros("arrived_at") - F.unix_micros("point_time")) / F.lit(3600.0 * 1e6)
    return joined.select(*J.KEYS, "point_time", "arrived_at", lag.alias("lag_hours")).where(
        F.col("lag_hours") > LATE_HOURS
    )


def provider_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Per provider and day, the share of points that arrived more than 48 hours after they were recorded.

    Each file counts by its first load, and points with an impossible time
    are left out: a wrong device clock is no delay.
    """
    lines = _lines(spark, base, "journey_lines").select(*J.KEYS, _point_time().alias("point_time"))
    believable = (F.col("point_time") > F.lit("2013-01-01 00:00:00Z").cast("timestamp")) & (
        F.col("point_time") < F.lit(f"{JOURNEY_AS_OF}Z").cast("timestamp")
    )
    points = first_loads(lines).where(believable)
    manifest = T.read_feed_files(spark, T.table_path(base, "feed_files")).select("file_id", "provider", "arrived_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("point_time") / F.lit(86_400_000_000)).cast("int"))
    late = F.unix_micros("arrived_at") - F.unix_micros("point_time") > LATE_HOURS * 3_600_000_000
    counts = points.join(manifest, "file_id").groupBy("provider", day.alias("point_date")).agg(
        F.count("*").alias("points"), F.count_if(late).alias("late_points")
    )
    return counts.withColumn("late_share", F.col("late_points") / F.col("points"))


def journey_date_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose partition date differs from the day their journey started."""
    lines = _lines(spark, base, "journey_lines")
    jd = J.line_raw(J.JOURNEY_DATE_POS)
    start = J.line_field("journey_start_date")
    t_jd, t_start = V.jtrim(jd), V.jtrim(start)
    cond = (
        (J.line_width() >= J.WIDTH)
        & (t_jd != "")
        & (t_start != "")
        & (t_jd != F.substring(t_start, 1, 10))
    )
    return lines.where(cond).select(*J.KEYS, jd.alias("journey_date"), start.alias("journey_start_date"))


def malformed_journey_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that do not have exactly 25 fields."""
    lines = _lines(spark, base, "journey_lines")
    return lines.select(*J.KEYS, J.line_width().alias("n_fields"), "line").where(F.col("n_fields") != J.WIDTH)


def field_count_profile(spark: SparkSession, base: str) -> DataFrame:
    """Lines per file and field count."""
    lines = _lines(spark, base, "journey_lines")
    return lines.groupBy("file_id", J.line_width().alias("n_fields")).agg(F.count("*").alias("rows"))


def journey_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Presence, emptiness, exact distinct values and lengths of the 25 positions."""
    split = J.split_lines(_lines(spark, base, "journey_lines"), keep=[])
    named = split.select("n_fields", *[J.raw_text(i).alias(n) for i, n in enumerate(J.POSITIONS)])
    return field_profile(named, "n_fields", J.POSITIONS).orderBy("position")


def journey_device_vins(lines: DataFrame) -> DataFrame:
    """Distinct (device_id, vin) pairs of well-formed identifiers, with row counts."""
    dev = V.jtrim(J.line_field("device_id"))
    vin = V.jtrim(J.line_field("vehicle_identifier"))
    pairs = lines.select(dev.alias("device_id"), vin.alias("vin")).where(C.imei("device_id") & C.vin("vin"))
    return pairs.groupBy("device_id", "vin").agg(F.count("*").alias("_rows"))


def device_vin_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Devices reporting two or more vehicle identifiers."""
    pairs = journey_device_vins(_lines(spark, base, "journey_lines"))
    per_device = pairs.groupBy("device_id").agg(
        F.sort_array(F.collect_list("vin")).alias("vins"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("*").alias("_n"),
    )
    return per_device.where(F.col("_n") >= 2).select("device_id", "vins", "rows")


def score_vin_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Score records whose VIN differs from every journey VIN of the same device."""
    pairs = journey_device_vins(_lines(spark, base, "journey_lines")).select(
        F.col("device_id").alias("imei"), "vin"
    )
    devices = pairs.select("imei").distinct()
    recs = S.score_records(_lines(spark, base, "score_lines")).select(*S.KEYS, "imei", "vin")
    known = recs.join(devices, "imei", "left_semi")
    return known.join(pairs, ["imei", "vin"], "left_anti").select(*S.KEYS, "imei", "vin")


def _journey_devices(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base, "journey_lines")
    return lines.select(V.jtrim(J.line_field("device_id")).alias("device_id"))


def score_devices_without_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed scored IMEIs that never appear in the journey feed."""
    recs = S.score_records(_lines(spark, base, "score_lines")).where(C.imei("imei", trimmed=False))
    per_imei = recs.groupBy("imei").agg(
        F.count("*").alias("records"), F.count_distinct("file_id").alias("files")
    )
    seen = _journey_devices(spark, base).distinct().select(F.col("device_id").alias("imei"))
    return per_imei.join(seen, "imei", "left_anti")


def journey_devices_without_scores(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed journey devices that never receive a score record."""
    devs = _journey_devices(spark, base).where(C.imei("device_id"))
    per_device = devs.groupBy("device_id").agg(F.count("*").alias("rows"))
    scored = S.score_records(_lines(spark, base, "score_lines")).select(F.col("imei").alias("device_id")).distinct()
    return per_device.join(scored, "device_id", "left_anti")


# Longest silence between consecutive points of one journey before it is reported.
GAP_MINUTES = 30


def journey_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Silences longer than 30 minutes between consecutive points of one journey.

    Points are keyed by trimmed device id and journey id and timed by the
    first 19 characters of the trimmed point time read as
    'yyyy-MM-dd HH:mm:ss'.  Unreadable times are skipped, and so are those that
    fail the rule for point times, such as a clock reset to years ago.  Points are
    numbered within each journey by a global range sort, and each point meets
    its successor through an equi-join, so a long journey never lands in one
    task.  One row per gap: its start and end and its length in minutes.
    """
    lines = _lines(spark, base, "journey_lines")
    valid = C.timestamp_range(J.line_field("date_time"), RT.as_of_literal(JOURNEY_AS_OF))
    pts = lines.where(valid).select(
        V.jtrim(J.line_field("device_id")).alias("device_id"),
        V.jtrim(J.line_field("journey_id")).alias("journey_id"),
        _point_time().alias("t"),
    ).where(F.col("t").isNotNull() & (F.col("journey_id") != ""))
    key = ["device_id", "journey_id"]
    numbered = number_within_groups(pts, key, ["t"], "_pos")
    nxt = numbered.select(*key, (F.col("_pos") - 1).alias("_pos"), F.col("t").alias("gap_end"))
    pairs = numbered.join(nxt, [*key, "_pos"]).select(*key, F.col("t").alias("gap_start"), "gap_end")
    minutes = (F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / F.lit(60.0)
    return pairs.withColumn("gap_minutes", minutes).where(F.col("gap_minutes") > GAP_MINUTES)


def mistyped_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Unknown device and vehicle identifiers with the scored ones that they probably misspell."""
    pairs = _lines(spark, base, "journey_lines").groupBy(
        V.jtrim(J.line_field("device_id")).alias("IMEI"), V.jtrim(J.line_field("vehicle_identifier")).alias("VIN")
    ).agg(F.count("*").alias("lines"))
    scored = S.score_records(_lines(spark, base, "score_lines")).select(
        V.jtrim("imei").alias("IMEI"), V.jtrim("vin").alias("VIN")
    ).distinct()
    seen, known = [], []
    for kind, other, valid in (("IMEI", "VIN", C.imei), ("VIN", "IMEI", C.vin)):
        own = F.lit(kind).alias("kind")
        seen.append(pairs.select(own, F.col(kind).alias("value"), F.col(other).alias("other"), "lines"))
        known.append(scored.where(valid(kind)).select(own, F.col(kind).alias("known_value"), F.col(other).alias("other")))
    return M.misspellings(seen[0].union(seen[1]), known[0].union(known[1]))


# Share of lines that may break a dependency before it is no longer reported.
BROKEN_SHARE = 0.01


def field_dependencies(spark: SparkSession, base: str) -> DataFrame:
    """Which identifying fields of a journey line determine others, and the share of lines that break this."""
    whole = J.split_lines(_lines(spark, base, "journey_lines"), keep=[]).where(F.col("n_fields") == J.WIDTH)
    names = ["journey_id", *J.POSITIONS[15:]]
    values = {n: J.raw_text(J.POSITIONS.index(n)) for n in names}
    values["journey_date"] = F.regexp_replace(values["journey_date"], r"\r\z", "")
    return D.field_dependencies(whole.select(*[v.alias(n) for n, v in values.items()]), names, BROKEN_SHARE)
