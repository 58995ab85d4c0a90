"""Trips: what the points of each journey add up to.

A journey's path is a sum over neighbouring points, which a window over the
journey would gather in one task.  Here points are dealt out by ranges of
journey and time, so that a long journey lies in several tasks.  Each task
measures its piece of the path; the steps from piece to piece come on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrule.functions import values as V
from roadrule.operators.sequence import running_sums
from roadrule.session import stored

EARTH_RADIUS_KM = 6371.0
JOURNEY = ["device_id", "journey_id"]


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two positions (``latitude, longitude``); 0 where one is missing."""
    half = {c: F.sin(F.radians(b[c] - a[c]) / 2) for c in ("latitude", "longitude")}
    across = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half["longitude"] * half["longitude"]
    # Rounding may take opposite ends of the globe just past 1.
    chord = F.least(half["latitude"] * half["latitude"] + across, F.lit(1.0))
    return F.when(a.isNotNull() & b.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(chord))).otherwise(0.0)


def journey_points(clean: DataFrame) -> DataFrame:
    """``device_id, journey_id, at, place`` of each clean row that names its journey and time.

    ``place`` is null where there was no position fix: coordinates off the
    globe, missing, or both 0.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    fixed = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    named = clean.select(
        *[V.jtrim(c).alias(c) for c in JOURNEY],
        V.point_time("date_time").alias("at"),
        F.when(fixed, F.struct("latitude", "longitude")).alias("place"),
    )
    return named.where("device_id != '' AND journey_id != '' AND at IS NOT NULL")


def trips(points: DataFrame) -> DataFrame:
    """One row per journey: start, end, distinct point times and distance along the path.

    ``points`` are those of ``journey_points``.  They are read twice, so store
    them first if they are costly to compute.  The path follows point times,
    then coordinates; a copy of a point adds no time and no distance.
    """
    # A number of its own for each row lets ranges also split the copies of one point.
    row = points.withColumn("row", F.monotonically_increasing_id())
    ranged = row.repartitionByRange(*JOURNEY, "at", "place", "row").withColumn("piece", F.spark_partition_id())
    in_piece = Window.partitionBy(*JOURNEY, "piece").orderBy("at", "place")
    earlier = in_piece.rowsBetween(Window.unboundedPreceding, -1)
    steps = ranged.select(
        *JOURNEY, "piece", "at", "place",
        F.last("place", ignorenulls=True).over(earlier).alias("from"),
        F.lag("at").over(in_piece).alias("after"),
    )
    seen = F.when(F.col("place").isNotNull(), F.struct("at", "place"))
    pieces = steps.groupBy(*JOURNEY, "piece").agg(
        F.min("at").alias("start_time"),
        F.max("at").alias("end_time"),
        F.count_if(~F.col("at").eqNullSafe(F.col("after"))).alias("points"),
        F.sum(distance_km(F.col("from"), F.col("place"))).alias("distance_km"),
        F.min(seen)["place"].alias("first"),
        F.max(seen)["place"].alias("last"),
    )
    # A journey has at most as many pieces as there are tasks.
    by_piece = Window.partitionBy(*JOURNEY).orderBy("piece")
    joined = pieces.select(
        "*",
        F.last("last", ignorenulls=True).over(by_piece.rowsBetween(Window.unboundedPreceding, -1)).alias("from"),
        (F.lag("end_time").over(by_piece) == F.col("start_time")).alias("shares_time"),
    )
    return joined.groupBy(*JOURNEY).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        (F.sum("points") - F.count_if("shares_time")).alias("points"),
        F.sum(F.col("distance_km") + distance_km(F.col("from"), F.col("first"))).alias("distance_km"),
    )


def overlaps(found: DataFrame) -> DataFrame:
    """Periods in which a device was on two or more of the trips ``found`` at once.

    Starts and ends are counted for each device and instant; their running sum
    is the number of trips under way, and a second one numbers the periods.  No
    device's trips are gathered or compared in pairs.
    """
    lasting = found.where("start_time < end_time")
    begin = lasting.select("device_id", F.col("start_time").alias("at"), F.lit(1).alias("begun"), F.lit(1).alias("change"))
    end = lasting.select("device_id", F.col("end_time").alias("at"), F.lit(0).alias("begun"), F.lit(-1).alias("change"))
    instants = begin.union(end).groupBy("device_id", "at").agg(F.sum("begun").alias("begun"), F.sum("change").alias("change"))
    counted = running_sums(instants, ["device_id"], ["at"], {"change": "under_way"})
    before = F.col("under_way") - F.col("change")
    edges = counted.withColumn("opens", F.when((F.col("under_way") >= 2) & (before < 2), 1).otherwise(0))
    numbered = running_sums(edges, ["device_id"], ["at"], {"opens": "period"})
    # The instant that ends a period bears its number too.
    busy = F.col("under_way") >= 2
    within = numbered.where(busy | (F.col("under_way") - F.col("change") >= 2))
    return within.groupBy("device_id", "period").agg(
        F.min("at").alias("overlap_start"),
        F.max("at").alias("overlap_end"),
        F.sum(F.when(F.col("opens") == 1, F.col("under_way")).when(busy, F.col("begun")).otherwise(0)).alias("trips"),
        F.max("under_way").alias("most_at_once"),
    ).drop("period")


def trips_in_periods(records: DataFrame, found: DataFrame) -> DataFrame:
    """``records`` with the number and length of the trips that their device began within their period.

    A record has ``imei``, ``period_start`` and ``period_end``, the latter
    excluded.  As periods are whole days, trips are added up by day before they
    meet the records.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("start_time") / F.lit(86_400_000_000)).cast("int"))
    daily = found.groupBy(F.col("device_id").alias("_device"), day.alias("_day")).agg(
        F.count("*").alias("_trips"), F.sum("distance_km").alias("_km")
    )
    columns = records.columns
    # Stored, as both uses must number the records alike.
    keyed = stored(records.withColumn("_record", F.monotonically_increasing_id()), "periods")
    driven = (
        keyed.select("_record", "imei", "period_start", "period_end")
        .join(daily, (F.col("imei") == F.col("_device")) & (F.col("_day") >= F.col("period_start")) & (F.col("_day") < F.col("period_end")))
        .groupBy("_record")
        .agg(F.sum("_trips").alias("trips"), F.sum("_km").alias("distance_km"))
    )
    return keyed.join(driven, "_record", "left").select(
        *columns, F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("distance_km", F.lit(0.0)).alias("distance_km")
    )
