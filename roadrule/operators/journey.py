"""Journey-point lines: splitting, naming and the two accelerometer layouts.

A journey line is 25 comma-separated fields with no quoting.  Rules address
fields by name; the accelerometer averages x/y/z normally sit at positions
9-11, but senders that leave 9-11 all empty put them at 12-14 instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["file_id", "line_no", "loaded_at"]

# Column names of the 25 positions of a journey line, in order.
POSITIONS = [
    "journey_id",
    "date_time",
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
    "longitudinal_average",
    "lateral_average",
    "vertical_average",
    "project_identifier",
    "tsp_sequential_journey_id",
    "device_sequential_journey_id",
    "journey_start_date",
    "device_id",
    "vehicle_identifier",
    "device_id_type",
    "vehicle_identifier_type",
    "file_name",
    "journey_date",
]
WIDTH = len(POSITIONS)
JOURNEY_DATE_POS = 24

# The names rules use for journey fields, mapped to the column each addresses.
RULE_NAMES = {
    "Journey ID": "journey_id",
    "Timestamp": "date_time",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "BEARING": "bearing",
    "GPS_FIX_STATUS": "gps_fix_status",
    "VEHICLE_SPEED": "vehicle_speed",
    "ENGINE_RPM": "engine_rpm",
    "MAF": "maf",
    "X_AVERAGE": "x_average",
    "Y_AVERAGE": "y_average",
    "Z_AVERAGE": "z_average",
    "Project Identifier": "project_identifier",
    "TSP Sequential Journey ID": "tsp_sequential_journey_id",
    "Device Sequential Journey ID": "device_sequential_journey_id",
    "Journey Start Date": "journey_start_date",
    "Device Identifier": "device_id",
    "Vehicle Identifier": "vehicle_identifier",
    "Device Identifier Type": "device_id_type",
    "Vehicle Identifier Type": "vehicle_identifier_type",
    "fileName": "file_name",
}
NAMED_FIELDS = list(RULE_NAMES.values())
_ACCEL = {"x_average": (9, 12), "y_average": (10, 13), "z_average": (11, 14)}

PARTS = "_parts"


def split_lines(lines: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Split each line on every comma (quotes are ordinary, trailing empties kept).

    Adds the field array and ``n_fields``; ``keep`` lists columns to carry.
    Downstream expressions read the array many times; it is computed once.
    """
    keep = KEYS if keep is None else keep
    parts = F.split(F.col(line_col), ",", -1)
    return lines.select(*keep, parts.alias(PARTS)).withColumn("n_fields", F.size(PARTS))


def raw(pos: int) -> Column:
    """Raw text at ``pos``; NULL past the line's end."""
    return F.get(F.col(PARTS), pos)


def raw_text(pos: int) -> Column:
    """Raw text at ``pos``; '' past the line's end."""
    return F.coalesce(raw(pos), F.lit(""))


def alternate_layout() -> Column:
    """Fields 9, 10 and 11 all empty (or absent)."""
    return (raw_text(9) == "") & (raw_text(10) == "") & (raw_text(11) == "")


def field(name: str) -> Column:
    """Text of a named field as rules read it, with the layout fallback."""
    if name in _ACCEL:
        primary, alternate = _ACCEL[name]
        return F.when(alternate_layout(), raw_text(alternate)).otherwise(raw_text(primary))
    return raw_text(POSITIONS.index(name))


def malformed() -> Column:
    """Too short for the layout test: under 10 fields, or under 12 with all from 9 on empty."""
    n = F.col("n_fields")
    tail_empty = F.coalesce(F.concat_ws("", F.slice(F.col(PARTS), 10, 3)) == "", F.lit(True))
    return (n < 10) | ((n < 12) & tail_empty)


def journey_date() -> Column:
    """Partition value: raw position 24, NULL when the line has fewer than 25 fields."""
    return raw(JOURNEY_DATE_POS)


def name_journey_fields(lines: DataFrame) -> DataFrame:
    """One row per line: its field count and the 21 rule-addressable fields, raw."""
    split = split_lines(lines)
    return split.select(*KEYS, "n_fields", *[field(n).alias(n) for n in NAMED_FIELDS])


def line_field(name: str, line_col: str = "line") -> Column:
    """Text of one named field straight from the line, without building the field array.

    Cheaper than ``field`` when a query needs only one or two fields.
    """
    line = F.col(line_col)

    def at(pos: int) -> Column:
        return F.split_part(line, F.lit(","), F.lit(pos + 1))

    if name in _ACCEL:
        primary, alternate = _ACCEL[name]
        alt = (at(9) == "") & (at(10) == "") & (at(11) == "")
        return F.when(alt, at(alternate)).otherwise(at(primary))
    return at(POSITIONS.index(name))


def line_raw(pos: int, line_col: str = "line") -> Column:
    """Raw text at ``pos`` straight from the line; NULL past the line's end."""
    return F.when(line_width(line_col) > pos, F.split_part(F.col(line_col), F.lit(","), F.lit(pos + 1)))


def line_width(line_col: str = "line") -> Column:
    """Number of fields: commas plus one."""
    line = F.col(line_col)
    return (F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1).cast("int")
