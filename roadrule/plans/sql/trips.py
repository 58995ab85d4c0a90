"""Reference SQL for the trip reports."""

from __future__ import annotations

from roadrule.plans.sql.common import TRIM, f
from roadrule.plans.sql.journey import CLEAN_ROWS
from roadrule.plans.sql.score import ALL_ROWS


def _head(x: str) -> str:
    return f"substr({f(TRIM, x)}, 1, 19)"


_POINT_TIME = (
    f"CASE WHEN regexp_full_match({_head('date_time')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    f"THEN try_strptime({_head('date_time')}, '%Y-%m-%d %H:%M:%S') END"
)
_TRIPS = f"""points AS (
  SELECT {f(TRIM, 'device_id')} AS device_id, {f(TRIM, 'journey_id')} AS journey_id, {_POINT_TIME} AS moment,
    latitude AS lat, longitude AS lon
  FROM ({CLEAN_ROWS})),
named AS (SELECT * FROM points WHERE device_id <> '' AND journey_id <> '' AND moment IS NOT NULL),
steps AS (
  SELECT device_id, journey_id, lat, lon, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM named WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
  WINDOW w AS (PARTITION BY device_id, journey_id ORDER BY moment, lat, lon)),
paths AS (
  SELECT device_id, journey_id, sum(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
    + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))))) AS km
  FROM steps WHERE lat0 IS NOT NULL GROUP BY ALL),
trips AS (
  SELECT device_id, journey_id, min(moment) AS start_time, max(moment) AS end_time, count(DISTINCT moment) AS points,
    coalesce(any_value(km), 0) AS distance_km
  FROM named LEFT JOIN paths USING (device_id, journey_id) GROUP BY device_id, journey_id)"""

TRIPS = f"WITH {_TRIPS}\nSELECT device_id, journey_id, start_time, end_time, points, distance_km FROM trips"

SIMULTANEOUS_TRIPS = f"""WITH {_TRIPS},
lasting AS (SELECT * FROM trips WHERE start_time < end_time),
instants AS (
  SELECT DISTINCT device_id, moment FROM (
    SELECT device_id, start_time AS moment FROM lasting UNION ALL SELECT device_id, end_time FROM lasting)),
running AS (
  SELECT i.device_id, i.moment, count(l.device_id) AS n
  FROM instants i LEFT JOIN lasting l ON l.device_id = i.device_id AND l.start_time <= i.moment AND i.moment < l.end_time
  GROUP BY ALL),
edges AS (SELECT *, coalesce(lag(n) OVER (PARTITION BY device_id ORDER BY moment), 0) AS before FROM running),
periods AS (
  SELECT e.device_id, e.moment AS overlap_start, min(c.moment) AS overlap_end
  FROM edges e JOIN edges c ON c.device_id = e.device_id AND c.moment > e.moment AND c.n < 2
  WHERE e.n >= 2 AND e.before < 2 GROUP BY ALL)
SELECT p.device_id, overlap_start, overlap_end,
  (SELECT count(*) FROM lasting l WHERE l.device_id = p.device_id AND start_time < overlap_end AND end_time > overlap_start) AS trips,
  (SELECT max(n) FROM running r WHERE r.device_id = p.device_id AND moment >= overlap_start AND moment < overlap_end) AS most_at_once
FROM periods p"""


def _day(x: str) -> str:
    head = f"split_part({x}, ' ', 1)"
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({head}, '%m/%d/%Y') AS DATE) END"
    )


SCORE_PERIOD_TRIPS = f"""WITH {_TRIPS}, {ALL_ROWS},
periods AS (
  SELECT row_number() OVER () AS rid, file_id, line_no, loaded_at, {f(TRIM, 'imei')} AS imei,
    {_day('start_date')} AS period_start, {_day('score_date')} AS period_end, score
  FROM records)
SELECT p.file_id, p.line_no, p.loaded_at, p.imei, p.period_start, p.period_end, any_value(p.score) AS score,
  count(t.device_id) AS trips, coalesce(sum(t.distance_km), 0) AS distance_km
FROM periods p LEFT JOIN trips t
  ON t.device_id = p.imei AND t.start_time >= p.period_start AND t.start_time < p.period_end
WHERE regexp_full_match(p.imei, '[0-9]{{15}}') AND p.period_start IS NOT NULL AND p.period_end IS NOT NULL
GROUP BY p.rid, p.file_id, p.line_no, p.loaded_at, p.imei, p.period_start, p.period_end"""

SQL = {
    "build_trips": TRIPS,
    "simultaneous_trips": SIMULTANEOUS_TRIPS,
    "score_period_trips": SCORE_PERIOD_TRIPS,
}
