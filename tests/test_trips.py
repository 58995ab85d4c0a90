"""Trips from points, checked against plain loops over one journey at a time."""

import datetime as dt
import math
import random

import pytest

from roadrule.operators import trips as TR
from roadrule.operators.sequence import running_sums

START = dt.datetime(2024, 3, 1)


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    p, q = math.radians(lat1), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def plain_trips(rows):
    journeys = {}
    for device, journey, time, lat, lon in rows:
        device, journey = (device or "").strip(), (journey or "").strip()
        if device and journey and time:
            journeys.setdefault((device, journey), []).append((time[:19], lat, lon))
    out = {}
    for key, points in journeys.items():
        times = {t for t, _, _ in points}
        fixed = sorted(
            (t, lat, lon) for t, lat, lon in points
            if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0)
        )
        path = [p[1:] for p in fixed]
        out[key] = (min(times), max(times), len(times), sum(map(kilometres, path, path[1:])))
    return out


@pytest.fixture()
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_journey_spread_over_many_tasks_matches_a_plain_loop(spark, many_tasks):
    rng = random.Random(1)
    rows = []
    for device, journey, n in [("d1", "long", 3000), (" d1", "short ", 5), ("d2", "still", 1), ("d3", "lost", 40), ("d4", "same", 900)]:
        for _ in range(n):
            at = START + dt.timedelta(seconds=0 if journey == "same" else rng.randrange(2000))
            spot = (0.0, 0.0) if journey == "lost" or rng.random() < 0.1 else (rng.uniform(40, 41), rng.uniform(-3, 3))
            rows.append((device, journey, at.strftime("%Y-%m-%d %H:%M:%S.000"), *spot))
    rows += [("d1", "long", rows[0][2], *p) for p in [(91.0, 1.0), (1.0, 181.0), (math.nan, 1.0), (None, 1.0), (1.0, None)]]
    rows += [("", "x", rows[0][2], 1.0, 1.0), (None, "x", rows[0][2], 1.0, 1.0), ("d5", "x", None, 1.0, 1.0)]
    # Copies of one point that alone would fill several tasks.
    rows += rows[:1] * 4000
    clean = spark.createDataFrame(rows, "device_id string, journey_id string, date_time string, latitude double, longitude double")
    found = TR.trips(TR.journey_points(clean.repartition(5))).collect()
    want = plain_trips(rows)
    assert len(found) == len(want)
    for r in found:
        start, end, points, distance = want[r.device_id, r.journey_id]
        assert (str(r.start_time), str(r.end_time), r.points) == (start, end, points)
        assert r.distance_km == pytest.approx(distance, abs=1e-6)


def test_overlaps_match_looking_at_every_second(spark, many_tasks):
    rng = random.Random(3)
    spans = [(d, s, s + rng.choice([0, 1, 5, 20])) for d in ("a", "b", "c") for s in [rng.randrange(120) for _ in range(12)]]
    spans += [("touching", 0, 5), ("touching", 5, 9), ("handover", 0, 5), ("handover", 5, 9), ("handover", 2, 8)]
    at = [START + dt.timedelta(seconds=i) for i in range(200)]
    found = TR.overlaps(
        spark.createDataFrame([(d, at[s], at[e]) for d, s, e in spans], "device_id string, start_time timestamp, end_time timestamp")
    ).collect()
    want = set()
    for device in {d for d, _, _ in spans}:
        own = [(s, e) for d, s, e in spans if d == device and s < e]
        running = [sum(s <= i < e for s, e in own) for i in range(200)]
        i = 0
        while i < 200:
            j = i
            while running[j] >= 2:
                j += 1
            if j > i:
                want.add((device, at[i], at[j], sum(s < j and e > i for s, e in own), max(running[i:j])))
            i = j + 1
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_running_sums_of_a_hot_group(spark, many_tasks):
    rows = [("hot", i, i % 7) for i in range(2000)] + [("cold", i, 1) for i in range(9)]
    found = running_sums(spark.createDataFrame(rows, "g string, i int, x int").repartition(4), ["g"], ["i"], {"x": "total"})
    totals = {(r.g, r.i): r.total for r in found.collect()}
    assert len(totals) == len(rows)
    assert all(totals["hot", i] == sum(k % 7 for k in range(i + 1)) for i in range(0, 2000, 97))
    assert totals["cold", 8] == 9
