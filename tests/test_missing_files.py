"""Alerts for files that never arrive equal the answer over whole tables, also when the stream stops on the way."""

from datetime import datetime, timedelta

from roadrule.sources import tables as T
from roadrule.streaming import arrivals as A

START = datetime(2024, 3, 1)


def at(hours):
    return START + timedelta(hours=hours)


# Made up for the test: hour of arrival and hours of loading of each file.
FILES = {
    1: (0, [1]),
    2: (1, []),
    3: (2, [26]),  # exactly at the deadline
    4: (3, [27.5]),  # too late
    5: (30, [29, 70]),  # loaded before it was announced, and again too late
    6: (40, [41, 41, 90]),
    7: (60, []),
    8: (100, []),
}
MISSING = [2, 4, 5, 7, 8]


def test_alerts_over_several_runs(spark, scratch):
    layout = A.AlertLayout(f"{scratch}/work")
    feeds = [f"{scratch}/{name}" for name in ("manifest", "journeys", "scores")]

    def land(part, begin, end):
        """The rows of one span of time; files with odd ids come in one feed, the others in the other."""
        announced = [(i, f"f{i}", "journey", "p", at(h), None) for i, (h, _) in FILES.items() if begin <= h < end]
        # File 99 is loaded but never announced, and keeps both feeds moving.
        loads = [(i, h) for i, (_, hours) in FILES.items() for h in hours] + [(99, h) for h in range(0, 130, 5)]
        spark.createDataFrame(announced, T.FEED_FILES_SCHEMA).write.parquet(f"{feeds[0]}/part={part}")
        for odd, feed in enumerate(reversed(feeds[1:])):
            rows = [(i, n, at(h), "") for i, h in loads if begin <= h < end and i in (99, i // 2 * 2 + odd) for n in (1, 2)]
            spark.createDataFrame(rows, T.LINES_SCHEMA).write.parquet(f"{feed}/part={part}")

    def run(complete_to=None):
        A.mark_time(spark, layout, complete_to)
        A.start_missing_file_alerts(
            spark, f"{feeds[0]}/*", [f"{f}/*" for f in feeds[1:]], layout
        ).awaitTermination()
        return sorted(r.file_id for r in A.read_alerts(spark, layout).collect())

    land(1, 0, 35)
    first = run()
    land(2, 35, 65)
    second = run()
    assert 2 in second and 7 not in second
    assert run() == second
    land(3, 65, 130)
    third = run()
    assert first <= second <= third
    assert 8 not in third
    assert run("2024-03-20 00:00:00") == MISSING
    # A later mark passes the earlier one's deadline and reports nothing new.
    assert run("2024-03-25 00:00:00") == MISSING
    alert = next(r for r in A.read_alerts(spark, layout).collect() if r.file_id == 8)
    assert (alert.arrived_at, alert.deadline) == (at(100), at(124))
