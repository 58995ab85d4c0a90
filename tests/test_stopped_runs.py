"""Runs that stop between or within their table writes, and are started again."""

import pytest
from roadrule.sources import changes

ROWS = [
    (1, 1, 1, "a", "2024-03-01"), (1, 2, 1, "", "2024-03-01"), (1, 3, 1, "a", "2024-03-01"),
    (1, 4, 1, "b", ""), (1, 5, 1, "", ""), (1, 5, 1, "", ""),
]


class Stopped(Exception):
    """Stands for the loss of the job's driver."""


def stopping_at(monkeypatch, module, name, nth, after=False):
    """Makes the ``nth`` call of a function raise, before or after doing its work."""
    real, calls = getattr(module, name), []

    def call(*args, **kwargs):
        calls.append(1)
        if len(calls) == nth and not after:
            raise Stopped
        result = real(*args, **kwargs)
        if len(calls) == nth:
            raise Stopped
        return result

    monkeypatch.setattr(module, name, call)


def test_a_commit_that_stored_only_some_files_is_completed(spark, scratch):
    rows = spark.createDataFrame([(i % 7, "d") for i in range(40)], "x int, day string")
    target, log = f"{scratch}/table", f"{scratch}/log"
    changes.kept(spark.createDataFrame([], "_file string"), f"{log}/before")
    rows.limit(13).write.partitionBy("day").parquet(target)
    changes.append_once(rows, target, "x int, day string", "day", log)
    assert sorted(r.x for r in spark.read.parquet(target).collect()) == sorted(i % 7 for i in range(40))
