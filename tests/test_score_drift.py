"""Drift between loads, checked against the exact distance between all values."""

import re
from bisect import bisect_right

from pyspark.sql import functions as F

from conftest import data_dir
from roadrule.operators import score_feed as S
from roadrule.plans.score_drift import MEASURED, track_drift
from roadrule.sources import tables as T


def distance(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b})


def test_drift_is_close_to_the_exact_distance_and_old_loads_are_not_needed(spark, scratch):
    lines = T.read_lines(spark, f"{data_dir('sf0.01')}/score_lines.parquet")
    loads = sorted({(r.loaded_at, r.file_id) for r in lines.select(*S.LOAD).distinct().collect()})
    values = {(*load, c): [] for load in loads for c in MEASURED}
    for r in S.score_records(lines).collect():
        for c in MEASURED:
            if re.fullmatch("[+-]?[0-9]+", r[c]):
                values[r.loaded_at, r.file_id, c].append(int(r[c]))
    cut = loads[len(loads) // 2][0]
    first = track_drift(lines.where(F.col("loaded_at") <= cut), f"{scratch}/summaries")
    assert first.count() == len(MEASURED) * (sum(at <= cut for at, _ in loads) - 1)
    found = track_drift(lines.where(F.col("loaded_at") >= cut), f"{scratch}/summaries").collect()
    assert len(found) == len(MEASURED) * (len(loads) - 1)
    before = dict(zip(loads[1:], loads))
    for r in found:
        load, previous = (r.loaded_at, r.file_id), (r.previous_loaded_at, r.previous_file_id)
        assert before[load] == previous
        a, b = values[*load, r.column_name], values[*previous, r.column_name]
        assert (r.n, r.previous_n) == (len(a), len(b))
        assert r.drift is None if not (a and b) else abs(r.drift - distance(a, b)) <= 0.02, r
