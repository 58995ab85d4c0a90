"""Fields that determine others, checked against a loop over all sets of fields."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from conftest import data_dir
from roadrule.plans import feed_health


def brute(rows, fields, max_error):
    found, counted = {}, Counter(rows)
    for n in range(len(fields)):
        for chosen in combinations(range(len(fields)), n):
            for field in set(range(len(fields))) - set(chosen):
                if any(f == field and set(s) <= set(chosen) for s, f in found):
                    continue
                groups = defaultdict(Counter)
                for r, n_rows in counted.items():
                    groups[tuple(r[i] for i in chosen)][r[field]] += n_rows
                error = sum(g.total() - max(g.values()) for g in groups.values()) / len(rows)
                if error <= max_error:
                    found[chosen, field] = error
    return sorted(([fields[i] for i in s], fields[f], e) for (s, f), e in found.items())


def listed(df):
    return sorted((r.determinant, r.dependent, r.error) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_journey_fields(spark, scale):
    base = data_dir(scale)
    lines = [r.line.split(",") for r in spark.read.parquet(f"{base}/journey_lines.parquet").select("line").collect()]
    rows = [(p[0], *p[15:24], p[24].removesuffix("\r")) for p in lines if len(p) == 25]
    df = feed_health.field_dependencies(spark, base)
    fields = ["journey_id", "project_identifier", "tsp_sequential_journey_id", "device_sequential_journey_id",
              "journey_start_date", "device_id", "vehicle_identifier", "device_id_type", "vehicle_identifier_type",
              "file_name", "journey_date"]
    assert listed(df) == brute(rows, fields, 0.01)
