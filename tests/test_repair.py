"""Repairs of damaged lines, checked against trying each one in full."""

import datetime as dt
import re

from conftest import data_dir
from roadrule.operators import repair as RP
from roadrule.sources import tables as T

# Made up for these tests.
GOOD = (
    "J1,2024-03-01 10:00:00.000,51.5,-0.1,90,1,42,1800,12,1,2,3,,,,proj,7,8,2024-03-01-09-55-00,"
    "990000000000001,TSTAAAA0000000001,IMEI,VIN,tsp.csv,2024-03-01"
).split(",")
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def failures(fields):
    def number(x, limit):
        return x == "" or bool(re.fullmatch(NUMBER, x.strip())) and abs(float(x)) <= limit

    tests = {
        1: lambda x: re.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", x.strip()),
        2: lambda x: number(x, 90), 3: lambda x: number(x, 180),
        **{i: lambda x: re.fullmatch(r"([+-]?[0-9]+)?", x) for i in range(4, 15)},
        16: lambda x: re.fullmatch("[0-9]+", x), 17: lambda x: re.fullmatch("[0-9]+", x),
        18: lambda x: re.match(r"[0-9]+(-[0-9]+){5}", x.strip()), 19: lambda x: re.fullmatch("[0-9]{15}", x.strip()),
        20: lambda x: re.fullmatch("[A-Z0-9]{17}", x.strip()), 21: lambda x: x.lower() == "imei",
        22: lambda x: x.lower() == "vin", 23: lambda x: x.strip(), 24: lambda x: re.fullmatch(r"\d{4}-\d\d-\d\d", x.strip()),
    }
    return sum(not test(fields[i]) for i, test in tests.items())


def plain_repair(line):
    f, tried = line.removesuffix("\r").split(","), []
    for k in range(25):
        if len(f) == 24:
            tried.append([*f[:k], "", *f[k:]])
            continue
        plain, comma = ([*f[:k], f[k] + mark + f[k + 1], *f[k + 2 :]] for mark in ("", ","))
        tried.append(comma if f[k] and f[k + 1] and failures(comma) <= failures(plain) else plain)
    least = min(map(failures, tried))
    best = {tuple(x) for x in tried if failures(x) == least}
    return least, best


def damaged_lines():
    lines = [",".join(GOOD[:i] + GOOD[i + 1 :]) for i in range(25)]
    for i, field in enumerate(GOOD):
        cut = len(field) // 2
        lines.append(",".join([*GOOD[:i], field[:cut], field[cut:], *GOOD[i + 1 :]]))
    lines += [",".join(GOOD).replace("proj", "fleet north,west"), "," * 23, "," * 25, ",".join(GOOD[1:]) + "\r"]
    return lines


def feed(spark, lines):
    rows = [(1, i, dt.datetime(2024, 3, 2), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, T.LINES_SCHEMA)


def test_repairs_match_trying_each_in_full(spark):
    real = T.read_lines(spark, f"{data_dir('sf0.01')}/journey_lines.parquet").where("length(line) < 500")
    lines = damaged_lines() + [r.line for r in real.collect() if r.line.count(",") in (23, 25)]
    found = RP.repair_lines(feed(spark, [*lines, ",".join(GOOD), ""])).collect()
    assert len(found) == len(lines) > 60
    for r in found:
        least, best = plain_repair(r.line)
        assert (r.failed_tests, r.outcome) == (least, "repaired" if len(best) == 1 else "ambiguous"), r.line
        assert tuple(r.fields) in best
