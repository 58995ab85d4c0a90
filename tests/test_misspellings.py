"""Misspelled identifiers, checked against edit distances of all pairs."""

import random

from roadrule.operators.misspellings import misspellings


def edits(a, b):
    """Edits between two texts; neighbours swapped count as one."""
    d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_matches_edit_distances_of_all_pairs(spark):
    rng = random.Random(9)
    known = {"".join(rng.choices("ABC", k=5)) for _ in range(25)}
    seen = {"".join(rng.choices("ABCaé", k=rng.choice([3, 4, 5, 5, 6, 7]))) for _ in range(250)} | {"", "A" * 4000} | set(list(known)[:5])
    rows = [("K", v, o, rng.randrange(1, 9)) for v in seen for o in ("", "x", "y")]
    beside = [("K", k, rng.choice(["x", "y", ""])) for k in known] * 2
    found = misspellings(
        spark.createDataFrame(rows, "kind string, value string, other string, lines long"),
        spark.createDataFrame(beside, "kind string, known_value string, other string"),
    ).collect()
    want = set()
    for v in seen - known - {"", "A" * 4000}:
        upper = v.replace("a", "A")
        for k in known:
            if edits(upper, k) <= 1:
                lines = sum(n for _, w, _, n in rows if w == v)
                paired = sum(n for _, w, o, n in rows if w == v and o and ("K", k, o) in beside)
                want.add(("K", v, k, int(upper != k), lines, paired))
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50
