import math
import random

import pytest

from llm import brute
from roadrule.llm import vector_search
from roadrule.llm.vector_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, id long, vector string, score long"


def vectors(rng, n):
    """Vectors with zeros, equal ones and unequal lengths."""
    made = [[rng.choice([0.0, rng.randrange(-64, 64) / 64]) for _ in range(rng.choice([6, 6, 9]))] for _ in range(n)]
    return [*made, *made[:9], [], None, [None, 1.0], [math.nan], [math.inf, 0.0], [0.0]]


@pytest.mark.parametrize("sizes", [(8_192, 65_536, 8_192), (3, 17, 5)])
def test_matches_scoring_every_pair(spark, monkeypatch, sizes):
    for name, size in zip(("QUERIES", "CANDIDATES", "DENSE"), sizes):
        monkeypatch.setattr(vector_search, name, size)
    rows = list(enumerate(vectors(random.Random(4), 120)))
    table = spark.createDataFrame([(*r, 1, 2, "v", 3) for r in [*rows, (None, [1.0])]], SCHEMA)
    found = top_matches(table.where("vec_id % 6 = 0"), table, k=5)
    assert sorted(map(tuple, found.collect())) == brute.top_matches([r for r in rows if r[0] % 6 == 0], rows, 5)


def test_few_candidates_large_components_and_repeats(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    big = 2.0**60
    docs = table((0, [big, 1.0]), (1, [big, 1.0]), (1, [big, 1.0]), (2, [-big]))
    most = vector_search.LIMIT
    want = [(0, 1, 1, most**2 + 256**2), (0, 2, 1, most**2 + 256**2), (0, 3, 2, -(most**2))]
    assert sorted(map(tuple, top_matches(docs.where("vec_id = 0"), docs).collect())) == want
    assert top_matches(docs.limit(0), docs).collect() == []
    assert top_matches(docs, docs.limit(0)).collect() == []
