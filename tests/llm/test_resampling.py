import random

from llm import brute
from roadrule.llm.resampling import resample


def test_draw_matches_the_definition(spark, documents):
    rng = random.Random(2)
    words = [*"Alpha beta GAMMA d3lta Été 中文 zeta_eta x-y".split(), "a\x00b", "c d"]
    texts = [None, "", "...", "one", *[" ".join(rng.choices(words, k=rng.randrange(5, 80))) for _ in range(90)]]
    texts += texts[-3:]
    target = ["alpha beta alpha beta", None, "gamma d3lta", ""]
    rows = list(enumerate(texts, 3))
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(documents(rows), targets, percent=30, seed=11)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute.resampled(rows, target, 30, 11)


def test_odd_tables(spark, documents):
    nothing = spark.createDataFrame([], "text string")
    assert resample(documents([]), nothing).collect() == []
    text = "word " * 25
    rows = resample(documents([(None, text), (4, text), (4, text), (5, None)]), nothing, percent=100).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert [(r.n_features, r.weight, r.rank) for r in rows if r.doc_id == 5] == [(0, 0, None)]


def test_documents_like_the_target_are_preferred(spark, documents):
    like, unlike = "sun moon star " * 10, "mud dust sand " * 10
    docs = documents([(i, like if i % 2 else unlike) for i in range(400)])
    target = spark.createDataFrame([("sun moon star " * 500,)], "text string")
    drawn = [r.doc_id for r in resample(docs, target, percent=40).collect() if r.rank]
    assert len(drawn) == 160 and sum(i % 2 for i in drawn) > 140
