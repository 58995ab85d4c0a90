import random

import numpy as np
from pyspark.sql import functions as F

from llm import brute
from roadrule.llm import near_copies as near
from roadrule.llm.components import components
from roadrule.llm.exact_copies import drop_exact_copies, exact_copies
from roadrule.llm.near_copies import drop_near_copies, near_copies
from roadrule.llm.shingles import odd_sketch, shingle_set


def edited(rng, words, n):
    """The words with n of them replaced."""
    out = list(words)
    for i in rng.sample(range(len(out)), n):
        out[i] = f"new{rng.randrange(10**6)}"
    return out


def copied_texts(seed=3):
    """Groups of texts whose members differ in none to many words, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "ONE ", "a b c", "A  B\tc", "x" * 50_000, "é\u2003ü", "\U0001f600 smile"]
    for _ in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 40, 200]))]
        texts += [" ".join(edited(rng, words, rng.randrange(0, max(1, len(words) // 25) + 1))) for _ in range(7)]
        texts.append("\n".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_exact_copies_match_a_plain_grouping(documents):
    rows = copied_texts() + [(900, "same text"), (901, "sametext"), (902, "same  text")]
    found = exact_copies(documents(rows))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute.exact_copies(rows)


def test_texts_that_share_a_hash_stay_apart(documents):
    rows = [(1, "a"), (2, "b"), (3, " a")]
    found = exact_copies(documents(rows), content_hash=lambda c: F.lit("0"))
    assert {r.doc_id: r.keep_id for r in found.collect()} == {1: 3, 2: 2, 3: 3}


def test_repeated_rows_and_ids_leave_one_row_for_each_text(documents):
    docs = documents([(1, "a b"), (1, "a b"), (1, "c"), (2, "c"), (None, "d"), (None, "ab"), (3, None), (4, "")])
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "d"), (1, "a b"), (1, "c"), (3, "")]


def test_near_copies_match_all_pairs(documents):
    rows = copied_texts()
    found = {r[0]: tuple(r)[1:] for r in near_copies(documents(rows)).collect()}
    assert found == brute.near_copies(rows)
    left = drop_near_copies(documents(rows))
    assert {r.doc_id for r in left.collect()} == {d for d, (_, _, kept) in found.items() if kept}


def test_documents_may_have_text_ids(documents):
    rows = copied_texts(4)
    name = {i: f"doc-{i:03d}" for i, _ in rows}
    docs = documents(rows).withColumn("doc_id", F.format_string("doc-%03d", "doc_id"))
    found = {r[0]: tuple(r)[1:] for r in near_copies(docs).collect()}
    assert found == {name[i]: (n, name[c], kept) for i, (n, c, kept) in brute.near_copies(rows).items()}


def test_a_large_group_has_few_links(documents, monkeypatch):
    rng, linked = random.Random(6), []
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(edited(rng, words, 1))) for i in range(1500)]
    monkeypatch.setattr(near, "components", lambda links: linked.append(links.count()) or components(links))
    assert {r.component_id for r in near_copies(documents(rows)).collect()} == {0}
    assert max(linked) < 1.4 * len(rows)


def test_large_buckets_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 3)
    monkeypatch.setattr(near, "LEADERS", 1)
    rows = copied_texts(8)
    assert {r[0]: tuple(r)[1:] for r in near_copies(documents(rows)).collect()} == brute.near_copies(rows)


def test_empty_tables_and_null_ids(documents):
    for find in (exact_copies, near_copies, drop_exact_copies, drop_near_copies):
        assert find(documents([])).collect() == []
    rows = near_copies(documents([(None, "a b c"), (7, "a b c"), (7, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (7, True), (7, True)]


def test_long_chains_form_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys((100, 200, 300), 100)}


def test_odd_sketches_tell_similar_sets_from_others(spark):
    rows, want = [], []
    for size in (20, 140, 400, 900, 5000):
        for shared in (0.3, 0.5, 0.8, 0.87, 1.0):
            cut = round(size * shared)
            pair = [[f"w{i}" for i in range(size)], [f"w{i}" for i in range(cut)] + [f"v{i}" for i in range(size - cut)]]
            sets = [shingle_set(" ".join(words)) for words in pair]
            sketches = [np.frombuffer(odd_sketch(s), np.int64).tolist() for s in sets]
            common = len(np.intersect1d(*sets))
            similarity = common / (len(sets[0]) + len(sets[1]) - common)
            if similarity >= 0.75 or similarity < 0.6:
                rows.append([(len(s), sketch) for s, sketch in zip(sets, sketches)])
                want.append(similarity >= 0.75)
    sides = "struct<n:long,sketch:array<long>>"
    found = spark.createDataFrame(rows, f"x {sides}, y {sides}").coalesce(1).select(near._close("x", "y").alias("close"))
    assert [r.close for r in found.collect()] == want


def test_sketches_of_large_similar_sets_stay_close_by_bad_luck_too(spark):
    # Sets of 3,000 within 4,000 whose samples differ far more than usual.
    rows = []
    for seed in (15458, 16072, 16769):
        rng = np.random.default_rng(seed)
        large = np.unique(rng.integers(0, 2**64, 4000, dtype=np.uint64))
        small = np.sort(rng.permutation(large)[:3000])
        rows.append([(len(s), np.frombuffer(odd_sketch(s), np.int64).tolist()) for s in (small, large)])
    sides = "struct<n:long,sketch:array<long>>"
    found = spark.createDataFrame(rows, f"x {sides}, y {sides}").coalesce(1).select(near._close("x", "y").alias("close"))
    assert [r.close for r in found.collect()] == [True] * 3
