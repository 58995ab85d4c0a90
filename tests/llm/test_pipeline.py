"""All stages in a row, over documents made up for the test."""

import random

import corpus_pipeline


def test_each_clean_text_is_packed_and_others_are_not(spark, scratch):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(12)]
    words = texts[0].split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    rows = [(i, t, "web", "en", len(t)) for i, t in enumerate([*texts, texts[1] + "\n", near, "again and " * 400, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    found = {r.doc_id for r in packed}
    assert set(range(2, 12)) <= found <= set(range(14))
    assert len(found & {0, 13}) == 1 and len(found & {1, 12}) == 1
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and sum(n for _, n in pieces) <= 2048
