import base64
import heapq
import random

from llm import brute
from roadrule.llm import mixture
from roadrule.llm.compression import keep_good_texts, text_quality
from roadrule.llm.mixture import highest_quotients, mix_sources, repeat_by_mix

PROSE = (
    "The old ferry left the harbour before dawn, carrying letters, salt and two quiet travellers. "
    "Nobody on deck spoke much; wind pressed the sails flat while gulls followed for an hour. "
    "By noon clouds had thinned, and far hills appeared above a pale strip of sand."
)

CHINESE = (
    "中国的长江是亚洲最长的河流，发源于青藏高原，\n流经十一个省级行政区，最后在上海附近注入东海。\n沿岸居住着数亿人口，\n"
    "农业、航运和水力发电都依赖这条大河。\n每到夏季，上游的暴雨常常引发洪水，\n因此历代政府都十分重视堤坝的修建。\n"
    "清晨的码头上，老人提着鸟笼散步，\n孩子背着书包赶路，\n远处传来轮船低沉的汽笛声。\n渔民们也陆续放下渔网，\n转而从事旅游或养殖。"
)


def test_counts_match_a_plain_version(documents):
    rng = random.Random(5)
    texts = [None, "", "\n\n", "a " * 9, "a " * 10, PROSE, PROSE + "\n" + PROSE, "| $ # <b>\n| $ # <b>\n x\x1fy", "\u2028 z"]
    texts += [" ".join(rng.choices("abcdef", k=n)) + "\nq\n\nq " for n in (4, 5, 6, 30, 200)]
    rows = list(enumerate(texts))
    found = text_quality(documents(rows)).collect()
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[c] for c in base) for r in found} == {d: brute.quality(t) for d, t in rows}
    assert not any(r.kept and r.base_failed for r in found)


def test_noise_and_repetition_go_and_prose_stays(documents):
    # Made-up noise: random characters, and a counter that repeats all but its numbers.
    rng = random.Random(1)
    noise = " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(9)) for _ in range(900))
    counter = " ".join(f"entry {i} of the same long standing register follows here" for i in range(3000))
    docs = documents([(1, PROSE), (2, noise), (3, counter), (4, None)])
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_random_letters_go_at_any_length_and_chinese_stays(documents):
    # Made-up noise: base64 lines of random bytes, and words of random ASCII characters.
    rng = random.Random(4)
    sizes = (600, 900, 2_000, 2_900, 6_000, 20_000)
    noise = [base64.encodebytes(rng.randbytes(n)).decode() for n in sizes]
    noise += [" ".join("".join(chr(rng.randrange(33, 127)) for _ in range(9)) for _ in range(n // 10)) for n in sizes]
    kept = keep_good_texts(documents([*enumerate(noise), (100, CHINESE), (101, PROSE)])).collect()
    assert {r.doc_id for r in kept} == {100, 101}


def test_noise_goes_wherever_it_lies_in_a_text(documents):
    # Made-up texts: invented words, with random base64 behind or between them.
    rng = random.Random(6)
    syllables = "ka lo min ter sa ve ru den pol ish an gre to li mor".split()
    words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(3000)]

    def clean(size):
        return " ".join(rng.choices(words, k=size))[:size]

    def noise(size):
        return base64.encodebytes(rng.randbytes(size)).decode()[:size]

    texts = [
        clean(22_000) + "\n" + noise(18_000),
        clean(2_048) + noise(2_047),
        clean(1_024) + noise(2_048) + clean(1_024),
        clean(22_000),
        clean(2_100),
        clean(20_000) + noise(1_500),
    ]
    assert {r.doc_id for r in keep_good_texts(documents(list(enumerate(texts)))).collect()} == {3, 4, 5}


def test_seats_follow_the_highest_quotients(spark):
    parties = [("a", 0, 5.3, 12), ("a", 1, 90.1, 60), ("b", 0, 33.7, 200), ("c", 0, 0.2, 2), ("d", 0, 0.0, 0)]
    queue = [(-v, s, k, 0) for s, k, v, most in parties if most]
    heapq.heapify(queue)
    want = {(s, k): 0 for s, k, *_ in parties}
    votes, room = {p[:2]: p[2] for p in parties}, {p[:2]: p[3] for p in parties}
    for _ in range(131):
        _, s, k, held = heapq.heappop(queue)
        want[s, k] = held + 1
        if held + 1 < room[s, k]:
            heapq.heappush(queue, (-votes[s, k] / (2 * held + 3), s, k, held + 1))
    given = highest_quotients(spark.createDataFrame(parties, "source string, shard int, votes double, most long"), 131)
    assert {(r.source, r.shard): r.seats for r in given.collect()} == want


def mixed_sources():
    rng = random.Random(2)
    sizes = {"b": 300, "a": 40, "Z": 200, None: 100, "": 30}
    rows = [(s, " ".join(["w"] * rng.randrange(0, 90))) for s, n in sizes.items() for _ in range(n)]
    rows += [("a", None), ("b", " \n"), ("none", None), ("b", "w " * 5000)]
    return [(i, text, s) for i, (s, text) in enumerate(rows)]


def test_each_source_is_taken_near_its_target(documents, monkeypatch):
    rows = mixed_sources()
    for words in (mixture.SHARD_WORDS, 1500):
        monkeypatch.setattr(mixture, "SHARD_WORDS", words)
        mix = mix_sources(documents(rows)).collect()
        assert sorted(map(tuple, mix)) == sorted(map(tuple, mix_sources(documents(rows[::-1])).collect()))
        by_id = {r.doc_id: r for r in mix}
        sizes = {d: len((t or "").split()) for d, t, _ in rows}
        assert {d: r.size for d, r in by_id.items()} == sizes
        assert all(0 <= r.taken <= 2 * r.size for r in mix)

        totals = {}
        for d, _, s in rows:
            totals[s] = totals.get(s, 0) + sizes[d]
        order = sorted(totals, key=lambda s: (s is None, s or ""))
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
        target, open_ = {}, set(order)
        while True:
            left = 1.5 * sum(totals.values()) - sum(target.values())
            shares = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
            full = {s for s in open_ if shares[s] >= 2 * totals[s]}
            if not full:
                break
            target |= {s: 2 * totals[s] for s in full}
            open_ -= full
        target |= shares
        for s in order:
            own = [by_id[d] for d, _, source in rows if source == s]
            assert {r.source_size for r in own} == {totals[s]}
            assert all(abs(r.target - target[s]) < 1e-6 * (1 + target[s]) for r in own)
            assert abs(sum(r.taken for r in own) - target[s]) <= max(130, 0.03 * target[s])


def test_documents_repeat_as_the_mix_takes_them(documents):
    docs = documents(mixed_sources())
    out = repeat_by_mix(docs)
    assert out.columns == docs.columns
    words = sum(len(r.text.split()) for r in out.collect())
    assert abs(words / sum(len((t or "").split()) for _, t, _ in mixed_sources()) - 1.5) < 0.15
    for rows in ([], [(1, None, None)], [(None, "a b", "x")]):
        assert len(mix_sources(documents(rows)).collect()) == len(rows)
    assert repeat_by_mix(documents([])).collect() == []
