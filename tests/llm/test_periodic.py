import random

import numpy as np
import pytest

from llm import brute
from roadrule.llm.periodic import find_runs, periodic_runs
from roadrule.llm.queries import summarise_runs


def numbered(words):
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    return np.array([number[w] for w in words], np.uint64)


def repeating_words(rng):
    """Stretches of random words, some repeated, some nested, some with a word changed."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 40]))]
        if rng.random() < 0.3:
            unit = unit * rng.randrange(2, 6) + [rng.choice("xyz")]
        words += unit * rng.randrange(1, 7) + unit[: rng.randrange(len(unit) + 1)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "other"
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_match_trying_every_period(seed):
    rng = random.Random(seed)
    for _ in range(60):
        words = repeating_words(rng)
        assert find_runs(numbered(words)) == brute.runs(words), words


def test_one_word_repeated_very_often_takes_linear_work():
    assert find_runs(np.zeros(1_000_000, np.uint64)) == [(0, 1_000_000, 1)]
    long = np.tile(np.arange(200_000, dtype=np.uint64), 4)
    assert find_runs(long) == [(0, 800_000, 200_000)]


def test_documents_keep_one_period_of_each_run(documents):
    rng = random.Random(5)
    texts = [None, "", " \n", "a " * 23, "A a " * 12, "é x\t" * 30, *[" ".join(repeating_words(rng)) for _ in range(20)]]
    found = {r.doc_id: r for r in periodic_runs(documents(list(enumerate(texts)))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = brute.WORD.findall(text or "")
        assert [tuple(r) for r in found[i].runs] == brute.runs(words)
        assert found[i].collapsed == brute.collapsed(words, brute.runs(words))


def test_summary_names_the_run_of_most_periods(documents):
    text = " ".join(["a b"] * 12 + ["x"] + ["c"] * 24 + ["y"] + ["d"] * 24)
    rows = {r.doc_id: r for r in summarise_runs(documents([(1, text), (2, None), (None, "a"), (1, text)])).collect()}
    assert tuple(rows[1])[1:6] == (3, 25, 24, 1, 24_000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == rows[None].runs_sha256
    assert summarise_runs(documents([])).collect() == []
