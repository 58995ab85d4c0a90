import pytest

from roadrule.llm import encoding

SCHEMA = "doc_id long, text string, source string, id long, n int, s string, key string, size int, first string, hash string"


@pytest.fixture()
def documents(spark):
    """Makes documents of (id, text, source), with more columns whose names the operators use too."""

    def make(rows):
        full = [(*r, *[None] * (3 - len(r)), 1, 2, "s", None, 3, "x", "h") for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def word_tokenizer():
    return encoding.read_tokenizer("word_bpe_49k.json")
