"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it returned.  All but the
last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrule.llm.compression import keep_good_texts
from roadrule.llm.encoding import read_tokenizer
from roadrule.llm.exact_copies import drop_exact_copies
from roadrule.llm.mixture import repeat_by_mix
from roadrule.llm.near_copies import drop_near_copies
from roadrule.llm.packing import pack_documents
from roadrule.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that neither repeat themselves nor hold noise."""
    return keep_good_texts(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the documents that are equal but for white space."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each component of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops or repeats documents until each source has its target share."""
    return repeat_by_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences of fixed length."""
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
