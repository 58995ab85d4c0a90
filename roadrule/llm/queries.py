"""Each operator applied to a whole table of ``base``, a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.llm import encoding
from roadrule.llm.compression import text_quality
from roadrule.llm.exact_copies import exact_copies
from roadrule.llm.mixture import mix_sources
from roadrule.llm.near_copies import near_copies
from roadrule.llm.packing import pack_documents
from roadrule.llm.periodic import periodic_runs
from roadrule.llm.pseudonyms import pseudonymise
from roadrule.llm.repeats import remove_repeats
from roadrule.llm.resampling import resample
from roadrule.llm.token_files import read_token_files, write_token_files
from roadrule.llm.url_filter import Rule, filter_urls
from roadrule.llm.vector_search import top_matches
from roadrule.llm.word_pieces import count_pieces, read_pieces
from roadrule.session import work_dir

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
# Names by which advertising, gambling, medicine, adult and link-farm hosts call themselves, and pages without text.
BLOCKED_HOSTS = [
    "ads.*", "ads-*", "*-ads.*", "adserver*", "*casino*", "*poker*", "bets.*", "bets-*", "*-bets.*", "*gambling*",
    "pills.*", "pills-*", "*-pills.*", "*viagra*", "adult.*", "adult-*", "*-adult.*", "*porn*", "spam.*", "spam-*",
    "*-spam.*", "*link-farm*",
]
BLOCKED_PATHS = ["*/wp-login", "*/wp-admin/", "*/cart/", "*/checkout/", "*/cgi-bin/"]
URL_PATTERNS = [Rule("block", host, "") for host in BLOCKED_HOSTS] + [Rule("block", "", path) for path in BLOCKED_PATHS]


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def find_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents equal another but for white space, and which of them stays."""
    return exact_copies(_documents(spark, base))


def mix_document_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mix_sources(_documents(spark, base))


def find_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents share three quarters of their word shingles with others."""
    return near_copies(_documents(spark, base))


def store_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents' token ids to files with random access and lists what they hold."""
    path = work_dir(spark, "token-ids")
    write_token_files(_documents(spark, base), path, encoding.read_tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def judge_document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word and repetition counts, compression ratios and verdict of every document."""
    return text_quality(_documents(spark, base))


def pack_all_documents(spark: SparkSession, base: str) -> DataFrame:
    """Packs all documents' tokens into as few training sequences as possible."""
    return pack_documents(_documents(spark, base), encoding.read_tokenizer("word_bpe_49k.json"))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur elsewhere too."""
    found = remove_repeats(_documents(spark, base))
    # A cut may leave part of a character.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def count_word_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(_documents(spark, base), read_pieces("piece_bpe_32k.model"))


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """The rule, or else the general pattern, that allows or blocks the URL of every page."""
    return filter_urls(spark.read.parquet(f"{base}/pages.parquet"), URL_RULES, patterns=URL_PATTERNS)


def pseudonymise_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values, by the secret key in PSEUDONYM_KEY."""
    return pseudonymise(_documents(spark, base), os.environ["PSEUDONYM_KEY"])


def resample_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draws a quarter of the documents, preferring those that look like the benchmark's texts."""
    return resample(_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def match_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors most like each vector whose id is divisible by 50, among all others."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` in numbers: how many, the one of most periods, and digests of runs and remaining text."""
    found = periodic_runs(docs).select(
        "*",
        # Exact fractions: length / period, compared crosswise.
        F.expr("""array_sort(runs, (a, b) -> CASE
            WHEN a.length * b.period <> b.length * a.period THEN sign(b.length * a.period - a.length * b.period)
            WHEN a.start <> b.start THEN sign(a.start - b.start)
            ELSE sign(a.period - b.period) END::int)""").alias("ranked"),
        F.concat_ws(
            "", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
        ).alias("listed"),
    )
    best = F.get("ranked", 0)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
