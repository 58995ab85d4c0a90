"""Readers for the feed, manifest and rule tables, each with a fixed schema.

Fixed schemas mean no inference pass over the data and a stable plan; only the
named columns are read, so Parquet scans prune everything else.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "file_id bigint, line_no int, loaded_at timestamp, line string"
FEED_FILES_SCHEMA = (
    "file_id bigint, file_name string, feed string, provider string, arrived_at timestamp, declared_lines int"
)
RULE_STORE_SCHEMA = (
    "doc_id string, data_set string, enable string, error_description string, field_one string, "
    "operator_one string, value_one string, value_two string, rule_type string, severity string, "
    "rule_order int, indexed_at timestamp"
)
RULE_DOCS_SCHEMA = "line_no int, line string"


def table_path(base: str, name: str) -> str:
    """Location of a named table stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(path)


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw feed lines with their file, position and load time."""
    return _read(spark, path, LINES_SCHEMA, fmt)


def spread(table: DataFrame) -> DataFrame:
    """A scan of few tasks dealt out over all slots, for work that keeps cores busy; larger scans stay as they are."""
    slots = table.sparkSession.sparkContext.defaultParallelism
    # Only a plain scan is looked at, so counting its tasks runs no job.
    return table if table.rdd.getNumPartitions() >= slots else table.repartition(slots)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """``read_lines`` for work that keeps cores busy."""
    return spread(read_lines(spark, path))


def read_feed_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, FEED_FILES_SCHEMA, fmt)


def read_rule_store(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Every stored rule, unfiltered.  ``fmt``/``options`` select another store connector."""
    reader = spark.read.format(fmt).options(**options)
    if fmt == "parquet":
        reader = reader.schema(RULE_STORE_SCHEMA)
    return reader.load(path)


def read_rule_docs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, RULE_DOCS_SCHEMA, fmt)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Folders are listed by a few tasks for each slot; by default, each folder has a task of its own."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as a line table: one row per line, keyed by file and load.

    A line ends at a carriage return, a line feed or the pair.  ``file_id``
    and ``loaded_at`` come from folders of these names
    (``file_id=7/loaded_at=.../``, one file in each), else from a hash of the
    file's path and its modification time.  A distributed scan does not count
    lines, so ``line_no`` is NULL; ``place`` orders the lines of a file.
    """
    with listing_in_few_tasks(spark):
        text = spark.read.text(path)
    file_id = F.col("file_id") if "file_id" in text.columns else F.xxhash64("_metadata.file_path")
    loaded_at = F.col("loaded_at" if "loaded_at" in text.columns else "_metadata.file_modification_time")
    return text.select(
        file_id.cast("bigint").alias("file_id"),
        F.lit(None).cast("int").alias("line_no"),
        loaded_at.cast("timestamp").alias("loaded_at"),
        F.col("value").alias("line"),
        # One task reads a block of a file from front to back.
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
    )
