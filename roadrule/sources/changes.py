"""Changes to stored tables that a stopped run can make again, with the same result.

Spark commits one table at a time, so a job that changes two tables may stop
in between.  Each run therefore keeps a log: a folder of its own on shared
storage.  Started again with the same folder, it takes up what the stopped
attempt had finished.  Nothing in a log is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.operators.sequence import number_within_groups
from roadrule.session import stored
from roadrule.sources import sinks


def _folder_of(spark: SparkSession, step: str) -> str | None:
    """The folder that holds the result of a finished step."""
    finished = sinks.read_existing(spark, f"{step}/finished", "folder string")
    row = None if finished is None else finished.first()
    return row and row.folder


def _finish(spark: SparkSession, step: str, folder: str) -> None:
    # One file, so that a step is finished or not.
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{step}/finished")


def is_finished(spark: SparkSession, step: str) -> bool:
    return _folder_of(spark, step) is not None


def kept(df: DataFrame, step: str) -> DataFrame:
    """``df`` stored under ``step``, or what an earlier attempt stored there."""
    spark = df.sparkSession
    folder = _folder_of(spark, step)
    if folder is None:
        folder = f"{step}/rows-{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder)
        _finish(spark, step, folder)
    return spark.read.schema(df.schema).parquet(folder)


def append_once(rows: DataFrame, target: str, schema: str, partition_col: str, log: str) -> None:
    """Append ``rows`` to a partitioned table; a repeated run adds only what is still missing.

    The log lists the files that the rows' partitions held before.  What files
    added since hold of ``rows`` is not appended again, even where a stopped
    commit left only some of its files.  Other runs may append meanwhile, but
    not equal rows.
    """
    spark = rows.sparkSession
    if is_finished(spark, f"{log}/appended"):
        return
    current = sinks.read_existing(spark, target, schema)
    repeated = is_finished(spark, f"{log}/before")
    if current is None:
        kept(spark.createDataFrame([], "_file string"), f"{log}/before")
    else:
        touched = sinks.in_partitions(partition_col, sinks.partition_values(rows, partition_col))
        there = current.where(touched).withColumn("_file", F.col("_metadata.file_path"))
        before = kept(there.select("_file").distinct(), f"{log}/before")
        if repeated:
            # Partitions of '' read back as NULL.
            named = rows.withColumn(partition_col, F.nullif(partition_col, F.lit("")))
            rows = named.exceptAll(there.join(before, "_file", "left_anti").select(*rows.columns))
    sinks.write_partitioned(rows, target, partition_col, "append")
    _finish(spark, f"{log}/appended", target)


def remove_once(gone: DataFrame, target: str, schema: str, partition_col: str, order_col: str, log: str) -> None:
    """Remove from a partitioned Parquet table one row for each row of ``gone``.

    Rows are told by the columns of ``gone``, ``partition_col`` among them.  Of
    equal rows as many go as ``gone`` holds, those with the lowest ``order_col``
    first.  Only the partitions of ``gone`` are rewritten; no other run may
    write to these until this one is finished.
    """
    spark = gone.sparkSession
    current = sinks.read_existing(spark, target, schema)
    if current is None or is_finished(spark, f"{log}/removed"):
        return
    values = sinks.partition_values(gone, partition_col)

    def row(df: DataFrame) -> DataFrame:
        """Adds the row's identity; partitions of '' read back as NULL."""
        named = [F.nullif(c, F.lit("")).alias(c) if c == partition_col else F.col(c) for c in gone.columns]
        return df.withColumn("_row", F.struct(*named))

    counts = row(gone).groupBy("_row").agg(F.count("*").alias("_gone"))
    touched = row(current.where(sinks.in_partitions(partition_col, values)))
    if not is_finished(spark, f"{log}/left"):
        joined = stored(touched.join(counts, "_row", "left"), "compared")
        alike = number_within_groups(joined.where("_gone IS NOT NULL"), ["_row"], [order_col], "_nth")
        left = joined.where("_gone IS NULL").drop("_gone").unionByName(alike.where("_nth > _gone").drop("_gone", "_nth"))
    else:
        left = touched
    # The rows are stored first, because a table cannot be overwritten from a read of itself.
    sinks.replace_partitions(
        kept(left.select(*current.columns), f"{log}/left"), target, schema, partition_col, values
    )
    _finish(spark, f"{log}/removed", target)
