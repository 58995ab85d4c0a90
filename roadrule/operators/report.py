"""Score-file audit reports as text lines.

Per load: the record count, the uniqueness line (only when every IMEI is
unique), the actuarially-valid count, a three-line block per failing record
ordered by record text, and the verdict.  Lines are numbered from 1 without
gaps; numbering of failing records is distributed (see ``sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrule.operators.sequence import number_within_groups

LOAD = ["file_id", "loaded_at"]
REPORT_COLUMNS = [*LOAD, "line_seq", "text"]


def _num(c: str):
    return F.col(c).cast("string")


def report_lines(audit: DataFrame, failures: DataFrame) -> DataFrame:
    """Report text of every load.

    ``audit`` has one row per load (record_count, imeis_unique,
    actuarial_valid_count, failing_count, file_valid); ``failures`` one row
    per failing record with ``record`` and ``rules_failed``.
    """
    head = audit.withColumn("_head", F.when(F.col("imeis_unique"), 3).otherwise(2))
    summary = head.select(
        *LOAD,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("line_seq"), F.concat(F.lit("Total record count is : "), _num("record_count")).alias("text")),
                F.when(F.col("imeis_unique"), F.struct(F.lit(2).alias("line_seq"), F.lit("IMEIs are all unique").alias("text"))),
                F.struct(
                    F.col("_head").alias("line_seq"),
                    F.concat(F.lit("Count of Actuarial Valid is : "), _num("actuarial_valid_count")).alias("text"),
                ),
                F.struct(
                    (F.col("_head") + F.col("failing_count") * 3 + 1).cast("int").alias("line_seq"),
                    F.when(F.col("file_valid"), F.lit("File is valid")).otherwise(F.lit("File is invalid")).alias("text"),
                ),
            )
        ).alias("l"),
    ).where(F.col("l").isNotNull()).select(*LOAD, "l.line_seq", "l.text")

    numbered = number_within_groups(failures.select(*LOAD, "record", "rules_failed"), LOAD, ["record"], "_k")
    heads = head.select(*LOAD, "_head")
    blocks = numbered.join(heads, LOAD).select(
        *LOAD,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("o"), F.concat(F.lit("Record: "), F.col("record")).alias("text")),
                F.struct(F.lit(2).alias("o"), F.concat(F.lit("Failed rules: "), F.col("rules_failed")).alias("text")),
                F.struct(F.lit(3).alias("o"), F.lit("Status: false").alias("text")),
            )
        ).alias("l"),
        "_head",
        "_k",
    ).select(*LOAD, (F.col("_head") + (F.col("_k") - 1) * 3 + F.col("l.o")).cast("int").alias("line_seq"), "l.text")
    return summary.unionByName(blocks)


def write_reports(lines: DataFrame, target: str) -> None:
    """One text report per load (a folder per load), lines in ``line_seq`` order.

    Rows are range-partitioned on (load, line_seq), so a long report is
    written by several tasks as consecutive part files, in name order.  A
    report written before for one of these loads is replaced.
    """
    (
        lines.repartitionByRange(*LOAD, "line_seq")
        .sortWithinPartitions(*LOAD, "line_seq")
        .select(*LOAD, "text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LOAD)
        .text(target)
    )
