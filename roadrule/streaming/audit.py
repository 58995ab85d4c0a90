"""Score-file audits kept current while lines arrive (Structured Streaming).

Each micro-batch lands its raw rows in a bronze table under a folder named by
the batch id (overwritten on replay, so landing is idempotent), partitioned
by file and load.  The audit of every load the batch touched is then
recomputed from all landed rows of it and replaces its partition of the audit
table; other loads, of the same file too, are not read again.  A load's figures
are revised as its rows arrive; once line 1 has landed, its header copies are
recognised wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrule.operators import score_feed as S
from roadrule.streaming.journeys import IngestLayout, _trigger

AUDIT_SCHEMA = (
    "loaded_at timestamp, record_count bigint, imeis_unique boolean, actuarial_valid_count bigint, "
    "failing_count bigint, file_valid boolean, file_id bigint, load bigint"
)
# ``load`` is the load time in microseconds, which folder names hold without loss.
LANDED_SCHEMA = "line_no int, loaded_at timestamp, line string, batch bigint, file_id bigint, load bigint"
PARTITIONS = ["file_id", "load"]
AUDIT_COLUMNS = [
    "file_id",
    "loaded_at",
    "record_count",
    "imeis_unique",
    "actuarial_valid_count",
    "failing_count",
    "file_valid",
]


def landed_path(layout: IngestLayout) -> str:
    return f"{layout.root}/landed"


def audit_path(layout: IngestLayout) -> str:
    return f"{layout.root}/audit"


def start_audit_stream(
    lines: DataFrame, layout: IngestLayout, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep the per-load audit table current as score lines arrive."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.select("line_no", "loaded_at", "line", "file_id", F.unix_micros("loaded_at").alias("load"))
            .write.mode("overwrite")
            .partitionBy(*PARTITIONS)
            .parquet(f"{landed_path(layout)}/batch={batch_id}")
        )
        landed = spark.read.schema(LANDED_SCHEMA).option("basePath", landed_path(layout)).parquet(landed_path(layout))
        # One row for each load of the batch; the file source lists as many files.
        touched = landed.where(F.col("batch") == batch_id).select(*PARTITIONS).distinct().collect()
        # Both lists prune folders.  A load that fits by chance is whole as well, so its figures stay right.
        rows = landed.where(F.col("file_id").isin([r.file_id for r in touched]) & F.col("load").isin([r.load for r in touched]))
        audit = S.audit_loads(rows.select("file_id", "line_no", "loaded_at", "line"))
        (
            audit.select(*[c for c in AUDIT_COLUMNS if c != "file_id"], "file_id", F.unix_micros("loaded_at").alias("load"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS)
            .parquet(audit_path(layout))
        )

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", layout.checkpoint("audit"))
    return _trigger(writer, available_now, interval).start()


def read_audit(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path(layout)).select(*AUDIT_COLUMNS)
