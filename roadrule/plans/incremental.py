"""Incremental journey ingest: each run takes only the loads that no run has finished.

A load is all rows of one file with one load time, wherever they are stored,
so a load added to a known file is taken and a compacted feed is not taken
again.  Run ``n`` writes its rows under ``run=n`` of each table, overwriting
what a stopped attempt left there, and records its loads last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.operators import routing as RT
from roadrule.operators import rules as R
from roadrule.plans.ingest import journey_lines, stored_rules
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.session import work_dir
from roadrule.sources import sinks
from roadrule.streaming.journeys import SCORED_SCHEMA, IngestLayout, routing_of

LOAD = ["file_id", "loaded_at"]
FINISHED_SCHEMA = "file_id bigint, loaded_at timestamp, run int"


def ingest_new_loads(lines: DataFrame, rules: list[R.Rule], as_of: str, layout: IngestLayout) -> DataFrame:
    """Ingest every load not yet recorded as finished; returns the routing rows of all runs.

    Only one run may work on a ``layout`` at a time.  A run without new loads
    changes no table.
    """
    spark = lines.sparkSession
    finished_path = f"{layout.root}/finished"
    finished = sinks.read_existing(spark, finished_path, FINISHED_SCHEMA)
    run = 1
    if finished is not None:
        run += finished.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
        lines = lines.join(finished, LOAD, "left_anti")

    def write(rows: DataFrame, table: str) -> None:
        sinks.write_partitioned(rows, f"{table}/run={run}", "journey_date", "overwrite", dynamic=False)

    scored_path = f"{layout.scored}/run={run}"
    scored = RT.score_journeys(lines, rules, RT.as_of_literal(as_of))
    scored.write.mode("overwrite").parquet(scored_path)
    scored = spark.read.schema(SCORED_SCHEMA).parquet(scored_path)
    write(RT.clean_rows(scored), layout.clean)
    write(RT.quarantine_rows(scored), layout.quarantine)
    # One file, so that the loads of a run are recorded all at once or not at all.
    scored.select(*LOAD).distinct().repartition(1).write.mode("overwrite").parquet(f"{finished_path}/run={run}")
    return routing_of(spark, layout)


def ingest_new_files(spark: SparkSession, base: str) -> DataFrame:
    """Ingest every journey load not yet ingested; routing of all ingested rows."""
    layout = IngestLayout(work_dir(spark, "incremental_ingest"))
    return ingest_new_loads(journey_lines(spark, base), stored_rules(spark, base), JOURNEY_AS_OF, layout)
