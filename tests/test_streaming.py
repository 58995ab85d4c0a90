"""Streaming ingest over files that arrive in several runs equals one batch ingest."""

from pyspark.sql import functions as F

from conftest import data_dir
from roadrule.operators import routing as RT
from roadrule.plans import ingest as I
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from roadrule.sources import tables as T
from roadrule.streaming import journeys as SJ

BASE = data_dir("sf0.001")


def test_incremental_runs_take_only_new_files(spark, scratch):
    lines = T.read_lines(spark, T.table_path(BASE, "journey_lines"))
    rules = I.stored_rules(spark, BASE)
    landing = f"{scratch}/landing"
    cut = lines.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.5)")).first()[0]
    early = lines.where(F.unix_micros("loaded_at") <= cut)
    late = lines.where(F.unix_micros("loaded_at") > cut)
    layout = SJ.IngestLayout(f"{scratch}/ingest")

    early.write.parquet(f"{landing}/part=1")
    first = SJ.run_ingest_until_caught_up(spark, f"{landing}/*", rules, JOURNEY_AS_OF, layout).count()
    assert first == early.count()

    late.write.parquet(f"{landing}/part=2")
    # A rerun with no new files changes nothing; new files are taken once.
    routing = SJ.run_ingest_until_caught_up(spark, f"{landing}/*", rules, JOURNEY_AS_OF, layout)
    batch = RT.routing(RT.score_journeys(lines, rules, RT.as_of_literal(JOURNEY_AS_OF)))
    assert sorted(routing.collect()) == sorted(batch.collect())
    again = SJ.run_ingest_until_caught_up(spark, f"{landing}/*", rules, JOURNEY_AS_OF, layout)
    assert again.count() == lines.count()
    assert SJ.read_clean(spark, layout).count() + SJ.read_quarantine(spark, layout).count() == lines.count()


def test_streamed_audit_and_monitors_match_batch_after_restart(spark, scratch):
    from roadrule.operators import score_feed as S
    from roadrule.streaming import audit as A

    score = T.read_lines(spark, T.table_path(BASE, "score_lines"))
    cut = score.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.5)")).first()[0]
    landing = f"{scratch}/score_landing"
    layout = SJ.IngestLayout(f"{scratch}/audit")
    score.where(F.unix_micros("loaded_at") <= cut).write.parquet(f"{landing}/part=1")
    A.start_audit_stream(SJ.feed_stream(spark, f"{landing}/*"), layout).awaitTermination()
    score.where(F.unix_micros("loaded_at") > cut).write.parquet(f"{landing}/part=2")
    # A second run resumes from the checkpoint and takes only the new files.
    A.start_audit_stream(SJ.feed_stream(spark, f"{landing}/*"), layout).awaitTermination()
    streamed = sorted(A.read_audit(spark, layout).collect())
    batch = sorted(S.audit_loads(score).select(*A.AUDIT_COLUMNS).collect())
    assert streamed == batch

    lines = T.read_lines(spark, T.table_path(BASE, "journey_lines"))
    rules = I.stored_rules(spark, BASE)
    jl = f"{scratch}/journey_landing"
    jcut = lines.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.5)")).first()[0]
    lines.where(F.unix_micros("loaded_at") <= jcut).write.parquet(f"{jl}/part=1")
    as_of = RT.as_of_literal(JOURNEY_AS_OF)
    for part in (2, None):
        SJ.start_quarantine_rate_by_hour(
            SJ.feed_stream(spark, f"{jl}/*"), rules, as_of, f"{scratch}/rate", f"{scratch}/rate_ck"
        ).awaitTermination()
        if part:
            lines.where(F.unix_micros("loaded_at") > jcut).write.parquet(f"{jl}/part={part}")
    got = sorted(spark.read.parquet(f"{scratch}/rate").collect())
    scored = RT.score_journeys(lines, rules, as_of)
    want = sorted(
        scored.groupBy(F.date_trunc("hour", "loaded_at").alias("hour_start"))
        .agg(F.count("*").alias("rows"), F.count_if(F.col("destination") == RT.QUARANTINE).alias("quarantined_rows"))
        .collect()
    )
    assert got == want


def test_streamed_failure_counts_with_few_rules_over_many_partitions(spark, scratch):
    lines = T.read_lines(spark, T.table_path(BASE, "journey_lines"))
    rules, as_of = I.stored_rules(spark, BASE), RT.as_of_literal(JOURNEY_AS_OF)
    lines.write.parquet(f"{scratch}/landing/part=1")
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for feeds of some size
        SJ.start_rule_failure_counts(
            SJ.feed_stream(spark, f"{scratch}/landing/*"), rules, as_of, f"{scratch}/counts", f"{scratch}/counts_ck"
        ).awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    got = sorted(spark.read.parquet(f"{scratch}/counts").collect())
    assert got == sorted(I.failure_counts(lines, rules, as_of).collect())
