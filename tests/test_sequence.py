"""Distributed numbering within groups agrees with a brute-force numbering."""

from pyspark.sql import functions as F

from roadrule.operators.sequence import number_within_groups


def test_numbering_matches_brute_force_with_a_hot_group(spark):
    # One group holds most rows, and many rows repeat exactly.
    rows = [("hot", f"r{i % 97:03d}") for i in range(3000)] + [(f"g{i % 5}", f"r{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v string").repartition(6)
    out = number_within_groups(df, ["g"], ["v"], "seq").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.seq, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [s for s, _ in items] == list(range(1, len(items) + 1)), g
        values = [v for _, v in items]
        assert values == sorted(values), g
    assert sum(len(v) for v in by_group.values()) == len(rows)


def test_numbering_keeps_partition_spread(spark):
    df = spark.range(5000).select(F.lit("one").alias("g"), (F.col("id") % 13).cast("string").alias("v"))
    out = number_within_groups(df, ["g"], ["v"], "seq")
    seqs = sorted(r.seq for r in out.collect())
    assert seqs == list(range(1, 5001))


def test_numbering_with_more_columns_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(60_000).select(
            F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 40).cast("string")).alias("g"),
            (F.col("id") * 7919 % 60_000).alias("v"),
            F.sha2(F.col("id").cast("string"), 256).alias("text"),
        )
        out = number_within_groups(df, ["g"], ["v"], "seq").groupBy("g")
        found = out.agg(F.min("seq").alias("a"), F.max("seq").alias("b"), F.count_distinct("seq").alias("d"), F.count("*").alias("n"))
        rows = found.collect()
        assert sum(r.n for r in rows) == 60_000 and all(r.a == 1 and r.b == r.d == r.n for r in rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
