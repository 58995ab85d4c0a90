"""Gap-free numbering within groups without gathering a group into one task.

``row_number()`` over a window partitioned by the group puts each whole group
in one task, which breaks down when one group holds a large share of the data.
Here the rows are globally sorted (range partitioning splits even a hot group
across tasks), each task's run of a group is counted, and a small table of
per-task offsets turns positions within a task into positions within the
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrule.session import stored


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    out_col: str = "seq",
) -> DataFrame:
    """Adds ``out_col``: 1-based position of each row within its group in ``order_cols`` order.

    Without group columns the whole frame is one group.  Rows equal in every
    ordering column get distinct, consecutive numbers in an unspecified order.

    The sorted rows are stored with the task and place that they were sorted
    into.  Sorting again for each use could cut the tasks elsewhere.
    """
    # A stable tie-breaker lets range partitioning split runs of equal keys.
    ordered = df.withColumn("_seq_tie", F.monotonically_increasing_id()).orderBy(*group_cols, *order_cols, "_seq_tie")
    tagged = stored(
        ordered.drop("_seq_tie")
        .withColumn("_seq_task", F.spark_partition_id())
        .withColumn("_seq_id", F.monotonically_increasing_id()),
        "sorted",
    )
    # Structs compare equal where their fields are null alike, so null groups keep their rows.
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(True))
    tagged = tagged.withColumn("_seq_group", group)
    runs = tagged.groupBy("_seq_group", "_seq_task").agg(
        F.count("*").alias("_seq_n"), F.min("_seq_id").alias("_seq_first")
    )
    before = Window.partitionBy("_seq_group").orderBy("_seq_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_seq_offset", F.coalesce(F.sum("_seq_n").over(before), F.lit(0))).drop("_seq_n")
    seq = (F.col("_seq_offset") + F.col("_seq_id") - F.col("_seq_first") + 1).cast("long")
    return tagged.join(offsets, ["_seq_group", "_seq_task"]).select(*df.columns, seq.alias(out_col))


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], sums: dict[str, str]) -> DataFrame:
    """Adds for each ``{column: name}`` of ``sums`` the column's sum over the group so far, the row's own value included.

    ``order_cols`` must tell the rows of a group apart.  As in
    ``number_within_groups``, even a group that holds most rows is summed by
    many tasks: sums within each task's stretch, then those of earlier tasks on top.
    """
    tagged = stored(df.repartitionByRange(*group_cols, *order_cols).withColumn("_task", F.spark_partition_id()), "ranged")
    so_far = Window.partitionBy(*group_cols, "_task").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(*group_cols, "_task").agg(*[F.sum(c).alias(f"_all_{c}") for c in sums])
    earlier = totals.select(
        *group_cols, "_task", *[F.coalesce(F.sum(f"_all_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sums]
    )
    within = tagged.select("*", *[F.sum(c).over(so_far).alias(f"_here_{c}") for c in sums])
    return within.join(earlier, [*group_cols, "_task"]).select(
        *df.columns, *[(F.col(f"_here_{c}") + F.col(f"_before_{c}")).alias(name) for c, name in sums.items()]
    )
