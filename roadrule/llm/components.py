"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrule.session import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (columns ``a, b``): the smallest id it can reach.

    Each round gives a node and its component the smallest label found among
    the node's neighbours, then follows that label one step, so that even long
    chains close in a few rounds.  Only smallest values are gathered per node,
    whatever its number of links.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        seen = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("low"))
        low = labels.join(seen, F.col("id") == F.col("a")).select("id", "component", "low")
        hooked = (
            low.select("id", F.least("component", "low").alias("label"))
            .union(low.where("low < component").select("component", "low"))
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        onward = hooked.select(F.col("id").alias("label"), F.col("label").alias("next"))
        jumped = hooked.join(onward, "label").select("id", F.least("label", "next").alias("component"))
        before, labels = labels, stored(jumped, "labels")
        sums = [x.agg(F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()[0] for x in (before, labels)]
        if sums[0] == sums[1]:
            return labels
