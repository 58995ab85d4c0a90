"""Mixing sources to target weights, with whole numbers of equal blocks per source and shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrule.operators.sequence import number_within_groups
from roadrule.session import stored

# Source weights, repeating in the order of the sources' names.
WEIGHTS = (5, 2, 1)
# The mix holds this share of all words; no source is taken more often than MAX_PASSES.
MIX_SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 64
# Small shards are cut finer, so that their share can still be met closely.
MIN_BLOCKS = 64
SHARD_WORDS = 2_000_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to ``source, total``: weighted shares, none above ``MAX_PASSES`` times its total.

    What a full source can't take is shared among the others by weight.  Each
    round sums the sources that are full at the present level and raises the
    level for the rest, until no further source is full.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    ordered = number_within_groups(sources.withColumn("nameless", F.col("source").isNull()), [], ["nameless", "source"], "place")
    rows = stored(
        ordered.select("source", "total", weight.alias("weight"), (MAX_PASSES * F.col("total")).alias("most")), "sources"
    )
    wanted = MIX_SHARE * (rows.agg(F.sum("total")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = F.col("most") <= F.col("weight") * F.lit(level)
        now = rows.agg(
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, F.col("most")).otherwise(0)).alias("held"),
            F.sum(F.when(is_full, 0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if now.full == full or not now.open:
            break
        full, level = now.full, (wanted - now.held) / now.open
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level))
    return rows.select("source", F.col("total").alias("source_size"), target.alias("target"))


def highest_quotients(parties: DataFrame, seats: int) -> DataFrame:
    """Adds ``seats`` to ``source, shard, votes, most``: Sainte-Laguë apportionment of ``seats``.

    Each seat goes to the highest of the quotients votes / (2 * seats held + 1)
    among parties with room.  That equals rounding votes / divisor for a common
    divisor, which is found by evaluating many divisors in each pass; the few
    seats between two neighbouring divisors go out by quotient.
    """

    def rounded(divisor: Column | float) -> Column:
        return F.least(F.col("most"), F.floor(F.col("votes") / divisor + 0.5))

    low, high = 0.25, 4.0
    for _ in range(8):
        steps = [low + (high - low) * i / 16 for i in range(17)]
        given = parties.agg(*[F.coalesce(F.sum(rounded(F.lit(d))), F.lit(0)) for d in steps]).first()
        fits = next((i for i, n in enumerate(given) if n <= seats), 16)
        low, high, held = steps[max(0, fits - 1)], steps[fits], given[fits]
    based = parties.withColumn("seats", rounded(F.lit(high)))
    more = (
        based.where("seats < most AND votes > 0")
        .orderBy((F.col("votes") / (2 * F.col("seats") + 1)).desc(), "source", "shard")
        .limit(max(0, seats - held))
        .select("source", "shard", F.lit(1).alias("extra"))
    )
    return based.join(more, ["source", "shard"], "left").select(
        *parties.columns, (F.col("seats") + F.coalesce("extra", F.lit(0))).alias("seats")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix of weighted sources takes.

    Returns ``id_col, size, source_size, target, taken``, one row per row of
    ``docs``: the document's words, its source's words and target, and the
    words taken, where those taken twice count twice.

    Each source is dealt into shards of bounded size by a seeded hash of the
    id.  In a shard the documents lie in seeded order, cut into equal blocks of
    words.  Shards receive whole numbers of blocks by highest quotients, take
    all their blocks as often as that allows, and the rest as one run from a
    seeded block on.  As neighbours are random documents, so is the run, and
    it cuts two documents at most.

    Null sources form one source, the last; null texts are empty and add
    nothing.  Other columns are ignored.  The same rows and seed give the same
    mix.
    """
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("name"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    # Joins skip nulls, so the null source gets a name that no other can have.
    source = F.when(F.col("name").isNull(), "").otherwise(F.concat(F.lit("="), "name"))
    sized = stored(sized.select("id", "name", source.alias("source"), "size"), "sizes")
    totals = sized.groupBy(F.col("name").alias("source")).agg(F.sum("size").alias("total"))
    targets = source_targets(totals).withColumnRenamed("source", "name")
    targets = stored(targets.select(source.alias("source"), "source_size", "target"), "targets")

    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS))
    shard = F.pmod(F.xxhash64(F.lit(seed), "id"), shards).alias("shard")
    dealt = stored(sized.join(targets, "source").select("id", "source", "size", "source_size", "target", shard), "dealt")

    words = F.col("words")
    blocks = F.greatest(F.round(words / BLOCK_WORDS), F.least(words, F.lit(MIN_BLOCKS))).cast("long")
    parties = dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("words"), F.first(F.try_divide("target", "source_size")).alias("share")
    )
    parties = stored(
        parties.where("words > 0")
        .withColumn("blocks", blocks)
        .withColumn("votes", F.col("share") * F.col("blocks"))
        .withColumn("most", MAX_PASSES * F.col("blocks")),
        "shards",
    )
    seats = round(parties.agg(F.sum("votes")).first()[0] or 0)

    first = F.pmod(F.xxhash64(F.lit(seed + 1), "source", "shard"), "blocks")
    last = first + F.pmod("seats", "blocks")

    def edge(block: Column) -> Column:
        return F.floor(block * F.col("words") / F.col("blocks"))

    quotas = highest_quotients(parties, seats).select(
        "source", "shard", "words",
        F.floor(F.col("seats") / F.col("blocks")).alias("passes"),
        edge(first).alias("from"),
        F.when(last > F.col("blocks"), F.col("words") + edge(last - F.col("blocks"))).otherwise(edge(last)).alias("to"),
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 2), "id"), "id", "size")
    until = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("until", until).join(quotas, ["source", "shard"], "left")

    # The run may pass the shard's end and go on at its start.
    def within(start: Column, stop: Column) -> Column:
        overlap = F.least("until", stop) - F.greatest(F.col("until") - F.col("size"), start)
        return F.greatest(F.lit(0), overlap)

    run = within(F.col("from"), F.col("to")) + within(F.lit(0), F.col("to") - F.col("words"))
    taken = F.when(F.col("size") > 0, F.col("passes") * F.col("size") + run).otherwise(0)
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each whole document as often as its taken words come closest to.

    Documents without words have no share in a mix and go.  Rows that share an
    id, or have none, are repeated alike, by what the mix takes of all of them.
    """
    mix = mix_sources(docs, id_col, text_col, source_col).groupBy(F.col(id_col).alias("_id"))
    share = mix.agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).where("taken > 0")
    copies = share.select("_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies")).where("_copies > 0")
    worded = docs.where(F.col(text_col).rlike(WORD))
    repeated = worded.join(copies, F.col(id_col).eqNullSafe(F.col("_id")))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
