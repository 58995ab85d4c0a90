"""Token-id files with random access: directly addressable codes in Parquet segments.

Ids are split into 8-bit chunks.  The lowest chunks of all ids form the first
level; a bitmap marks the ids that go on, whose next chunks form the next
level, and so on.  Counts of marked ids per block of each bitmap lead from an
id's place in one level to its place in the next, so any id can be read
without decoding others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrule.llm.encoding import encoder

END_ID = 2
SEGMENT_TOKENS = 500_000
RANK_BITS = 512
LEVEL = "array<struct<chunks:binary,more:binary,ranks:binary>>"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids``: chunks, continuation bitmap and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS)) if len(more) else np.zeros(0)
        ranks = np.concatenate([[0], np.cumsum(blocks)[:-1]]) if len(more) else blocks
        levels.append(
            {
                "chunks": (rest & 0xFF).astype(np.uint8).tobytes(),
                "more": np.packbits(more, bitorder="little").tobytes(),
                "ranks": ranks.astype("<u4").tobytes(),
            }
        )
        rest = rest[more] >> 8
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of ``encode_levels``, from the last level up."""
    above = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little").view(bool)
        ids[more] |= above << 8
        above = ids
    return above


def id_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place``, reading one chunk of each level that it reaches."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * depth)
        if not level["more"][place // 8] >> (place % 8) & 1:
            break
        block = place // RANK_BITS
        inside = int.from_bytes(level["more"][block * RANK_BITS // 8 : place // 8 + 1], "little")
        before = inside & ((1 << (place - block * RANK_BITS)) - 1)
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


def _schema(df: DataFrame, id_col: str, rest: str) -> StructType:
    return StructType([*df.select(F.col(id_col).alias("id")).schema.fields, *StructType.fromDDL(rest).fields])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the ids of every text, each closed by ``END_ID``, to ``path`` in ascending order of ``id_col``.

    Every row of the files is a segment: consecutive documents with about
    ``SEGMENT_TOKENS`` tokens, or one longer document.  ``shard`` and
    ``segment`` give their order.  A null text is empty; null ids come first.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ids = StructType.fromDDL(f"ids array<{docs.schema[id_col].dataType.simpleString()}>").fields
    rest = StructType.fromDDL(f"shard int, segment int, n_tokens long, lengths array<long>, levels {LEVEL}").fields
    schema = StructType([*ids, *rest])
    arrow = to_arrow_schema(schema)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer_json).encode_all
        shard, segment, held, tokens, size = TaskContext.get().partitionId(), 0, [], [], 0

        def closed() -> pa.RecordBatch:
            row = {
                "ids": held,
                "shard": shard,
                "segment": segment,
                "n_tokens": size,
                "lengths": [len(t) // 4 for t in tokens],
                "levels": encode_levels(np.frombuffer(b"".join(tokens), "<u4")),
            }
            return pa.RecordBatch.from_pylist([row], arrow)

        for batch in batches:
            for doc, codes in zip(batch["id"].to_pylist(), encode_all(batch["text"].to_pylist())):
                held.append(doc)
                tokens.append(codes + END_ID.to_bytes(4, "little"))
                size += len(tokens[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield closed()
                    segment, held, tokens, size = segment + 1, [], [], 0
        if held:
            yield closed()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(segments, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of ``write_token_files``: ``id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum covers
    the ids as decoded from the files.
    """
    files = spark.read.parquet(path)
    sizes = files.select("shard", "segment", "n_tokens")
    # One row per written shard, so this order needs few rows in one task.
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    starts = sizes.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(shards, "shard")
    starts = starts.select("shard", "segment", (F.col("shard_start") + F.col("inside")).alias("segment_start"))

    schema = _schema(files.select(F.explode("ids").alias("id")), "id", "shard int, segment int, begin long, n_tokens long, ids_crc32 long")
    arrow = to_arrow_schema(schema)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = decode_levels(row["levels"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                n = len(sums)
                columns = [row["ids"], [row["shard"]] * n, [row["segment"]] * n, begins, row["lengths"], sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return (
        files.mapInArrow(documents, schema)
        .join(starts, ["shard", "segment"])
        .select("id", (F.col("segment_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
    )


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Chosen tokens of ``write_token_files``: the ids at ``id, place`` of ``wanted``.

    ``place`` counts a document's tokens from 0.  Returns ``id, place, token``
    once for each distinct pair; a place outside its document gives no row,
    and an id that several documents share gives one row for each of them.
    Only the segments with chosen tokens are decoded, and of those only the
    codes of these tokens.
    """
    files = spark.read.parquet(path)
    # The documents' ids and lengths are read without the codes.
    listed = files.select("shard", "segment", F.posexplode(F.arrays_zip("ids", "lengths")).alias("nth", "doc"))
    listed = listed.select("shard", "segment", "nth", F.col("doc.ids").alias("id"), F.col("doc.lengths").alias("length"))
    inside = F.col("place").between(0, F.col("length") - 1)
    # Distinct places never outnumber the tokens of their segment.
    chosen = wanted.select("id", "place").distinct().join(listed, "id").where(inside)
    chosen = chosen.groupBy("shard", "segment").agg(
        F.collect_list("nth").alias("nths"), F.collect_list("place").alias("places")
    )
    rows = files.join(chosen, ["shard", "segment"]).select("ids", "lengths", "levels", "nths", "places")
    schema = _schema(listed, "id", "place long, token long")
    arrow = to_arrow_schema(schema)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                begins = np.cumsum([0, *row["lengths"]]).tolist()
                found = [id_at(row["levels"], begins[n] + place) for n, place in zip(row["nths"], row["places"])]
                columns = [[row["ids"][n] for n in row["nths"]], row["places"], found]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(tokens, schema)
