"""Texts as compressed bytes, for joins that move them between machines."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(text: str | None) -> bytes:
    """The bytes of a text; a null one has none."""
    return (text or "").encode("utf-8", "surrogatepass")


def packed(text: Column) -> Column:
    """The compressed bytes of each text."""

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for texts in batches:
            yield pd.Series([compress(utf8(t)) for t in texts])

    return pack(text)


def unpacker() -> Callable[[bytes], bytes]:
    """A function that gives back the bytes that ``packed`` compressed."""
    return zstandard.ZstdDecompressor().decompress
