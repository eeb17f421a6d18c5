"""Readers and small helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.session import scratch_path, write_table
from servicelake.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = np.arange(256, dtype=np.uint8)
LOWERED = np.where((SYMBOLS >= ord("A")) & (SYMBOLS <= ord("Z")), SYMBOLS | 32, SYMBOLS)  # a byte -> the same, A-Z lower-cased
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_or_empty(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """The text's UTF-8 bytes, with null as no bytes."""
    return F.encode(text_or_empty(column), "UTF-8")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the fast built-in path, which then does the same."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the stored rows.

    Later steps read the files, so a lost executor never repeats the steps before, and the
    shuffle files of the write are deleted as soon as it ends."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return write_table(df, scratch_path(df.sparkSession, name))
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def packed_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column end to end, and the offsets (one more than rows) of its values."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def column_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose values hold about ``size`` bytes together, at least one row each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Runs of bytes for which the 256 flags ``inside`` hold, cut at the borders of values.

    Returns the words, the value each stands in and where each starts in ``data``."""
    held = np.concatenate([[False], inside[data], [False]])
    borders = np.unique(offsets[1:-1])
    cuts = borders[held[borders] & held[borders + 1]]  # a word ends where the next value's first one starts
    starts = np.sort(np.concatenate([np.flatnonzero(held[1:] & ~held[:-1]), cuts]))
    ends = np.sort(np.concatenate([np.flatnonzero(held[:-1] & ~held[1:]), cuts]))
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data[held[1:-1]])])
    return words, np.searchsorted(offsets, starts, "right") - 1, starts
