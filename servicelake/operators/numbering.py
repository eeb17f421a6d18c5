"""Distributed 1..n surrogate keys in a total order.

A ``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the members are range-partitioned and sorted by the order, each row gets
its position inside its partition, and a per-partition row count (one row per
partition, so its size is bounded by the partition count) gives each partition's
offset. The positioned rows are checkpointed first so that the counts and the
rows come from the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from servicelake.session import freeze

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], key: str) -> DataFrame:
    """Return ``df`` with ``key`` = 1..n (long) in ``order``, as the first column."""
    cols = df.columns
    positioned = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_rowid", F.monotonically_increasing_id()))
    frozen = freeze(positioned)
    part = F.shiftright(F.col("_rowid"), _POS_BITS)
    pos = F.col("_rowid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (frozen.join(F.broadcast(offsets), part == F.col("_part"))
            .select((F.col("_offset") + pos + 1).cast("long").alias(key), *cols))


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]
