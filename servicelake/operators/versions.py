"""Batch order and the newest version of each key.

A request is landed once per batch that carried it, so the warehouse needs a
deterministic winner per ``sr_number``: the greatest change time
(``coalesce(last_modified_date, created_date)``), then the later batch (ranked by
the batch's earliest ``landed_at``, then ``batch_id``), then the later
``landed_at``; any remaining tie goes to the greatest remaining column values so
that reruns agree.

The winner is taken with a ``max(struct(...))`` aggregate rather than a
``row_number`` window: partial aggregation collapses each key to one row per
map task before the shuffle, so a key holding a large share of the rows does not
land in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Columns that rank versions of a key, greatest wins, in this order.
VERSION_ORDER = ["change_ts", "batch_landed_at", "batch_id", "landed_at"]


def batch_order(raw: DataFrame) -> DataFrame:
    """One row per batch: ``batch_id`` and its earliest ``landed_at`` (``batch_landed_at``).

    Batches apply in ascending ``(batch_landed_at, batch_id)``.
    """
    return raw.groupBy("batch_id").agg(F.min("landed_at").alias("batch_landed_at"))


def change_time() -> Column:
    return F.coalesce(F.col("last_modified_date"), F.col("created_date"))


def with_version_order(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach ``batch_landed_at`` and ``change_ts`` to staged rows.

    ``batches`` has one row per batch (a few thousand even for years of daily
    extracts); adaptive execution broadcasts it once its size is measured.
    """
    return rows.join(batches, "batch_id", "inner").withColumn("change_ts", change_time())


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str], keep: Sequence[str],
                   keep_order: bool = False) -> DataFrame:
    """Newest row per non-NULL ``key`` (one column or several) by ``order`` (greatest wins).

    Output columns are ``keep``; remaining ties are broken by the other kept columns, so
    the result is deterministic. With ``keep_order`` the ranking columns are returned too.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in keep if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_v")
    present = None
    for k in keys:
        present = F.col(k).isNotNull() if present is None else present & F.col(k).isNotNull()
    best = df.where(present).groupBy(*keys).agg(F.max(packed).alias("_v"))
    cols = [F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in keep]
    if keep_order:
        cols += [F.col(f"_v.{c}").alias(c) for c in order if c not in keep]
    return best.select(*cols)
