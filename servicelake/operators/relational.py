"""Relational building blocks: filters, joins, grouped statistics, ordering.

Dimension-sized sides of joins are left to adaptive query execution, which
measures the materialised side at run time and broadcasts it when it is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling back to a
sort-merge join otherwise. Only sides with a proven size bound get an explicit
``broadcast`` hint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- predicates

def any_present(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is not NULL."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else (cond | term)
    return cond


def filter_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is not NULL."""
    return df.where(any_present(cols))


# ---------------------------------------------------------------- joins


def canonical_key(dim: DataFrame, natural: Mapping[str, object], key: str) -> DataFrame:
    """Smallest surrogate ``key`` per coarser natural key, NULLs replaced by sentinels.

    Returns columns ``_nk0.._nkN`` (the sentinel-coalesced natural key) and ``key``.
    One row per natural key, so a lookup against it never fans out.
    """
    nks = [F.coalesce(F.col(c), F.lit(s)).alias(f"_nk{i}") for i, (c, s) in enumerate(natural.items())]
    return dim.groupBy(*nks).agg(F.min(key).alias(key))


def sentinel_key_lookup(rows: DataFrame, canon: DataFrame, natural: Mapping[str, object],
                        key: str) -> DataFrame:
    """Left-join ``rows`` to a ``canonical_key`` table on sentinel-coalesced columns.

    NULL on the row side matches the sentinel on the dimension side, which
    ``eqNullSafe`` would not do.
    """
    with_nk = rows
    for i, (c, s) in enumerate(natural.items()):
        with_nk = with_nk.withColumn(f"_nk{i}", F.coalesce(F.col(c), F.lit(s)))
    on = [f"_nk{i}" for i in range(len(natural))]
    return with_nk.join(canon, on, "left").drop(*on)


def point_in_time_join(rows: DataFrame, dim: DataFrame, key: str, ts: str,
                       valid_from: str, valid_to: str, keep: Sequence[str]) -> DataFrame:
    """Left-join the ``dim`` version in force at ``rows[ts]``; both bounds inclusive.

    The equality on ``key`` keeps this a hash join with a range residual. A NULL
    ``valid_to`` is an open end.
    """
    d = dim.select(F.col(key).alias("_pit_key"), F.col(valid_from).alias("_pit_from"),
                   F.col(valid_to).alias("_pit_to"), *[F.col(c) for c in keep])
    cond = ((F.col(key) == F.col("_pit_key")) & (F.col("_pit_from") <= F.col(ts))
            & (F.col("_pit_to").isNull() | (F.col(ts) <= F.col("_pit_to"))))
    return rows.join(d, cond, "left").drop("_pit_key", "_pit_from", "_pit_to")


def prior_period_join(df: DataFrame, keys: Sequence[str], period: str,
                      values: Sequence[str], step: int = 1, prefix: str = "previous_") -> DataFrame:
    """Left self-join each row to the row of exactly ``period - step`` for the same keys.

    Keys match NULL-safely (a NULL key is a group of its own). A gap period gives
    NULL, where a plain ``lag`` would reach further back.
    """
    prev = df.select(*[F.col(k).alias(f"_pk_{k}") for k in keys], (F.col(period) + step).alias("_pp"),
                     *[F.col(v).alias(prefix + v) for v in values])
    cond = F.col(period) == F.col("_pp")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_pk_{k}"))
    return df.join(prev, cond, "left").drop("_pp", *[f"_pk_{k}" for k in keys])


# ---------------------------------------------------------------- aggregates


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", buckets: int = 64, bucket_on: Sequence[str] = ()) -> DataFrame:
    """Exact top ``k`` rows per group in a total ``order``, ranked 1..k.

    Rows are first cut to ``k`` per (group, hash bucket) so that one large group
    never sorts in a single task, then to ``k`` per group over at most
    ``k * buckets`` candidates. Exact, because every global top-k row is within
    the top k of its own bucket.
    """
    spread = F.abs(F.xxhash64(*[F.col(c) for c in (bucket_on or df.columns)])) % buckets
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_bucket", spread)
            .withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
            .withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)
            .drop("_bucket", "_r"))


# ---------------------------------------------------------------- ordering
