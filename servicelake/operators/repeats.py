"""The short-window repeat rule, computed skew-safely.

Within a group (service type and address), requests ordered by creation time;
a request is a *repeat* when the request just before it was created at most
``window_days`` calendar days earlier (midnights crossed).

A handful of civic addresses carry a large share of all requests, so a window
over the group's rows would put that share in one task. Everything here is
computed at day grain first: a day with ``n`` requests contributes ``n - 1``
repeats (each follows one on the same day) plus one more when the previous
present day is within the window. Per-day rows per group are bounded by the
calendar, not by the data volume. Row-level outputs join back on
``(group, day)``, where the day-level side has one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def day_runs(df: DataFrame, group: Sequence[str], ts: str, row_id: str | None = None,
             window_days: int = 3) -> DataFrame:
    """One row per (group, day): ``n``, first and last ``(ts, row_id)``, and the link to the
    previous present day: ``prev_day``, ``prev_last`` and ``joins_previous`` (gap within window).
    """
    tie = [F.col(row_id)] if row_id else []
    aggs = [F.count(F.lit(1)).alias("n"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")]
    if row_id:
        aggs += [F.min(F.struct(F.col(ts), *tie)).alias("first"), F.max(F.struct(F.col(ts), *tie)).alias("last")]
    days = df.withColumn("_day", F.to_date(ts)).groupBy(*group, "_day").agg(*aggs)
    w = Window.partitionBy(*group).orderBy("_day")
    days = days.withColumn("prev_day", F.lag("_day").over(w))
    if row_id:
        days = days.withColumn("prev_last", F.lag("last").over(w))
    return days.withColumn(
        "joins_previous",
        F.coalesce(F.datediff("_day", "prev_day") <= window_days, F.lit(False)))


def repeat_counts(df: DataFrame, group: Sequence[str], ts: str, window_days: int = 3) -> DataFrame:
    """Per group: ``requests`` (rows) and ``repeats``."""
    days = day_runs(df, group, ts, window_days=window_days)
    return days.groupBy(*group).agg(
        F.sum("n").alias("requests"),
        F.sum(F.col("n") - 1 + F.col("joins_previous").cast("long")).alias("repeats"))


def repeat_flags(df: DataFrame, group: Sequence[str], ts: str, row_id: str,
                 window_days: int = 3, with_previous: bool = False) -> DataFrame:
    """Every row of ``df`` with ``is_repeat``; rows ordered by ``(ts, row_id)`` in a group.

    With ``with_previous`` also ``previous_id`` and ``previous_ts`` of the row just before.
    """
    days = day_runs(df, group, ts, row_id, window_days).select(
        *group, "_day", "first", "prev_last", "joins_previous")
    rows = df.withColumn("_day", F.to_date(ts)).join(days, [*group, "_day"], "inner")
    first = (F.col(ts) == F.col("first")[ts]) & (F.col(row_id) == F.col("first")[row_id])
    rows = rows.withColumn("is_repeat", ~first | F.col("joins_previous"))
    if with_previous:
        w = Window.partitionBy(*group, "_day").orderBy(ts, row_id)
        rows = (rows.withColumn("_prev", F.lag(F.struct(F.col(ts), F.col(row_id))).over(w))
                .withColumn("_prev", F.when(first, F.col("prev_last")).otherwise(F.col("_prev")))
                .withColumn("previous_id", F.col("_prev")[row_id])
                .withColumn("previous_ts", F.col("_prev")[ts])
                .drop("_prev"))
    return rows.drop("_day", "first", "prev_last", "joins_previous")


def repeat_sessions(df: DataFrame, group: Sequence[str], ts: str, window_days: int = 3) -> DataFrame:
    """Maximal runs in which each request follows the previous within the window.

    A run can only break at the first request of a day, so runs are runs of days.
    Returns ``*group, session_start, session_end, requests``.
    """
    days = day_runs(df, group, ts, window_days=window_days)
    w = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_session", F.sum((~F.col("joins_previous")).cast("long")).over(w))
    return days.groupBy(*group, "_session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("n").alias("requests")).drop("_session")


def pair_counts(df: DataFrame, group: Sequence[str], ts: str, window_days: int = 3) -> DataFrame:
    """Per group: ``requests`` and unordered ``pairs`` of rows created within the window.

    Counted from per-day totals (``n(n-1)/2`` within a day plus ``n`` times the rows of
    the ``window_days`` days before), so no pair is ever materialised.
    """
    days = (df.withColumn("_dn", F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")))
            .groupBy(*group, "_dn").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(*group).orderBy("_dn").rangeBetween(-window_days, -1)
    days = days.withColumn("_near", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return days.groupBy(*group).agg(
        F.sum("n").alias("requests"),
        F.sum(F.expr("n * (n - 1) div 2") + F.col("n") * F.col("_near")).cast("long").alias("pairs"))
