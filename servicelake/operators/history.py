"""Type-2 histories.

A history holds one row per key and version with ``scd_id``, ``updated_at``,
``valid_from`` and ``valid_to`` (NULL while the version is open). Each step
returns the next state of the history as a DataFrame; the caller writes it to
a new location, so a table is never overwritten while it is being read.

* ``scd2_timestamp`` opens a version when a key is new or its ``updated_at``
  moved forward, closing the old version at the new time.
* ``scd2_check`` opens a version at a run time when any tracked column changes
  (NULL equal to NULL); other changes and vanished keys change nothing.
* ``scd2_replay`` is ``scd2_check`` applied to a whole ordered sequence of
  batches in one set-based pass.
* ``scd2_current_view`` shows open ends as a far-future time and a current flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from servicelake.functions.dates import ntz_text

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]
OPEN_END = "9999-12-31 23:59:59"


def scd_id(keys: Sequence[str], valid_from: Column | str) -> Column:
    """Version id: a hash of the key columns and the version start."""
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys] + [ntz_text(vf, fraction=True)]
    return F.md5(F.concat_ws("|", *parts))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def _new_versions(rows: DataFrame, keys: Sequence[str], cols: Sequence[str], start: Column) -> DataFrame:
    return rows.select(*[F.col(c) for c in cols],
                       scd_id(keys, start).alias("scd_id"), start.alias("updated_at"),
                       start.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def scd2_timestamp(history: DataFrame | None, source: DataFrame, keys: Sequence[str],
                   updated_at: str, cols: Sequence[str]) -> DataFrame:
    """Timestamp strategy; ``source`` has one row per key, ``cols`` include the keys."""
    fresh = source.select(*[F.col(c) for c in cols], F.col(updated_at).alias("_ts"))
    if history is None:
        return _new_versions(fresh, keys, cols, F.col("_ts"))
    open_v = history.where(F.col("valid_to").isNull()).select(*keys, F.col("updated_at").alias("_open_ts"),
                                                              F.col("valid_from").alias("_open_from"))
    joined = fresh.join(open_v, list(keys), "left")
    opening = joined.where(F.col("_open_ts").isNull() | (F.col("_ts") > F.col("_open_ts")))
    closing = opening.where(F.col("_open_ts").isNotNull()).select(
        *keys, F.col("_open_from").alias("valid_from"), F.col("_ts").alias("_close_at"))
    updated = (history.join(closing, [*keys, "valid_from"], "left")
               .withColumn("valid_to", F.coalesce(F.col("valid_to"), F.col("_close_at")))
               .drop("_close_at"))
    return updated.unionByName(_new_versions(opening, keys, cols, F.col("_ts")))


def scd2_check(history: DataFrame | None, source: DataFrame, keys: Sequence[str],
               tracked: Sequence[str], cols: Sequence[str], run_time: Column) -> DataFrame:
    """Check strategy for one run; ``source`` has one row per key."""
    if history is None:
        return _new_versions(source, keys, cols, run_time)
    open_v = history.where(F.col("valid_to").isNull()).select(
        *keys, *[F.col(t).alias(f"_open_{t}") for t in tracked], F.col("valid_from").alias("_open_from"))
    joined = source.join(open_v, list(keys), "left")
    changed = None
    for t in tracked:
        d = _differs(F.col(t), F.col(f"_open_{t}"))
        changed = d if changed is None else (changed | d)
    opening = joined.where(F.col("_open_from").isNull() | changed)
    closing = opening.where(F.col("_open_from").isNotNull()).select(
        *keys, F.col("_open_from").alias("valid_from"), run_time.alias("_close_at"))
    updated = (history.join(closing, [*keys, "valid_from"], "left")
               .withColumn("valid_to", F.coalesce(F.col("valid_to"), F.col("_close_at")))
               .drop("_close_at"))
    return updated.unionByName(_new_versions(opening, keys, cols, run_time))


def scd2_replay(rows: DataFrame, keys: Sequence[str], tracked: Sequence[str], cols: Sequence[str],
                seq: Sequence[str], run_time: str) -> DataFrame:
    """The check strategy over a whole sequence of batches in one pass.

    ``rows`` holds at most one row per key and batch; ``seq`` orders the batches and
    ``run_time`` is the batch's run time. The open version always carries the tracked
    values of the latest row applied, so a row opens a version exactly when its tracked
    values differ from those of the key's previous row. Each key's window holds at
    most one row per batch.
    """
    w = Window.partitionBy(*keys).orderBy(*seq)
    prev = [F.lag(F.struct(*[F.col(t) for t in tracked])).over(w).alias("_prev")]
    flagged = rows.select("*", *prev)
    changed = F.col("_prev").isNull()
    for t in tracked:
        changed = changed | _differs(F.col(t), F.col("_prev")[t])
    versions = flagged.where(changed)
    vw = Window.partitionBy(*keys).orderBy(*seq)
    return versions.select(
        *[F.col(c) for c in cols], scd_id(keys, F.col(run_time)).alias("scd_id"),
        F.col(run_time).alias("updated_at"), F.col(run_time).alias("valid_from"),
        F.lead(F.col(run_time)).over(vw).alias("valid_to"))


def scd2_current_view(history: DataFrame, cols: Sequence[str]) -> DataFrame:
    """History with open ends shown as 9999-12-31 23:59:59 and ``is_current``."""
    return history.select(
        *[F.col(c) for c in cols], F.col("valid_from"),
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"))
