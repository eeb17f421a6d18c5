"""Incremental maintenance: high-water marks, change filters and keyed upserts.

The stored mark is a small keyed table (one row per dataset). Reading it
returns one scalar, which is then used as a literal so that the filter on it
pushes down into the scan. Upserts return the next state of the target; the
caller writes it to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from servicelake.operators.versions import latest_per_key

DEFAULT_MARK = "2026-08-20T00:00:00.000"
WATERMARK_SCHEMA = "dataset_name string, last_run_date string, updated_at timestamp_ntz"


def read_mark(state: DataFrame | None, dataset: str, default: str = DEFAULT_MARK) -> str:
    """The dataset's stored mark, or ``default`` when the state or its row is absent."""
    if state is None:
        return default
    row = state.where(F.col("dataset_name") == dataset).select("last_run_date").limit(1).collect()
    return row[0][0] if row and row[0][0] is not None else default


def watermark_advance(state: DataFrame, dataset: str, landed: DataFrame, created_text: str,
                      run_time: Column) -> DataFrame:
    """Upsert the dataset's mark: the landed creation text greatest as a timestamp, and the run time.

    When nothing landed the state is returned unchanged.
    """
    newest = landed.agg(F.max_by(F.col(created_text), F.col(created_text).try_cast("timestamp_ntz")).alias("_mark"),
                        F.count(F.lit(1)).alias("_n"))
    fresh = newest.where(F.col("_n") > 0).select(
        F.lit(dataset).alias("dataset_name"), F.col("_mark").alias("last_run_date"), run_time.alias("updated_at"))
    kept = state.join(fresh.select("dataset_name"), "dataset_name", "left_anti")
    return kept.select("dataset_name", "last_run_date", "updated_at").unionByName(fresh)


def changed_rows_filter(source: DataFrame, target_mark: DataFrame, change: Column) -> DataFrame:
    """Source rows whose change time is at or after the target's newest; all rows when it is empty.

    ``target_mark`` is a one-row aggregate with column ``_mark`` (NULL when the target is empty).
    """
    marked = source.join(F.broadcast(target_mark), how="cross")
    return marked.where(F.col("_mark").isNull() | (change >= F.col("_mark"))).drop("_mark")


def merge_upsert(target: DataFrame, changes: DataFrame, key: str, order: Sequence[str],
                 cols: Sequence[str]) -> DataFrame:
    """Replace matched rows whole when the change ranks higher, insert new keys, delete nothing.

    ``order`` columns rank versions (greatest wins) and must be present on both sides.
    Of several changes to one key the highest-ranked wins. Only the changed keys meet
    in a join; untouched target rows pass through an anti-join against the (small) set
    of changed keys, so the large target is never shuffled against itself.
    """
    all_cols = list(cols) + [c for c in order if c not in cols]
    changed_keys = changes.where(F.col(key).isNotNull()).select(key).distinct()
    untouched = target.join(changed_keys, key, "left_anti").select(*all_cols)
    touched = target.join(changed_keys, key, "left_semi").select(*all_cols)
    winners = latest_per_key(touched.unionByName(changes.select(*all_cols)), key, order, all_cols)
    return untouched.unionByName(winners)
