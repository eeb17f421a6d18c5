"""Batch pipelines over the odd tables: reruns publish the same contents, an empty extract does nothing."""

from __future__ import annotations

import os
import tempfile

from servicelake.plans.pipelines import bulk_backfill_run, daily_refresh_run
from servicelake.sources.tables import read_raw, read_seed, read_table


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_refresh_lands_once_and_keeps_the_mark_when_empty(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw, feed, state, seed = (read_raw(spark, d), read_table(spark, d, "api_feed"),
                              read_table(spark, d, "watermark_state"), read_seed(spark, d))
    out = tempfile.mkdtemp(prefix="daily-")
    first = daily_refresh_run(raw, feed, state, seed, out)
    assert first.landed_rows > 0
    mark = first.state.where("dataset_name = 'service_requests'").first()["last_run_date"]
    again = daily_refresh_run(raw.unionByName(spark.read.parquet(f"{out}/raw_store").select(*raw.columns)),
                              feed, first.state, seed, tempfile.mkdtemp(prefix="daily-again-"))
    assert again.landed_rows == 0
    assert again.state.where("dataset_name = 'service_requests'").first()["last_run_date"] == mark


def test_bulk_backfill_lands_each_file_as_a_batch(spark, data_root):
    d = os.path.join(data_root, "odd")
    lines = read_table(spark, d, "bulk_csv")
    build, manifest = bulk_backfill_run(read_raw(spark, d), lines, read_seed(spark, d),
                                        tempfile.mkdtemp(prefix="backfill-"))
    files = {r[0] for r in lines.select("file_name").distinct().collect()}
    assert {r["file_name"] for r in manifest.collect()} == files
    fact = build.table("fact_requests")
    assert fact.groupBy("sr_number").count().where("count > 1").count() == 0
