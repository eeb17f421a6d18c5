"""Streaming jobs over the odd tables equal the batch results, whatever the micro-batch size."""

from __future__ import annotations

import pytest

import os
import tempfile

from pyspark.sql import functions as F

from servicelake.streaming.state import EpochState
from servicelake.plans.histories import batch_runs, request_history
from servicelake.schema import RAW_SCHEMA
from servicelake.sources.tables import read_raw
from servicelake.streaming.jobs import (
    UnknownBatchError, land_raw_store, manifest, run_raw_stream,
)
from servicelake.streaming.refresh import (
    REQUEST_HISTORY_SCHEMA, apply_history, run_request_history, store_arrival,
)


def _odd(data_root):
    return os.path.join(data_root, "odd")


def test_only_a_missing_table_counts_as_empty_state(spark, tmp_path):
    state = EpochState(spark, str(tmp_path))
    assert state.last_committed() is None
    state.write("t", spark.range(3), 1)
    state.commit(1)
    assert state.last_committed() == 1 and state.read("t", 1, "id long").count() == 3
    with pytest.raises(Exception):
        state.read("t", 2, "id long")  # committed but not readable: an error, never an empty table
    damaged = tmp_path / "damaged" / "_commits"
    damaged.mkdir(parents=True)
    (damaged / "part-0.parquet").write_bytes(b"no parquet")
    with pytest.raises(Exception):
        EpochState(spark, str(tmp_path / "damaged")).last_committed()


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streamed_history_equals_the_batch_history(spark, data_root):
    d, root = _odd(data_root), tempfile.mkdtemp(prefix="history-test-")
    store = land_raw_store(read_raw(spark, d), f"{root}/store")
    got = run_request_history(spark, store, root, files_per_trigger=3).replaced("request_history", REQUEST_HISTORY_SCHEMA)
    assert same_rows(got, request_history(spark, d).select(got.columns))


def test_batches_may_arrive_late_twice_and_in_pieces(spark, data_root, tmp_path):
    raw = read_raw(spark, _odd(data_root))
    order = F.pmod(F.xxhash64("batch_id", F.pmod(F.xxhash64("sr_number"), F.lit(2))), F.lit(3)).cast("long")
    rows = raw.withColumn("piece", order)
    rows = rows.unionByName(rows.where("piece = 0").withColumn("piece", F.lit(2).cast("long"))).persist()
    state = EpochState(spark, str(tmp_path), buckets=5)
    for epoch in range(3):
        runs = batch_runs(rows.where(F.col("piece") <= epoch))  # a batch's run time moves as its pieces land
        for _ in range(2 if epoch == 1 else 1):  # the second micro-batch is run twice, as after a crash
            arrival = store_arrival(state, rows.where(F.col("piece") == epoch).drop("piece"), runs, epoch)
            apply_history(state, arrival, epoch)
        state.commit(epoch, arrival.touched)
    history = state.replaced("request_history", REQUEST_HISTORY_SCHEMA)
    assert same_rows(history, request_history(spark, _odd(data_root)).select(history.columns))
    stored = state.added("raw", RAW_SCHEMA, state.newest(2)).drop("epoch")
    assert same_rows(stored.select(*raw.columns), raw.distinct())


def made_up_rows(spark, ids, batch, landed):
    """Requests invented for the test: an id each, created when the batch lands."""
    row = {c: F.lit(None).cast("string") for c in RAW_SCHEMA.names}
    row |= {"batch_id": F.lit(batch), "landed_at": F.lit(landed).cast("timestamp_ntz"), "created_date": F.lit(landed),
            "status": F.lit("Open"), "sr_number": F.col("sr_number")}
    return spark.createDataFrame([(i,) for i in ids], "sr_number string").select(*[v.alias(c) for c, v in row.items()])


def test_a_micro_batch_writes_only_the_buckets_it_touches(spark, tmp_path):
    state = EpochState(spark, str(tmp_path), buckets=16)
    first = made_up_rows(spark, [f"SR{i}" for i in range(100)], "a", "2024-01-01 00:00:00")
    second = made_up_rows(spark, ["SR7"], "b", "2024-01-02 00:00:00")
    for epoch, rows in enumerate([first, second]):
        arrival = store_arrival(state, rows, batch_runs(first.unionByName(second)), epoch)
        apply_history(state, arrival, epoch)
        state.commit(epoch, arrival.touched)
    assert len(arrival.touched) == 1
    assert len(list((tmp_path / "request_history").glob("bucket=*/epoch=1"))) == 1
    again = EpochState(spark, str(tmp_path), buckets=3)  # a stored state keeps its number of buckets
    assert again.buckets == 16 and again.replaced("request_history", REQUEST_HISTORY_SCHEMA).count() == 100


def test_rows_of_a_batch_missing_from_the_manifest_stop_the_stream(spark, tmp_path):
    store = land_raw_store(made_up_rows(spark, ["SR1"], "a", "2024-01-01 00:00:00"), str(tmp_path))
    late = made_up_rows(spark, ["SR2"], "b", "2024-01-02 00:00:00")
    assert manifest(late.withColumn("batch_id", F.lit("a")), store).count() == 1
    with pytest.raises(UnknownBatchError):
        manifest(late, store)


def test_many_small_batches_land_in_few_files(spark, tmp_path):
    rows = made_up_rows(spark, [f"SR{i}" for i in range(60)], "a", "2024-01-01 00:00:00").withColumn("batch_id", F.col("sr_number"))
    store = land_raw_store(rows, str(tmp_path))
    landed = spark.read.schema(RAW_SCHEMA).parquet(f"{store}/rows")
    assert len(landed.inputFiles()) <= 8 and same_rows(landed, rows)


def test_a_micro_batch_is_a_table_over_its_files(spark, tmp_path):
    rows = made_up_rows(spark, [f"SR{i}" for i in range(60)] + [None], "a", "2024-01-01 00:00:00")
    store, seen = land_raw_store(rows, str(tmp_path / "store")), []

    def step(batch, epoch):
        assert not batch.storageLevel.useMemory
        seen.append((batch.inputFiles(), batch.count()))

    run_raw_stream(spark, store, step, str(tmp_path / "checkpoint"), files_per_trigger=3)
    files = [f for names, _ in seen for f in names]
    assert len(seen) > 1 and len(files) == len(set(files)) and sum(n for _, n in seen) == 61
