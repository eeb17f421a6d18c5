"""Withdrawing a faulty batch: its rows leave the raw store, and the warehouse is built without them.

A withdrawal is a mark beside the store, one per batch, so no stored row is rewritten or deleted and the
batch can be taken back. The extract's high-water mark is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.plans.ingest import enforce_gate, ingest_gate_of
from servicelake.plans.pipelines import BuildResult, build_warehouse
from servicelake.plans.warehouse import Warehouse
from servicelake.session import scratch_path
from servicelake.sources.tables import read_raw, read_seed

MARKS_SCHEMA = "withdrawn boolean, batch_id string"


def mark_batch(spark: SparkSession, marks: str, batch_id: str, withdrawn: bool = True) -> None:
    """Withdraw a batch, or take it back. The newest mark of a batch replaces its earlier one."""
    spark.createDataFrame([(withdrawn, batch_id)], MARKS_SCHEMA).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(marks)


def standing_rows(raw: DataFrame, marks: str) -> DataFrame:
    """The raw rows of all batches that are not withdrawn."""
    withdrawn = raw.sparkSession.read.schema(MARKS_SCHEMA).parquet(marks).where("withdrawn")
    return raw.join(withdrawn.select("batch_id"), "batch_id", "left_anti").select(*raw.columns)


def withdraw_batch(raw: DataFrame, seed: DataFrame, batch_id: str, marks: str, out_dir: str) -> BuildResult:
    """Withdraw ``batch_id`` and publish the warehouse of the remaining rows, with its quality report, below ``out_dir``.

    A request that only this batch carried leaves the fact; others return to their newest remaining version.
    If nothing remains, the ingest gate stops the build."""
    mark_batch(raw.sparkSession, marks, batch_id)
    standing = standing_rows(raw, marks)
    enforce_gate(ingest_gate_of(standing, raw.sparkSession))
    return build_warehouse(Warehouse(standing, seed), out_dir)


def largest_bulk_batch(raw: DataFrame) -> str | None:
    """The bulk load with the most rows, the greatest id on a tie."""
    sizes = raw.where(F.col("batch_id").startswith("bulk_")).groupBy("batch_id").count()
    row = sizes.orderBy(F.desc("count"), F.desc("batch_id")).first()
    return row and row["batch_id"]


def batch_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after the largest bulk load is withdrawn."""
    raw, seed = read_raw(spark, data_dir), read_seed(spark, data_dir)
    batch_id = largest_bulk_batch(raw)
    if batch_id is None:
        return Warehouse(raw, seed).fact
    out = scratch_path(spark, "withdrawal")
    return withdraw_batch(raw, seed, batch_id, f"{out}/marks", f"{out}/warehouse").table("fact_requests")
