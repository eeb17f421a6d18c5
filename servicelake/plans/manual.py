"""Manual load: exports land from their paths, each as a batch of its own.

For exports that the daily extract does not bring, such as a correction sent by hand. The stored mark of the extract
stays as it is. ``pipelines.bulk_backfill_run`` rebuilds the warehouse over landed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.plans.ingest import enforce_gate, ingest_gate_of
from servicelake.schema import RAW_COLUMNS
from servicelake.sources.exports import export_name, read_exports
from servicelake.sources.landing import align_to_raw, append_by_name, landing_time, read_store


@dataclass
class FileLoad:
    """The landed rows and, per batch, how many there are."""

    landed: DataFrame
    batches: DataFrame

    def records(self) -> DataFrame:
        """The rows as text, without their landing time."""
        return self.landed.select("batch_id", *RAW_COLUMNS)


def load_files(spark: SparkSession, paths: Sequence[str], store_dir: str, after: DataFrame | None = None) -> FileLoad:
    """Land every export in the raw store at ``store_dir``, after the batches of ``after``, and pass the ingest gate.

    Loading an export again replaces its own batch only. An export without a valid row counts as a batch of 0 rows."""
    rows = read_exports(spark, paths)
    landed_at = F.current_timestamp().cast("timestamp_ntz") if after is None else F.lit(landing_time(after)).cast("timestamp_ntz")
    append_by_name(store_dir, align_to_raw(rows.withColumn("landed_at", landed_at)))
    names = [export_name(p) for p in paths]
    landed = read_store(spark, store_dir).where(F.col("batch_id").isin(names))
    enforce_gate(ingest_gate_of(landed, spark))
    counts = landed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    batches = spark.createDataFrame([(n,) for n in names], "batch_id string").join(counts, "batch_id", "left").na.fill(0)
    return FileLoad(landed, batches)
