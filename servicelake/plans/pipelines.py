"""Batch pipelines: the full build, the daily refresh and the manual bulk backfill.

Each pipeline writes every relation as a Parquet table below an output folder
and reads it back before the next step uses it, so later steps scan stored
tables instead of recomputing lineage, and a lost executor only repeats the
current step. Writes are keyed (one folder per relation, one partition per
batch), so rerunning a step with the same input publishes the same contents.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.functions.dates import ntz_text
from servicelake.operators.versions import batch_order, latest_per_key
from servicelake.plans.histories import request_history_of
from servicelake.plans.ingest import enforce_gate, ingest_gate_of
from servicelake.plans.loads import land_extract
from servicelake.plans.quality import quality_failures_of, quality_report_of, write_quarantine
from servicelake.plans.staging import stage_requests, staging_expressions
from servicelake.plans.warehouse import (
    Warehouse, current_rows, dim_ward, fact_from_current,
)
from servicelake.session import scratch_path
from servicelake.sources.buckets import bucket_count, publish_buckets
from servicelake.sources.csv_lines import csv_rejects_of, csv_tolerant_scan_of
from servicelake.sources.landing import align_to_raw, append_by_name, landing_time, read_store
from servicelake.sources.tables import read_raw, read_seed, read_table

RELATIONS = ["stg_requests", "dim_date", "dim_location", "dim_service_type", "ward_history", "dim_ward",
             "request_history", "fact_requests", "quality_report"]
CONFLICT_FIELDS = ["status", "closed_date", "last_modified_date", "ward_id", "community_area_id", "street_address"]


logger = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """An error-severity rule failed."""


@dataclass
class BuildResult:
    """Where a build published its relations, their row counts and which error rules failed."""

    location: str
    counts: DataFrame
    report: DataFrame
    failed: list[str]

    def require_passed(self) -> "BuildResult":
        """Stop a job whose data failed an error rule; what was published stays."""
        if self.failed:
            raise ChecksFailed(f"{self.location}: {', '.join(self.failed)}")
        return self

    def table(self, name: str) -> DataFrame:
        return self.counts.sparkSession.read.parquet(f"{self.location}/{name}")


def _publish(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_warehouse(wh: Warehouse, out_dir: str) -> BuildResult:
    """Publish every warehouse relation below ``out_dir``, then run the checks last.

    Staging, history and fact are kept in buckets of the request id: the request rows are shuffled once, when
    staging is written. Staging rows failing a row rule are also written to ``quarantine``, in order of their
    batch. When an error-severity rule fails the build is reported as failed, in its result and in the log; the
    relations stay published either way.
    """
    spark = wh.spark
    out = out_dir.rstrip("/")
    t: dict[str, DataFrame] = {}
    buckets = bucket_count(spark)
    t["stg_requests"] = publish_buckets(wh.by_request, f"{out}/stg_requests", "sr_number", buckets)
    stored = wh.with_staging(t["stg_requests"])
    t["dim_date"] = _publish(stored.dim_date, f"{out}/dim_date")
    t["dim_location"] = _publish(stored.dim_location, f"{out}/dim_location")
    t["dim_service_type"] = _publish(stored.dim_service_type, f"{out}/dim_service_type")
    t["ward_history"] = _publish(stored.ward_history, f"{out}/ward_history")
    t["dim_ward"] = _publish(dim_ward(t["ward_history"]), f"{out}/dim_ward")
    t["request_history"] = publish_buckets(request_history_of(stored), f"{out}/request_history", "sr_number", buckets)
    fact = fact_from_current(current_rows(t["stg_requests"], stored.batches), t["dim_ward"],
                             t["dim_service_type"], t["dim_location"])
    t["fact_requests"] = publish_buckets(fact, f"{out}/fact_requests", "sr_number", buckets)
    report = quality_report_of(stored, stg=t["stg_requests"], fact=t["fact_requests"],
                               dims={k: t[k] for k in ("dim_ward", "dim_service_type", "dim_location", "dim_date")})
    t["quality_report"] = _publish(report, f"{out}/quality_report")
    write_quarantine(quality_failures_of(t["stg_requests"]), f"{out}/quarantine")
    counts = spark.createDataFrame([(name, t[name].count()) for name in RELATIONS], "relation string, row_count bigint")
    failed = [f"{r.relation}.{r.rule} ({r.failures})" for r in t["quality_report"].where("status = 'fail'").collect()]  # of 23 rules
    if failed:
        logger.error("data checks failed for %s: %s", out, ", ".join(failed))
    return BuildResult(out, counts, t["quality_report"], failed)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build from all landed raw rows; one row per published relation with its row count."""
    return build_warehouse(Warehouse.from_dir(spark, data_dir), scratch_path(spark, "warehouse")).counts


# ------------------------------------------------------------------ daily refresh

@dataclass
class RefreshResult:
    fact: DataFrame
    state: DataFrame
    landed_rows: int
    build: BuildResult | None


def daily_refresh_run(raw: DataFrame, feed: DataFrame, state: DataFrame | None, seed: DataFrame,
                      out_dir: str, run_time=None) -> RefreshResult:
    """Extract records created after the mark, land them as one batch, advance the mark, rebuild.

    An empty extract ends the run: nothing is appended, the mark stays and the warehouse
    is what it was. The mark advances only after the batch is appended.
    """
    spark = raw.sparkSession
    out = out_dir.rstrip("/")
    day = land_extract(feed, state, out, run_time, after=raw)
    landed, n = day.landed, day.row_count
    if n == 0:
        return RefreshResult(Warehouse(raw, seed).fact, day.state, 0, None)
    all_raw = raw.unionByName(landed)
    enforce_gate(ingest_gate_of(all_raw, spark))
    build = build_warehouse(Warehouse(all_raw, seed), f"{out}/warehouse")
    return RefreshResult(build.table("fact_requests"), day.state, n, build)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after the day's run over the raw table and the day's extract."""
    res = daily_refresh_run(read_raw(spark, data_dir), read_table(spark, data_dir, "api_feed"),
                            read_table(spark, data_dir, "watermark_state"), read_seed(spark, data_dir),
                            scratch_path(spark, "daily"))
    return res.fact


# ------------------------------------------------------------------ bulk backfill

def csv_batches(lines: DataFrame, landed_at: str) -> DataFrame:
    """Kept CSV rows as raw rows: each file is one batch named by its file, landed at ``landed_at``."""
    kept = csv_tolerant_scan_of(lines)
    return align_to_raw(kept.withColumn("batch_id", F.col("file_name"))
                        .withColumn("landed_at", F.lit(landed_at).cast("timestamp_ntz"))
                        .drop("file_name", "line_no"))


def bulk_backfill_run(raw: DataFrame, lines: DataFrame, seed: DataFrame, out_dir: str,
                      landed_at: str | None = None) -> tuple[BuildResult, DataFrame]:
    """Land every bulk file as its own batch after all landed batches, append, gate and rebuild.

    ``lines`` are those of a stored table or of files (see ``sources.exports.read_csv_lines``).

    The watermark is not read or written. Returns the build and a per-file manifest
    (rows kept and lines rejected); a file with no valid row still appears, with 0 rows.
    """
    spark = raw.sparkSession
    out = out_dir.rstrip("/")
    batches = csv_batches(lines, landed_at or landing_time(raw))
    append_by_name(f"{out}/raw_store", batches)
    stored = read_store(spark, f"{out}/raw_store")
    files = lines.select("file_name").distinct()
    kept = stored.groupBy(F.col("batch_id").alias("file_name")).agg(F.count(F.lit(1)).alias("rows_landed"))
    rejected = csv_rejects_of(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_rejected"))
    manifest = _publish(files.join(kept, "file_name", "left").join(rejected, "file_name", "left")
                        .na.fill(0, ["rows_landed", "lines_rejected"]), f"{out}/bulk_manifest")
    all_raw = raw.unionByName(stored)
    enforce_gate(ingest_gate_of(all_raw, spark))
    return build_warehouse(Warehouse(all_raw, seed), f"{out}/warehouse"), manifest


def bulk_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after landing every bulk CSV file and rebuilding."""
    build, _ = bulk_backfill_run(read_raw(spark, data_dir), read_table(spark, data_dir, "bulk_csv"),
                                 read_seed(spark, data_dir), scratch_path(spark, "backfill"))
    return build.table("fact_requests")


# ------------------------------------------------------------------ backfill conflicts

def _as_text(c: str, col):
    if c in ("closed_date", "last_modified_date"):
        return ntz_text(col)
    return col.cast("string")


def backfill_conflicts_of(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Fields where a request's newest bulk-export line differs from its landed current state.

    The CSV side is cleaned with the staging expressions; of several lines for one
    request the greatest ``(file_name, line_no)`` wins. NULL equals NULL.
    """
    exprs = staging_expressions()
    kept = csv_tolerant_scan_of(lines)
    csv_stg = kept.select("file_name", "line_no", *[exprs[c].alias(c) for c in ["sr_number", *CONFLICT_FIELDS]])
    csv_last = latest_per_key(csv_stg, "sr_number", ["file_name", "line_no"], ["sr_number", *CONFLICT_FIELDS])
    raw_cur = current_rows(stage_requests(raw), batch_order(raw)).select("sr_number", *CONFLICT_FIELDS)
    r = raw_cur.select("sr_number", *[F.col(c).alias(f"r_{c}") for c in CONFLICT_FIELDS])
    c = csv_last.select("sr_number", *[F.col(x).alias(f"c_{x}") for x in CONFLICT_FIELDS])
    both = r.join(c, "sr_number")
    entries = [F.when(~F.col(f"r_{f}").eqNullSafe(F.col(f"c_{f}")),
                      F.struct(F.lit(f).alias("field"), _as_text(f, F.col(f"r_{f}")).alias("raw_value"),
                               _as_text(f, F.col(f"c_{f}")).alias("csv_value")))
               for f in CONFLICT_FIELDS]
    out = both.select("sr_number", F.explode(F.array(*entries)).alias("_d")).where(F.col("_d").isNotNull())
    return out.select("sr_number", "_d.field", "_d.raw_value", "_d.csv_value")


def backfill_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_conflicts_of(read_raw(spark, data_dir), read_table(spark, data_dir, "bulk_csv"))


# ------------------------------------------------------------------ DuckDB statements
