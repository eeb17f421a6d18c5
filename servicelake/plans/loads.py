"""Loads: the daily API extract, the mark advance, the change filter and the keyed upsert."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.functions.casts import to_timestamp
from servicelake.functions.text import blank_to_null
from servicelake.operators.incremental import (
    changed_rows_filter, merge_upsert, read_mark, watermark_advance,
)
from servicelake.operators.versions import VERSION_ORDER, change_time, with_version_order
from servicelake.plans.staging import stage_requests
from servicelake.plans.warehouse import Warehouse, current_rows, warehouse_sql
from servicelake.schema import RAW_COLUMNS, STAGE_COLUMNS
from servicelake.session import scratch_path, write_table
from servicelake.sources.landing import append_by_name, land_batch, landing_time, read_store
from servicelake.sources.records import feed_quarantine_of, parsed, records_from_map
from servicelake.sources.tables import read_raw, read_table

logger = logging.getLogger(__name__)

DATASET = "service_requests"
CUTOFF = "2026-01-01 00:00:00"


# ------------------------------------------------------------------ api_extract / watermark_advance

def extract_records(feed: DataFrame, mark: str) -> DataFrame:
    """Records of the feed created strictly after ``mark``, each distinct payload once.

    Invalid payloads never land (``feed_quarantine`` lists them). A record served twice
    has the same payload under another id, so landing by distinct payload takes it once.
    """
    rows = feed.select("payload", parsed().alias("_m")).where(F.col("_m").isNotNull())
    rows = rows.where(F.col("_m")["created_date"].try_cast("timestamp_ntz") > F.lit(mark).cast("timestamp_ntz"))
    return rows.dropDuplicates(["payload"]).select(*records_from_map(F.col("_m")))


def api_extract_of(feed: DataFrame, state: DataFrame | None) -> DataFrame:
    return extract_records(feed, read_mark(state, DATASET))


@dataclass
class Extract:
    """A landed extract: its rows, how many there are, the newest creation time among them and the marks after it."""

    landed: DataFrame
    row_count: int
    newest: str | None
    state: DataFrame


def land_extract(feed: DataFrame, state: DataFrame | None, out_dir: str, run_time=None, after: DataFrame | None = None) -> Extract:
    """Land the records created after the stored mark as one batch below ``out_dir``, then store the new mark there.

    The batch is named by its run time and follows every batch of ``after``, the raw rows landed so far. Records that
    are no JSON object go to ``rejected`` instead. When nothing is new, no batch is written and the marks stay."""
    spark, out = feed.sparkSession, out_dir.rstrip("/")
    run = run_time or feed_run_time(feed)
    run_text = run.isoformat(sep=" ") if hasattr(run, "isoformat") else str(run)
    batch_id = "api_" + run_text[:10].replace("-", "") + "_" + run_text[11:13] + run_text[14:16]
    feed_quarantine_of(feed).write.mode("overwrite").parquet(f"{out}/rejected/{batch_id}")
    append_by_name(f"{out}/raw_store", land_batch(api_extract_of(feed, state), batch_id, run_text if after is None else landing_time(after, run_text)))
    landed = read_store(spark, f"{out}/raw_store").where(F.col("batch_id") == batch_id)
    total = landed.agg(F.count(F.lit(1)).alias("n"), F.max(to_timestamp("created_date")).cast("string").alias("newest")).first()
    logger.info("landed %s: %d rows, newest created %s", batch_id, total.n, total.newest)
    if state is None:
        state = spark.createDataFrame([], "dataset_name string, last_run_date string, updated_at timestamp_ntz")
    if total.n:
        state = write_table(watermark_advance(state, DATASET, landed, "created_date", F.lit(run_text).cast("timestamp_ntz")),
                            f"{out}/watermark_state", "overwrite")
    return Extract(landed, total.n, total.newest, state)


def api_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's extract, landed as one batch."""
    day = land_extract(read_table(spark, data_dir, "api_feed"), read_table(spark, data_dir, "watermark_state"), scratch_path(spark, "extract"))
    return day.landed.select(*RAW_COLUMNS)


def feed_run_time(feed: DataFrame):
    """Default run time of an extract: the newest fetch time of the feed (a one-row aggregate)."""
    return feed.agg(F.max("fetched_at").alias("_run")).first()["_run"]


def watermark_advance_of(feed: DataFrame, state: DataFrame, run_time) -> DataFrame:
    landed = api_extract_of(feed, state)
    if isinstance(run_time, Column):
        run = run_time
    else:
        text = run_time.isoformat(sep=" ") if hasattr(run_time, "isoformat") else str(run_time)
        run = F.lit(text).cast("timestamp_ntz")
    return watermark_advance(state, DATASET, landed, "created_date", run)


def watermark_advance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark state after the day's extract, with the feed's newest fetch time as the run time."""
    feed = read_table(spark, data_dir, "api_feed")
    state = read_table(spark, data_dir, "watermark_state")
    return watermark_advance_of(feed, state, feed_run_time(feed))


_MARK_SQL = "coalesce((SELECT last_run_date FROM watermark_state WHERE dataset_name = 'service_requests'), '2026-08-20T00:00:00.000')"

API_EXTRACT_SQL = ("WITH v AS (SELECT DISTINCT payload FROM api_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' "
                   f"AND TRY_CAST(json_extract_string(payload, '$.created_date') AS TIMESTAMP) > CAST({_MARK_SQL} AS TIMESTAMP)) "
                   "SELECT " + ", ".join(f"CASE WHEN json_type(payload, '$.{c}') = 'OBJECT' "
                                         f"THEN CAST(json_extract(payload, '$.{c}') AS VARCHAR) "
                                         f"ELSE json_extract_string(payload, '$.{c}') END AS {c}" for c in RAW_COLUMNS)
                   + " FROM v")

WATERMARK_ADVANCE_SQL = f"""
WITH landed AS ({API_EXTRACT_SQL}),
fresh AS (SELECT 'service_requests' AS dataset_name, arg_max(created_date, TRY_CAST(created_date AS TIMESTAMP)) AS last_run_date,
                 (SELECT max(fetched_at) FROM api_feed) AS updated_at, count(*) AS n FROM landed)
SELECT dataset_name, last_run_date, updated_at FROM watermark_state
WHERE dataset_name <> 'service_requests' OR (SELECT n FROM fresh) = 0
UNION ALL SELECT dataset_name, last_run_date, updated_at FROM fresh WHERE n > 0
"""


# ------------------------------------------------------------------ changed_rows_filter

def changed_rows_filter_of(raw: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Staged rows landed at or after ``cutoff`` whose change time is at or after the newest
    change time of the fact built from the rows landed before it.

    The fact's newest change time is the greatest change time of any keyed staged row
    before the cutoff (each request's current version carries its own greatest), so the
    mark is one aggregate over the earlier rows.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    stg = stage_requests(raw)
    target = stg.where((F.col("landed_at") < at) & F.col("sr_number").isNotNull())
    mark = target.agg(F.max(change_time()).alias("_mark"))
    source = stg.where(F.col("landed_at") >= at)
    return changed_rows_filter(source, mark, change_time())


def changed_rows_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_rows_filter_of(read_raw(spark, data_dir))


CHANGED_ROWS_FILTER_SQL = warehouse_sql("""
, tgt AS (SELECT max(coalesce(last_modified_date, created_date)) AS m FROM fact_requests_before),
src AS (SELECT * FROM stg WHERE landed_at >= TIMESTAMP '2026-01-01 00:00:00')
SELECT src.* FROM src, tgt WHERE tgt.m IS NULL OR coalesce(src.last_modified_date, src.created_date) >= tgt.m
""").replace("FROM fact_requests_before",
             "FROM (SELECT * FROM stg WHERE landed_at < TIMESTAMP '2026-01-01 00:00:00' AND sr_number IS NOT NULL)")


# ------------------------------------------------------------------ current_request_state

def current_request_state_of(raw: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Upsert rows landed from ``cutoff`` on into the current state built from earlier rows."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    wh = Warehouse(raw, None)
    ordered = with_version_order(wh.stg, wh.batches)
    before = ordered.where(F.col("landed_at") < at)
    target = current_rows(before.drop("batch_landed_at", "change_ts"), wh.batches, keep_order=True)
    changes = ordered.where(F.col("landed_at") >= at)
    merged = merge_upsert(target, changes, "sr_number", VERSION_ORDER, STAGE_COLUMNS)
    return merged.select(*STAGE_COLUMNS)


def current_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_request_state_of(read_raw(spark, data_dir))


# ------------------------------------------------------------------ source_reconciliation

def source_reconciliation_of(feed: DataFrame, raw: DataFrame, mark: str) -> DataFrame:
    """Each request the endpoint serves, against what has landed: current, stale, pending or missed.

    A request is stale when the endpoint knows a later change. One that has not landed is pending when the next
    extract, which takes records created after ``mark``, will bring it, and missed otherwise. Payloads that are
    no JSON object, or lack a request number or a creation time, are left out."""
    m, time = F.col("_m"), lambda c: F.col("_m")[c].try_cast("timestamp_ntz")
    served = (feed.select(parsed().alias("_m")).where(m.isNotNull())
              .select(blank_to_null(m["sr_number"]).alias("sr_number"), time("created_date").alias("created_date"),
                      time("last_modified_date").alias("last_modified_date"))
              .where("sr_number IS NOT NULL AND created_date IS NOT NULL")
              .groupBy("sr_number").agg(F.max("created_date").alias("served_created"), F.max(change_time()).alias("served_changed")))
    # the current version is the one changed last, so its change time is the greatest
    held = (raw.select(blank_to_null("sr_number").alias("sr_number"), to_timestamp("created_date").alias("created_date"),
                       to_timestamp("last_modified_date").alias("last_modified_date"))
            .where("sr_number IS NOT NULL")
            .groupBy("sr_number").agg(F.max(change_time()).alias("held_changed"), F.lit(True).alias("held")))
    outcome = (F.when(F.col("held") & (F.col("served_changed") > F.col("held_changed")), "stale").when(F.col("held"), "current")
               .when(F.col("served_created") > F.lit(mark).cast("timestamp_ntz"), "pending").otherwise("missed"))
    return served.join(held, "sr_number", "left").select(
        "sr_number", outcome.alias("outcome"), "served_created", "served_changed", "held_changed")


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_reconciliation_of(read_table(spark, data_dir, "api_feed"), read_raw(spark, data_dir),
                                    read_mark(read_table(spark, data_dir, "watermark_state"), DATASET))
