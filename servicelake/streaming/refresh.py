"""Streaming warehouse refresh: each landed batch goes through load, gate, staging,
histories, dimensions, fact upsert and checks.

Per micro-batch (``foreachBatch``), keyed by epoch so a replayed epoch rewrites
the same content:

1. fail the batch on the ingest gate;
2. append the rows to the raw store, each row of a batch once;
3. extend the dimensions with new members only, numbered after the largest key,
   so keys given once never change;
4. extend the ward history (timestamp strategy);
5. write anew the request history (check strategy) and the fact, but only the buckets
   of requests that the batch touches;
6. write the quality report over the new rows and the fact rows written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.functions.text import blank_to_null
from servicelake.operators.numbering import asc_nulls_last, number_rows
from servicelake.plans.histories import history_from
from servicelake.plans.ingest import enforce_gate, ingest_gate_of
from servicelake.plans.quality import quality_report_of
from servicelake.plans.staging import stage_by_request, stage_requests
from servicelake.plans.warehouse import (
    LOCATION_ORDER, Warehouse, current_rows, dim_date, dim_ward, fact_from_current, ward_history,
)
from servicelake.schema import (
    FACT_COLUMNS, LOCATION_ATTRIBUTES, RAW_SCHEMA, SERVICE_TYPE_ATTRIBUTES,
)
from servicelake.session import scratch_path
from servicelake.sources.tables import read_raw, read_seed
from servicelake.streaming.jobs import (
    FILES_PER_TRIGGER, land_raw_store, manifest, run_raw_stream,
)
from servicelake.streaming.state import NO_REQUEST, EpochState

RUNS_SCHEMA = "batch_id string, batch_landed_at timestamp_ntz, batch_run_time timestamp_ntz"
DIM_SERVICE_TYPE_SCHEMA = ("service_type_key bigint, sr_type string, sr_short_code string, "
                           "created_department string, owner_department string")
DIM_LOCATION_SCHEMA = ("location_key bigint, community_area_id int, zip_code string, police_district string, "
                       "police_sector string, police_beat string, precinct string, sanitation_division_days string, "
                       "electrical_district string, electricity_grid string")
WARD_HISTORY_SCHEMA = ("ward_map_key string, ward_id int, map_version string, effective_from timestamp_ntz, "
                       "effective_to timestamp_ntz, scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, "
                       "valid_to timestamp_ntz")
REQUEST_HISTORY_SCHEMA = ("sr_number string, status string, created_date timestamp_ntz, closed_date timestamp_ntz, "
                          "last_modified_date timestamp_ntz, sr_type string, sr_short_code string, "
                          "owner_department string, ward_id int, community_area_id int, scd_id string, "
                          "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")
FACT_SCHEMA = ("sr_number string, parent_sr_number string, legacy_sr_number string, ward_map_key string, "
               "service_type_key bigint, location_key bigint, created_date_key int, closed_date_key int, "
               "status string, origin string, is_duplicate boolean, is_legacy_record boolean, street_address string, "
               "street_number string, street_direction string, street_name string, street_type string, city string, "
               "state string, latitude double, longitude double, x_coordinate double, y_coordinate double, "
               "created_date timestamp_ntz, last_modified_date timestamp_ntz, closed_date timestamp_ntz, "
               "resolution_time_hours bigint, resolution_time_days double")


def extend_dimension(prev: DataFrame, stg: DataFrame, attrs: list[str], order: list[str], key: str,
                     present: list[str]) -> DataFrame:
    """Add members of ``stg`` not yet in ``prev``, numbered in ``order`` after the largest key."""
    cond = None
    for c in present:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    members = stg.where(cond).select(*attrs).distinct()
    match = None
    for c in attrs:
        m = members[c].eqNullSafe(prev[c])
        match = m if match is None else match & m
    fresh = members.join(prev, match, "left_anti")
    top = prev.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    numbered = number_rows(fresh, asc_nulls_last(order), "_n")
    added = numbered.join(F.broadcast(top), how="cross").select((F.col("_n") + F.col("_top")).alias(key), *attrs)
    return prev.select(key, *attrs).unionByName(added)


@dataclass
class Arrival:
    """What a micro-batch brings: its rows not stored before, and all staged rows of the requests' buckets it touches."""

    fresh: DataFrame
    staged: DataFrame
    runs: DataFrame
    touched: set[int]


def store_arrival(st: EpochState, rows: DataFrame, runs: DataFrame, epoch: int) -> Arrival:
    """Append a micro-batch to the raw store, each row of a batch once, so that a batch delivered again adds nothing.

    ``runs`` is the batch manifest. If more of a batch has landed since its first rows were stored, its run time
    or its place in the order may be another, which touches every request in it."""
    before, request = st.last_committed(before=epoch), blank_to_null("sr_number")
    known = set(st.newest(before))
    bucket = st.bucket_of(request).alias("bucket")
    touched = {r["bucket"] for r in rows.select(bucket).distinct().collect()}
    earlier = st.added("raw", RAW_SCHEMA, touched & known).where(F.col("epoch") < epoch)
    of_batches = earlier.join(rows.select("batch_id").distinct(), "batch_id", "left_semi")
    names = RAW_SCHEMA.names
    both = rows.select(*names, F.lit(False).alias("_stored")).unionByName(of_batches.select(*names, F.lit(True).alias("_stored")))
    # dealt out by request, a request's repeats meet and each task writes few buckets
    once = both.repartition(st.buckets, "sr_number").groupBy(*names).agg(F.max("_stored").alias("_stored"))
    st.append_buckets("raw", once.where(~F.col("_stored")).drop("_stored"), request, epoch)
    fresh = st.added("raw", RAW_SCHEMA, touched).where(F.col("epoch") == epoch).drop("epoch")

    moved = st.read("runs", before, RUNS_SCHEMA).select(*runs.columns).subtract(runs).select("batch_id")
    if not moved.isEmpty():
        stored = st.added("raw", RAW_SCHEMA, known).where(F.col("epoch") < epoch)
        touched |= {r["bucket"] for r in stored.join(moved, "batch_id", "left_semi").select(bucket).distinct().collect()}
    runs = st.write("runs", runs, epoch)
    stored = st.added("raw", RAW_SCHEMA, touched - {NO_REQUEST}).where(F.col("epoch") <= epoch).drop("epoch")
    return Arrival(fresh, stage_by_request(stored, st.buckets), runs, touched)


def apply_history(st: EpochState, arrival: Arrival, epoch: int) -> None:
    """Write anew the versions of the requests in the touched buckets.

    Batches count in landing order, so one that arrives late takes its place among those already applied."""
    versions = history_from(arrival.staged, arrival.runs)
    st.append_buckets("request_history", versions, F.col("sr_number"), epoch)


def run_request_history(spark: SparkSession, store: str, root: str, files_per_trigger: int = FILES_PER_TRIGGER,
                        buckets: int | None = None) -> EpochState:
    """Stream landed batches into the request history alone."""
    st = EpochState(spark, f"{root}/state", buckets)

    def step(df: DataFrame, epoch: int) -> None:
        arrival = store_arrival(st, df, manifest(df, store), epoch)
        apply_history(st, arrival, epoch)
        st.commit(epoch, arrival.touched)

    run_raw_stream(spark, store, step, f"{root}/checkpoint", files_per_trigger)
    return st


def streaming_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status and closure versions of every request after streaming all landed batches."""
    root = scratch_path(spark, "history-stream")
    store = land_raw_store(read_raw(spark, data_dir), f"{root}/store")
    return run_request_history(spark, store, root).replaced("request_history", REQUEST_HISTORY_SCHEMA)


def run_refresh(spark: SparkSession, store: str, seed: DataFrame, root: str, files_per_trigger: int = FILES_PER_TRIGGER,
                buckets: int | None = None) -> EpochState:
    """Stream landed batches through the whole refresh. A new state deals its requests into ``buckets``, by default
    as many as the session's shuffles have partitions."""
    st = EpochState(spark, f"{root}/state", buckets)
    calendar = dim_date(spark)

    def step(df: DataFrame, epoch: int) -> None:
        before = st.last_committed(before=epoch)
        enforce_gate(ingest_gate_of(df, spark))
        arrival = store_arrival(st, df, manifest(df, store), epoch)
        stg = stage_requests(arrival.fresh)
        dst = st.write("dim_service_type", extend_dimension(
            st.read("dim_service_type", before, DIM_SERVICE_TYPE_SCHEMA), stg, SERVICE_TYPE_ATTRIBUTES,
            SERVICE_TYPE_ATTRIBUTES, "service_type_key", ["sr_type"]), epoch)
        dl = st.write("dim_location", extend_dimension(
            st.read("dim_location", before, DIM_LOCATION_SCHEMA), stg, LOCATION_ATTRIBUTES, LOCATION_ORDER,
            "location_key", ["community_area_id", "zip_code"]), epoch)
        wh = st.write("ward_history", ward_history(stg, seed, st.read("ward_history", before, WARD_HISTORY_SCHEMA)), epoch)
        wards = dim_ward(wh)
        apply_history(st, arrival, epoch)
        current = current_rows(arrival.staged, arrival.runs.select("batch_id", "batch_landed_at"))
        st.append_buckets("fact", fact_from_current(current, wards, dst, dl), F.col("sr_number"), epoch)
        written = st.added("fact", FACT_SCHEMA, arrival.touched - {NO_REQUEST}).where(F.col("epoch") == epoch)
        st.write("quality_report", quality_report_of(
            Warehouse(arrival.fresh, seed), fact=written,
            dims={"dim_ward": wards, "dim_service_type": dst, "dim_location": dl, "dim_date": calendar}), epoch)
        st.commit(epoch, arrival.touched)

    run_raw_stream(spark, store, step, f"{root}/checkpoint", files_per_trigger)
    return st


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after streaming every landed batch through the refresh."""
    root = scratch_path(spark, "refresh")
    store = land_raw_store(read_raw(spark, data_dir), f"{root}/store")
    return run_refresh(spark, store, read_seed(spark, data_dir), root).replaced("fact", FACT_SCHEMA)
