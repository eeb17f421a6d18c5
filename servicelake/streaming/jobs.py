"""Structured Streaming jobs over the raw store read as a stream of landed batches.

The raw store is a Parquet folder whose files hold ranges of batches, plus a batch
manifest (each batch's first landing time and run time), written by the landing
step before the stream sees the files. Jobs read it with ``readStream`` and a
declared all-text schema, run with ``trigger(availableNow=True)`` and keep
their progress in a checkpoint, so a stopped job resumes where it left off.

Keyed state lives in ``EpochState`` tables written from ``foreachBatch``;
upserts compare version order (change time, batch order, landing time), so the
final state does not depend on micro-batch boundaries, replays or restarts.
The hourly volume uses Spark's own streaming state store (dedup, then count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from servicelake.operators.incremental import merge_upsert
from servicelake.operators.repeats import repeat_flags
from servicelake.operators.versions import VERSION_ORDER, with_version_order
from servicelake.plans.histories import batch_runs
from servicelake.plans.quality import staging_row_rules
from servicelake.plans.staging import stage_requests
from servicelake.schema import RAW_SCHEMA, STAGE_COLUMNS
from servicelake.session import scratch_path, write_table
from servicelake.sources.buckets import bucket_count
from servicelake.sources.tables import read_raw
from servicelake.streaming.state import EpochState

FILES_PER_TRIGGER = 2000  # landed files per micro-batch


# ------------------------------------------------------------------ landing and the stream source

def land_raw_store(raw: DataFrame, store_dir: str) -> str:
    """Land raw rows as the streamable raw store: the batch manifest, then the rows by batch.

    Streams find each batch in the manifest by the time they see its rows. Each file holds a range of batches,
    so years of daily batches that land together are few files; a large batch spans several of them."""
    store = store_dir.rstrip("/")
    batch_runs(raw).write.mode("overwrite").parquet(f"{store}/manifest")
    in_file_order(raw, bucket_count(raw.sparkSession)).write.mode("overwrite").parquet(f"{store}/rows")
    return store


def in_file_order(raw: DataFrame, files: int) -> DataFrame:
    """The rows in ``files`` partitions of about equal size, each a range of batches.

    The ranges follow from the number of rows per batch, so only the batch column is read to find them."""
    sizes = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.orderBy("batch_id"))  # one row per batch
    places = sizes.select(F.col("batch_id").alias("_batch"), "_rows", (upto - F.col("_rows")).alias("_before"),
                          F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    stored = write_table(places, scratch_path(raw.sparkSession, "batch-places"))  # small, and known to be when planning
    placed = raw.join(stored, raw.batch_id.eqNullSafe(F.col("_batch")))
    place = F.col("_before") + F.pmod(F.xxhash64("sr_number"), F.col("_rows"))
    return placed.repartitionById(files, F.floor(place * files / F.col("_all")).cast("int")).select(*raw.columns)


def raw_stream(spark: SparkSession, store: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{store}/rows"))


class UnknownBatchError(RuntimeError):
    """Rows arrived of a batch that the manifest does not list."""


def manifest(rows: DataFrame, store: str) -> DataFrame:
    """The batch manifest as it is now. Every batch of ``rows`` must be in it: rows of an unknown one would
    drop out of the joins, while the stream takes them for done."""
    batches = rows.sparkSession.read.parquet(f"{store}/manifest")
    unknown = rows.select("batch_id").distinct().join(batches, "batch_id", "left_anti").first()
    if unknown:
        raise UnknownBatchError(f"batch {unknown['batch_id']} is not in the manifest of {store}")
    return batches


def run_stream(stream: DataFrame, step, checkpoint: str, mode: str = "append") -> None:
    """Apply ``step(rows, epoch)`` to each micro-batch until the stream is used up. The rows are computed once."""
    def apply(rows: DataFrame, epoch: int) -> None:
        rows.persist()
        try:
            step(rows, epoch)
        finally:
            rows.unpersist()

    _run(stream, apply, checkpoint, mode)


def run_raw_stream(spark: SparkSession, store: str, step, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Apply ``step(rows, epoch)`` to each micro-batch of landed rows until the stream is used up.

    The stream itself carries only the names of a micro-batch's files. ``rows`` is a table over them, so each
    use reads just the columns it needs, and a large history need not fit into memory."""
    def apply(names: DataFrame, epoch: int) -> None:
        files = [f"{store}/rows/{r['file_name']}" for r in names.distinct().collect()]
        step(spark.read.schema(RAW_SCHEMA).parquet(*files) if files else spark.createDataFrame([], RAW_SCHEMA), epoch)

    _run(raw_stream(spark, store, files_per_trigger).select("_metadata.file_name"), apply, checkpoint, "append")


def _run(stream: DataFrame, apply, checkpoint: str, mode: str) -> None:
    q = (stream.writeStream.outputMode(mode).foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def staged_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], RAW_SCHEMA)
    return stage_requests(empty).withColumn("change_ts", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("batch_landed_at", F.lit(None).cast("timestamp_ntz")).schema


# ------------------------------------------------------------------ current state, backlog, repeat alerts

CURRENT_COLUMNS = STAGE_COLUMNS + ["change_ts", "batch_landed_at"]


def upsert_current(prev: DataFrame, batch: DataFrame, batches: DataFrame) -> DataFrame:
    """Merge a micro-batch of raw rows into the current state (newer versions win)."""
    changes = with_version_order(stage_requests(batch), batches.select("batch_id", "batch_landed_at"))
    return merge_upsert(prev, changes, "sr_number", VERSION_ORDER, STAGE_COLUMNS).select(*CURRENT_COLUMNS)


def backlog_of(current: DataFrame) -> DataFrame:
    return current.where(F.col("status") == "OPEN").groupBy("owner_department").agg(
        F.count(F.lit(1)).alias("open_requests"), F.min("created_date").alias("oldest_open_created"))


ALERT_SCHEMA = ("sr_number string, sr_type string, street_address string, created_date timestamp_ntz, "
                "previous_sr_number string, previous_created_date timestamp_ntz")
ALERT_GROUP = ["sr_type", "street_address"]


def alerts_for(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("sr_type").isNotNull() & F.col("street_address").isNotNull()) \
        .select("sr_number", *ALERT_GROUP, "created_date")
    flagged = repeat_flags(rows, ALERT_GROUP, "created_date", "sr_number", with_previous=True)
    return flagged.where("is_repeat").select("sr_number", *ALERT_GROUP, "created_date",
                                             F.col("previous_id").alias("previous_sr_number"),
                                             F.col("previous_ts").alias("previous_created_date"))


def update_alerts(prev_alerts: DataFrame, prev_current: DataFrame, new_current: DataFrame,
                  changed_keys: DataFrame) -> DataFrame:
    """Recompute alerts only for the (type, address) groups a micro-batch touched."""
    groups = (prev_current.join(changed_keys, "sr_number", "left_semi").select(*ALERT_GROUP)
              .unionByName(new_current.join(changed_keys, "sr_number", "left_semi").select(*ALERT_GROUP))
              .where(F.col("sr_type").isNotNull() & F.col("street_address").isNotNull()).distinct())
    fresh = alerts_for(new_current.join(groups, ALERT_GROUP, "left_semi"))
    kept = prev_alerts.join(groups, ALERT_GROUP, "left_anti").unionByName(fresh)
    return kept.select("sr_number", *ALERT_GROUP, "created_date", "previous_sr_number", "previous_created_date")


def run_current_state(spark: SparkSession, store: str, root: str, files_per_trigger: int = FILES_PER_TRIGGER) -> EpochState:
    """Stream the raw store into the current state, the open backlog and repeat alerts.

    Of the current state, a micro-batch writes only the buckets that hold its requests."""
    st = EpochState(spark, f"{root}/state")
    schema = staged_schema(spark)

    def step(df: DataFrame, epoch: int) -> None:
        before = st.last_committed(before=epoch)
        keys = st.write("changed", stage_requests(df).select("sr_number").where(F.col("sr_number").isNotNull()).distinct(), epoch)
        touched = {r["bucket"] for r in keys.select(st.bucket_of(F.col("sr_number")).alias("bucket")).distinct().collect()}
        newest = st.newest(before)
        stored = st.contents("current", schema, {b: e for b, e in newest.items() if b in touched})
        st.append_buckets("current", upsert_current(stored, df, manifest(df, store)), F.col("sr_number"), epoch)
        prev = st.contents("current", schema, newest)
        cur = st.contents("current", schema, newest | dict.fromkeys(touched, epoch))
        st.write("backlog", backlog_of(cur), epoch)
        st.write("alerts", update_alerts(st.read("alerts", before, ALERT_SCHEMA), prev, cur, keys), epoch)
        st.commit(epoch, touched)

    run_raw_stream(spark, store, step, f"{root}/checkpoint", files_per_trigger)
    return st


def _replayed(spark: SparkSession, data_dir: str) -> tuple[EpochState, T.StructType]:
    root = scratch_path(spark, "stream")
    store = land_raw_store(read_raw(spark, data_dir), f"{root}/store")
    return run_current_state(spark, store, root), staged_schema(spark)


def streaming_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known state of each request after streaming every landed batch."""
    st, schema = _replayed(spark, data_dir)
    return st.replaced("current", schema).select("sr_number", "status", "closed_date", "last_modified_date",
                                              "owner_department", "batch_id")


def streaming_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open backlog per owning department at the end of the stream."""
    st, _ = _replayed(spark, data_dir)
    return st.final("backlog", "owner_department string, open_requests bigint, oldest_open_created timestamp_ntz")


def streaming_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final set of short-window repeat alerts after streaming every landed batch."""
    st, _ = _replayed(spark, data_dir)
    return st.final("alerts", ALERT_SCHEMA)


# ------------------------------------------------------------------ hourly volume (streaming state store)

HOURLY_SCHEMA = "window_start timestamp_ntz, sr_type string, requests bigint"


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct requests per creation hour and type: streaming dedup, then a count (update mode).

    No watermark: rows may land years after creation (re-exports), and every one counts,
    so the dedup state keeps every (hour, type, request) seen.
    """
    stg = stage_requests(stream).where(F.col("sr_number").isNotNull())
    c = F.col("created_date")
    hour = F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
    keyed = stg.select(hour.alias("window_start"), "sr_type", "sr_number")
    return keyed.dropDuplicates(["window_start", "sr_type", "sr_number"]).groupBy("window_start", "sr_type") \
        .agg(F.count(F.lit(1)).alias("requests"))


def streaming_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "hourly")
    store = land_raw_store(read_raw(spark, data_dir), f"{root}/store")
    st = EpochState(spark, f"{root}/state")

    def step(df: DataFrame, epoch: int) -> None:
        prev = st.read("hourly", st.last_committed(before=epoch), HOURLY_SCHEMA)
        keep = prev.join(df, [prev.window_start.eqNullSafe(df.window_start), prev.sr_type.eqNullSafe(df.sr_type)],
                         "left_anti")
        st.write("hourly", keep.unionByName(df.select("window_start", "sr_type", "requests")), epoch)
        st.commit(epoch)

    run_stream(hourly_counts(raw_stream(spark, store)), step, f"{root}/checkpoint", mode="update")
    return st.final("hourly", HOURLY_SCHEMA)


# ------------------------------------------------------------------ per-batch quality

BATCH_QUALITY_SCHEMA = "batch_id string, rule string, failures bigint"


def batch_rule_counts(batch: DataFrame) -> DataFrame:
    """Failures of each staging row rule per landed batch, zeros included."""
    rules = staging_row_rules()
    counts = stage_requests(batch).groupBy("batch_id").agg(
        *[F.count_if(r.fails).alias(f"_r{i}") for i, r in enumerate(rules)])
    stack = F.explode(F.array(*[F.struct(F.lit(r.rule).alias("rule"), F.col(f"_r{i}").cast("long").alias("failures"))
                                for i, r in enumerate(rules)]))
    return counts.select("batch_id", stack.alias("_x")).select("batch_id", "_x.rule", "_x.failures")


def streaming_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "batchq")
    store = land_raw_store(read_raw(spark, data_dir), f"{root}/store")
    st = EpochState(spark, f"{root}/state")

    def step(df: DataFrame, epoch: int) -> None:
        prev = st.read("reports", st.last_committed(before=epoch), BATCH_QUALITY_SCHEMA)
        st.write("reports", prev.unionByName(batch_rule_counts(df)), epoch)
        st.commit(epoch)

    run_raw_stream(spark, store, step, f"{root}/checkpoint")
    reports = st.final("reports", BATCH_QUALITY_SCHEMA)
    return reports.groupBy("batch_id", "rule").agg(F.sum("failures").cast("long").alias("failures"))
