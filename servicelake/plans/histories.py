"""The request history and the questions it answers.

``request_history`` replays landed batches in batch order with the check
strategy: a request gets a new version whenever its status, closed time or
last-modified time changes. The replay is one set-based pass (see
``operators.history.scd2_replay``) instead of one job per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from servicelake.operators.history import scd2_replay
from servicelake.operators.versions import change_time, latest_per_key
from servicelake.plans.warehouse import Warehouse, warehouse_sql
from servicelake.schema import REQUEST_HISTORY_COLUMNS
from servicelake.session import scratch_path, write_table

TRACKED = ["status", "closed_date", "last_modified_date"]
AS_OF = "2024-07-01 00:00:00"


def batch_runs(raw: DataFrame) -> DataFrame:
    """Per batch: apply order (earliest landed_at, batch_id) and run time (latest landed_at)."""
    return raw.groupBy("batch_id").agg(F.min("landed_at").alias("batch_landed_at"),
                                       F.max("landed_at").alias("batch_run_time"))


def history_from(stg: DataFrame, runs: DataFrame) -> DataFrame:
    """The versions of the requests in ``stg``, whose batches run as ``runs`` says (see ``batch_runs``)."""
    rows = stg.withColumn("change_ts", change_time())
    per_batch = latest_per_key(rows, ["sr_number", "batch_id"], ["change_ts", "landed_at"],
                               ["sr_number", "batch_id", *REQUEST_HISTORY_COLUMNS[1:]])
    return scd2_replay(per_batch.join(runs, "batch_id"), ["sr_number"], TRACKED, REQUEST_HISTORY_COLUMNS,
                       ["batch_landed_at", "batch_id"], "batch_run_time")


def request_history_of(wh: Warehouse) -> DataFrame:
    runs = write_table(batch_runs(wh.raw), scratch_path(wh.spark, "batch-runs"))  # small, and known to be when planning
    return history_from(wh.by_request, runs)


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_history_of(Warehouse.from_dir(spark, data_dir))


REQUEST_HISTORY_CTE = """
, b AS (SELECT batch_id, min(landed_at) AS f, max(landed_at) AS rt FROM raw_requests GROUP BY 1),
pb AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.sr_number, s.batch_id
      ORDER BY coalesce(s.last_modified_date, s.created_date) DESC, s.landed_at DESC,
               s.status DESC NULLS LAST, s.created_date DESC NULLS LAST, s.closed_date DESC NULLS LAST,
               s.last_modified_date DESC NULLS LAST, s.sr_type DESC NULLS LAST, s.sr_short_code DESC NULLS LAST,
               s.owner_department DESC NULLS LAST, s.ward_id DESC NULLS LAST, s.community_area_id DESC NULLS LAST) AS _rn
    FROM stg s WHERE s.sr_number IS NOT NULL) WHERE _rn = 1),
seq AS (
  SELECT pb.*, b.f, b.rt,
         lag(status) OVER w AS p_status, lag(closed_date) OVER w AS p_closed, lag(last_modified_date) OVER w AS p_lmd,
         row_number() OVER w AS pos
  FROM pb JOIN b ON b.batch_id = pb.batch_id
  WINDOW w AS (PARTITION BY pb.sr_number ORDER BY b.f, pb.batch_id)),
request_history AS (
  SELECT sr_number, status, created_date, closed_date, last_modified_date, sr_type, sr_short_code, owner_department,
         ward_id, community_area_id, md5(sr_number || '|' || strftime(rt, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         rt AS updated_at, rt AS valid_from,
         lead(rt) OVER (PARTITION BY sr_number ORDER BY f, batch_id) AS valid_to
  FROM seq
  WHERE pos = 1 OR status IS DISTINCT FROM p_status OR closed_date IS DISTINCT FROM p_closed
        OR last_modified_date IS DISTINCT FROM p_lmd)
"""

REQUEST_HISTORY_SQL = warehouse_sql(REQUEST_HISTORY_CTE + "SELECT * FROM request_history")


def reopened_requests_of(history: DataFrame) -> DataFrame:
    """Requests seen open again after being completed or closed."""
    w = Window.partitionBy("sr_number").orderBy("valid_from")
    prev = F.lag(F.struct("status", "closed_date")).over(w)
    v = history.select("sr_number", "status", "valid_from", "valid_to", prev.alias("_p"))
    reopen = ((F.col("status") == "OPEN") & F.col("_p").isNotNull()
              & ((F.col("_p.status") == "COMPLETED") | F.col("_p.closed_date").isNotNull()))
    agg = v.groupBy("sr_number").agg(
        F.count_if(reopen).alias("reopen_count"),
        F.min(F.when(reopen, F.col("valid_from"))).alias("first_reopened_at"),
        F.max(F.when(F.col("valid_to").isNull(), F.struct(F.lit(1).alias("_o"), F.col("status"))))["status"]
        .alias("current_status"))
    return agg.where(F.col("reopen_count") > 0)


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reopened_requests_of(request_history_of(Warehouse.from_dir(spark, data_dir)))


REOPENED_REQUESTS_SQL = warehouse_sql(REQUEST_HISTORY_CTE + """
, v AS (SELECT *, lag(status) OVER w AS ps, lag(closed_date) OVER w AS pc, row_number() OVER w AS pos
        FROM request_history WINDOW w AS (PARTITION BY sr_number ORDER BY valid_from)),
r AS (SELECT *, (status = 'OPEN' AND pos > 1 AND (ps = 'COMPLETED' OR pc IS NOT NULL)) AS reopen FROM v)
SELECT sr_number, count(*) FILTER (WHERE reopen) AS reopen_count, min(valid_from) FILTER (WHERE reopen) AS first_reopened_at,
       max(status) FILTER (WHERE valid_to IS NULL) AS current_status
FROM r GROUP BY sr_number HAVING count(*) FILTER (WHERE reopen) > 0
""")


def status_transitions_of(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("sr_number").orderBy("valid_from")
    v = history.select("sr_number", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                       F.row_number().over(w).alias("_pos"))
    return v.where(F.col("_pos") > 1).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("sr_number").alias("requests"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_transitions_of(request_history_of(Warehouse.from_dir(spark, data_dir)))


STATUS_TRANSITIONS_SQL = warehouse_sql(REQUEST_HISTORY_CTE + """
, v AS (SELECT sr_number, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS pos
        FROM request_history WINDOW w AS (PARTITION BY sr_number ORDER BY valid_from))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT sr_number) AS requests
FROM v WHERE pos > 1 GROUP BY 1, 2
""")


def request_as_of_of(history: DataFrame, as_of: str = AS_OF) -> DataFrame:
    at = F.lit(as_of).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
        .select("sr_number", "status", "closed_date", "last_modified_date", "valid_from")


def request_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_as_of_of(request_history_of(Warehouse.from_dir(spark, data_dir)))


REQUEST_AS_OF_SQL = warehouse_sql(REQUEST_HISTORY_CTE + """
SELECT sr_number, status, closed_date, last_modified_date, valid_from FROM request_history
WHERE valid_from <= TIMESTAMP '2024-07-01 00:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-07-01 00:00:00')
""")
