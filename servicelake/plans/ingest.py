"""Reports on the landed raw table: batches, repeats, late arrivals, column profile, gate."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from servicelake.functions.casts import to_timestamp
from servicelake.functions.text import blank_to_null, trim_spaces
from servicelake.schema import RAW_COLUMNS, RAW_SCHEMA
from servicelake.sources.tables import read_raw

ALL_RAW = [f.name for f in RAW_SCHEMA.fields]
API_PREFIX = "api_"


# ------------------------------------------------------------------ batch_manifest

def batch_manifest_of(raw: DataFrame) -> DataFrame:
    """Per landed batch: rows, distinct requests, newest creation time and landing window."""
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(blank_to_null("sr_number")).alias("distinct_requests"),
        F.max(to_timestamp("created_date")).alias("max_created_date"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_manifest_of(read_raw(spark, data_dir))


BATCH_MANIFEST_SQL = """
SELECT batch_id, count(*) AS row_count, count(DISTINCT nullif(trim(sr_number), '')) AS distinct_requests,
       max(CAST(created_date AS TIMESTAMP)) AS max_created_date, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM raw_requests GROUP BY batch_id
"""


# ------------------------------------------------------------------ ingest_gate

GATE_PASS = "pass"


def ingest_gate_of(raw: DataFrame | None, spark: SparkSession) -> DataFrame:
    """One row: ``row_count``, ``null_keys`` (NULL ``sr_number`` as stored) and ``status``."""
    if raw is None:
        return spark.createDataFrame([(None, None, "fail_missing")],
                                     "row_count bigint, null_keys bigint, status string")
    counts = raw.agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_if(F.col("sr_number").isNull()).alias("null_keys"))
    status = (F.when(F.col("row_count") == 0, "fail_empty")
              .when(F.col("null_keys") > 0, "fail_null_key").otherwise(GATE_PASS))
    return counts.select("row_count", "null_keys", status.alias("status"))


def read_raw_or_none(spark: SparkSession, data_dir: str) -> DataFrame | None:
    try:
        return read_raw(spark, data_dir)
    except AnalysisException:
        return None


def ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_gate_of(read_raw_or_none(spark, data_dir), spark)


class IngestGateError(RuntimeError):
    """The raw table is missing, empty or has a NULL request id."""


def enforce_gate(gate: DataFrame) -> dict:
    """Evaluate the one-row gate and raise ``IngestGateError`` unless it passes."""
    row = gate.first().asDict()
    if row["status"] != GATE_PASS:
        raise IngestGateError(f"ingest gate failed: {row}")
    return row


INGEST_GATE_SQL = """
SELECT count(*) AS row_count, count(*) FILTER (WHERE sr_number IS NULL) AS null_keys,
       CASE WHEN count(*) = 0 THEN 'fail_empty' WHEN count(*) FILTER (WHERE sr_number IS NULL) > 0
            THEN 'fail_null_key' ELSE 'pass' END AS status
FROM raw_requests
"""


# ------------------------------------------------------------------ raw_dedup / replayed_rows

def raw_dedup_of(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row over all 41 columns (NULL equal to NULL)."""
    return raw.select(*ALL_RAW).distinct()


def raw_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_dedup_of(read_raw(spark, data_dir))


RAW_DEDUP_SQL = "SELECT DISTINCT * FROM raw_requests"


def replayed_rows_of(raw: DataFrame) -> DataFrame:
    """Batches holding exact repeated rows: rows, distinct rows, repeats, whole-batch reload."""
    copies = raw.groupBy(*ALL_RAW).agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = copies.groupBy("batch_id").agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("_max"), F.min("_copies").alias("_min"))
    return per_batch.where(F.col("_max") > 1).select(
        "batch_id", F.col("row_count").cast("long"), "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        (F.col("_min") >= 2).alias("whole_batch_repeated"))


def replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return replayed_rows_of(read_raw(spark, data_dir))


REPLAYED_ROWS_SQL = """
WITH c AS (SELECT batch_id, count(*) AS copies FROM raw_requests GROUP BY """ + ", ".join(ALL_RAW) + """)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, min(copies) >= 2 AS whole_batch_repeated
FROM c GROUP BY batch_id HAVING max(copies) > 1
"""


# ------------------------------------------------------------------ late_arrivals

def late_arrivals_of(raw: DataFrame, prefix: str = API_PREFIX) -> DataFrame:
    """Per daily extract: rows created no later than the mark reached by earlier extracts."""
    rows = raw.where(F.col("batch_id").startswith(prefix)).select(
        "batch_id", "landed_at", to_timestamp("created_date").alias("created_ts"))
    per_batch = rows.groupBy("batch_id").agg(F.min("landed_at").alias("_first"), F.max("created_ts").alias("_max"))
    # one row per batch: the running maximum runs over the batch list, not over request rows
    earlier = Window.orderBy("_first", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_id", F.max("_max").over(earlier).alias("_prior_mark"))
    late = F.col("created_ts") <= F.col("_prior_mark")
    delay = F.floor(F.expr("timestampdiff(MICROSECOND, created_ts, landed_at)") / F.lit(3_600_000_000.0))
    return rows.join(marks, "batch_id").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"),
        F.max(F.when(late, delay)).cast("long").alias("max_delay_hours"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_of(read_raw(spark, data_dir))


LATE_ARRIVALS_SQL = """
WITH r AS (SELECT batch_id, landed_at, CAST(created_date AS TIMESTAMP) AS c FROM raw_requests WHERE batch_id LIKE 'api\\_%' ESCAPE '\\'),
b AS (SELECT batch_id, min(landed_at) AS f, max(c) AS m FROM r GROUP BY 1),
p AS (SELECT batch_id, max(m) OVER (ORDER BY f, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM b)
SELECT r.batch_id, count(*) AS row_count, count(*) FILTER (WHERE r.c <= p.pm) AS late_rows,
       CAST(max(CASE WHEN r.c <= p.pm THEN floor(date_diff('microsecond', r.c, r.landed_at) / 3600000000.0) END) AS BIGINT) AS max_delay_hours
FROM r JOIN p ON p.batch_id = r.batch_id GROUP BY r.batch_id
"""


# ------------------------------------------------------------------ data_profile

def data_profile_of(raw: DataFrame) -> DataFrame:
    """Per source column: NULLs, blanks, distinct values and longest value."""
    return reduce(DataFrame.unionByName, [column_profile(raw, c) for c in RAW_COLUMNS])


def column_profile(raw: DataFrame, column: str) -> DataFrame:
    """The profile of one column, or no row if ``raw`` has none.

    Rows are aggregated per distinct value first, so each is shuffled once per map task however often it
    repeats; the totals then run over those groups. A task holds values of this column only."""
    per_value = raw.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col("value")
    return per_value.groupBy(F.lit(column).alias("column_name")).agg(
        F.sum(F.when(v.isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(v.isNotNull() & (trim_spaces(v) == ""), F.col("_n")).otherwise(0)).cast("long").alias("blank_count"),
        F.count(v).alias("distinct_count"),
        F.max(F.char_length(v)).cast("int").alias("max_length"))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_profile_of(read_raw(spark, data_dir))


DATA_PROFILE_SQL = """
WITH l AS (SELECT column_name, value FROM raw_requests
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (""" + ", ".join(RAW_COLUMNS) + """)))
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value) = '') AS blank_count,
       count(DISTINCT value) AS distinct_count, CAST(max(length(value)) AS INTEGER) AS max_length
FROM l GROUP BY column_name
"""
