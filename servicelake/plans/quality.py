"""The warehouse's declared data checks: 23 rules over raw rows, staging, fact and dimensions.

``quality_report`` counts failures per rule; ``quality_failures`` lists every
staging row failing a row rule, for quarantine. Their counts agree by
construction: both use the rule predicates defined here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.functions.dates import ntz_text
from servicelake.operators.quality import (
    WARN, RowRule, expression, not_null, relationship_failures, row_rule_failures, union_report,
    unique_failures,
)
from servicelake.plans.warehouse import Warehouse, warehouse_sql
from servicelake.session import freeze, scratch_path

LATITUDE = (41.6, 42.1)
LONGITUDE = (-87.95, -87.5)


def staging_row_rules() -> list[RowRule]:
    """Row rules over staging, with the column each one reports."""
    return [
        not_null("sr_number"),
        not_null("status"),
        not_null("community_area_id", WARN),
        expression("closed_date", "closed_after_created", F.col("closed_date") >= F.col("created_date"), WARN),
        expression("latitude", "range", F.col("latitude").between(*LATITUDE)),
        expression("longitude", "range", F.col("longitude").between(*LONGITUDE)),
    ]


def quality_report_of(wh: Warehouse, stg: DataFrame | None = None, fact: DataFrame | None = None,
                      dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Failures per rule with severity and status; relations default to the warehouse's own."""
    stg = wh.stg if stg is None else stg
    fact = wh.fact if fact is None else fact
    dims = dims or {"dim_ward": wh.dim_ward, "dim_service_type": wh.dim_service_type,
                    "dim_location": wh.dim_location, "dim_date": wh.dim_date}
    parts = [
        unique_failures(wh.raw, "raw_requests", "sr_number", WARN),
        row_rule_failures(wh.raw, "raw_requests", [not_null("sr_number")]),
        unique_failures(stg, "stg_requests", "sr_number", WARN),
        row_rule_failures(stg, "stg_requests", staging_row_rules()),
        unique_failures(fact, "fact_requests", "sr_number"),
        row_rule_failures(fact, "fact_requests", [not_null("sr_number")]),
        relationship_failures(fact, "fact_requests", "ward_map_key", dims["dim_ward"], "ward_map_key"),
        relationship_failures(fact, "fact_requests", "service_type_key", dims["dim_service_type"], "service_type_key"),
        relationship_failures(fact, "fact_requests", "location_key", dims["dim_location"], "location_key"),
        relationship_failures(fact, "fact_requests", "created_date_key", dims["dim_date"], "date_key"),
    ]
    for name, key in (("dim_ward", "ward_map_key"), ("dim_service_type", "service_type_key"),
                      ("dim_location", "location_key"), ("dim_date", "date_key")):
        parts.append(unique_failures(dims[name], name, key))
        parts.append(row_rule_failures(dims[name], name, [not_null(key)]))
    return union_report(parts)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over relations built from the tables; the fact, read by seven rules, is
    checkpointed once so the rule branches scan it instead of recomputing it."""
    wh = Warehouse.from_dir(spark, data_dir)
    return quality_report_of(wh, fact=freeze(wh.fact))


def _as_text(c: Column, kind: str) -> Column:
    if kind == "timestamp":
        return ntz_text(c)
    return c.cast("string")


def quality_failures_of(stg: DataFrame) -> DataFrame:
    """Every staging row failing a row rule: rule, batch, landing time, request id and value."""
    rules = staging_row_rules()
    kinds = {"closed_date": "timestamp", "latitude": "double", "longitude": "double"}
    entries = []
    for r in rules:
        col = r.rule.split(":")[0]
        value = F.lit(None).cast("string") if r.rule.endswith(":not_null") else _as_text(F.col(col), kinds[col])
        entries.append(F.when(r.fails, F.struct(F.lit(r.rule).alias("rule"), value.alias("value"))))
    exploded = stg.select("batch_id", "landed_at", "sr_number", F.explode(F.array(*entries)).alias("_f"))
    return exploded.where(F.col("_f").isNotNull()).select(
        F.col("_f.rule").alias("rule"), "batch_id", "landed_at", "sr_number", F.col("_f.value").alias("value"))


def write_quarantine(failures: DataFrame, path: str) -> DataFrame:
    """Write failing rows as a quarantine table in order of their batch and return it.

    Whoever follows up a batch reads only its part of the files, and batches with few failures cost no files of their own."""
    failures.repartitionByRange("batch_id").sortWithinPartitions("batch_id").write.mode("overwrite").parquet(path)
    return failures.sparkSession.read.parquet(path)


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of all stored rows."""
    return write_quarantine(quality_failures_of(Warehouse.from_dir(spark, data_dir).stg), scratch_path(spark, "quarantine"))


_RULES_SQL = """
, rr AS (SELECT * FROM raw_requests),
parts AS (
  SELECT 'raw_requests' AS relation, 'sr_number:unique' AS rule, 'warn' AS severity,
         (SELECT count(*) FROM (SELECT sr_number FROM rr WHERE sr_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'raw_requests', 'sr_number:not_null', 'error', (SELECT count(*) FROM rr WHERE sr_number IS NULL)
  UNION ALL SELECT 'stg_requests', 'sr_number:unique', 'warn',
         (SELECT count(*) FROM (SELECT sr_number FROM stg WHERE sr_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_requests', 'sr_number:not_null', 'error', (SELECT count(*) FROM stg WHERE sr_number IS NULL)
  UNION ALL SELECT 'stg_requests', 'status:not_null', 'error', (SELECT count(*) FROM stg WHERE status IS NULL)
  UNION ALL SELECT 'stg_requests', 'community_area_id:not_null', 'warn', (SELECT count(*) FROM stg WHERE community_area_id IS NULL)
  UNION ALL SELECT 'stg_requests', 'closed_date:closed_after_created', 'warn', (SELECT count(*) FROM stg WHERE closed_date < created_date)
  UNION ALL SELECT 'stg_requests', 'latitude:range', 'error', (SELECT count(*) FROM stg WHERE NOT latitude BETWEEN 41.6 AND 42.1)
  UNION ALL SELECT 'stg_requests', 'longitude:range', 'error', (SELECT count(*) FROM stg WHERE NOT longitude BETWEEN -87.95 AND -87.5)
  UNION ALL SELECT 'fact_requests', 'sr_number:unique', 'error',
         (SELECT count(*) FROM (SELECT sr_number FROM fact_requests WHERE sr_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_requests', 'sr_number:not_null', 'error', (SELECT count(*) FROM fact_requests WHERE sr_number IS NULL)
  UNION ALL SELECT 'fact_requests', 'ward_map_key:relationship', 'error',
         (SELECT count(*) FROM fact_requests f WHERE ward_map_key IS NOT NULL AND ward_map_key NOT IN (SELECT ward_map_key FROM dim_ward WHERE ward_map_key IS NOT NULL))
  UNION ALL SELECT 'fact_requests', 'service_type_key:relationship', 'error',
         (SELECT count(*) FROM fact_requests f WHERE service_type_key IS NOT NULL AND service_type_key NOT IN (SELECT service_type_key FROM dim_service_type WHERE service_type_key IS NOT NULL))
  UNION ALL SELECT 'fact_requests', 'location_key:relationship', 'error',
         (SELECT count(*) FROM fact_requests f WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location WHERE location_key IS NOT NULL))
  UNION ALL SELECT 'fact_requests', 'created_date_key:relationship', 'error',
         (SELECT count(*) FROM fact_requests f WHERE created_date_key IS NOT NULL AND created_date_key NOT IN (SELECT date_key FROM dim_date))
  UNION ALL SELECT 'dim_ward', 'ward_map_key:unique', 'error', (SELECT count(*) FROM (SELECT ward_map_key FROM dim_ward WHERE ward_map_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_ward', 'ward_map_key:not_null', 'error', (SELECT count(*) FROM dim_ward WHERE ward_map_key IS NULL)
  UNION ALL SELECT 'dim_service_type', 'service_type_key:unique', 'error', (SELECT count(*) FROM (SELECT service_type_key FROM dim_service_type GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_service_type', 'service_type_key:not_null', 'error', (SELECT count(*) FROM dim_service_type WHERE service_type_key IS NULL)
  UNION ALL SELECT 'dim_location', 'location_key:unique', 'error', (SELECT count(*) FROM (SELECT location_key FROM dim_location GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_location', 'location_key:not_null', 'error', (SELECT count(*) FROM dim_location WHERE location_key IS NULL)
  UNION ALL SELECT 'dim_date', 'date_key:unique', 'error', (SELECT count(*) FROM (SELECT date_key FROM dim_date GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'date_key:not_null', 'error', (SELECT count(*) FROM dim_date WHERE date_key IS NULL))
"""

QUALITY_REPORT_SQL = warehouse_sql(_RULES_SQL + """
SELECT relation, rule, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM parts
""")

QUALITY_FAILURES_SQL = warehouse_sql("""
SELECT 'sr_number:not_null' AS rule, batch_id, landed_at, sr_number, CAST(NULL AS VARCHAR) AS value FROM stg WHERE sr_number IS NULL
UNION ALL SELECT 'status:not_null', batch_id, landed_at, sr_number, NULL FROM stg WHERE status IS NULL
UNION ALL SELECT 'community_area_id:not_null', batch_id, landed_at, sr_number, NULL FROM stg WHERE community_area_id IS NULL
UNION ALL SELECT 'closed_date:closed_after_created', batch_id, landed_at, sr_number, strftime(closed_date, '%Y-%m-%d %H:%M:%S')
  FROM stg WHERE closed_date < created_date
UNION ALL SELECT 'latitude:range', batch_id, landed_at, sr_number, CAST(latitude AS VARCHAR) FROM stg WHERE NOT latitude BETWEEN 41.6 AND 42.1
UNION ALL SELECT 'longitude:range', batch_id, landed_at, sr_number, CAST(longitude AS VARCHAR) FROM stg WHERE NOT longitude BETWEEN -87.95 AND -87.5
""")
