"""The endpoint's JSON records: scan into raw text columns, quarantine, key drift.

Payloads are parsed once into a ``map<string,string>``: a payload that is not a
valid JSON object parses to NULL, JSON null values stay NULL, and a nested
object (``location``) keeps its JSON text. Everything runs as built-in
expressions over the feed table, partitioned like the feed itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.functions.text import trim_spaces
from servicelake.schema import RAW_COLUMNS
from servicelake.sources.tables import read_table


def parsed(payload: Column | str = "payload") -> Column:
    """The payload as a map of top-level keys to value text; NULL when it is not one valid JSON object.

    The parser stops after the first value it has read, so the payload is read as a member of an object that
    goes on behind it: anything after the payload's closing brace then makes the whole invalid."""
    p = F.col(payload) if isinstance(payload, str) else payload
    whole = F.from_json(F.concat(F.lit('{"record":'), p, F.lit(',"complete":1}')), "record map<string,string>, complete int",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(whole["complete"] == 1, whole["record"])


def records_from_map(m: Column) -> list[Column]:
    return [m[c].alias(c) for c in RAW_COLUMNS]


def json_records_scan_of(feed: DataFrame) -> DataFrame:
    """One row per record whose payload is a JSON object: ``record_id`` and the 39 raw columns."""
    rows = feed.select("record_id", parsed().alias("_m")).where(F.col("_m").isNotNull())
    return rows.select("record_id", *records_from_map(F.col("_m")))


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_records_scan_of(read_table(spark, data_dir, "api_feed"))


def quarantine_reason() -> Column:
    """First failing reason for a record (NULL when it can be landed); needs column ``_m``."""
    m = F.col("_m")
    sr, created = m["sr_number"], m["created_date"]
    return (F.when(m.isNull(), "invalid_json")
            .when(sr.isNull() | (trim_spaces(sr) == ""), "missing_sr_number")
            .when(created.isNull(), "missing_created_date")
            .when(created.try_cast("timestamp_ntz").isNull(), "bad_created_date"))


def feed_quarantine_of(feed: DataFrame) -> DataFrame:
    """Records that cannot be landed, with the first failing reason."""
    rows = feed.select("record_id", parsed().alias("_m")).select("record_id", quarantine_reason().alias("reason"))
    return rows.where(F.col("reason").isNotNull())


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quarantine_of(read_table(spark, data_dir, "api_feed"))


def schema_drift_report_of(feed: DataFrame) -> DataFrame:
    """Per key name (declared or seen): records carrying it with a non-NULL value, and whether declared."""
    entries = (feed.select(F.explode(parsed()).alias("key_name", "value")))
    seen = entries.groupBy("key_name").agg(F.count("value").alias("records_with_key"))
    declared = feed.sparkSession.createDataFrame([(c,) for c in RAW_COLUMNS], "key_name string")
    return (declared.withColumn("declared", F.lit(True))
            .join(seen, "key_name", "full")
            .select("key_name", F.coalesce("records_with_key", F.lit(0)).cast("long").alias("records_with_key"),
                    F.coalesce("declared", F.lit(False)).alias("declared")))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_drift_report_of(read_table(spark, data_dir, "api_feed"))


JSON_RECORDS_SCAN_SQL = ("SELECT record_id, "
                         + ", ".join(f"CASE WHEN json_type(payload, '$.{c}') = 'OBJECT' "
                                     f"THEN CAST(json_extract(payload, '$.{c}') AS VARCHAR) "
                                     f"ELSE json_extract_string(payload, '$.{c}') END AS {c}" for c in RAW_COLUMNS)
                         + " FROM api_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'")

FEED_QUARANTINE_SQL = """
SELECT record_id, reason FROM (
  SELECT record_id, CASE
    WHEN NOT (json_valid(payload) AND json_type(payload) = 'OBJECT') THEN 'invalid_json'
    WHEN json_extract_string(payload, '$.sr_number') IS NULL OR trim(json_extract_string(payload, '$.sr_number')) = '' THEN 'missing_sr_number'
    WHEN json_extract_string(payload, '$.created_date') IS NULL THEN 'missing_created_date'
    WHEN TRY_CAST(json_extract_string(payload, '$.created_date') AS TIMESTAMP) IS NULL THEN 'bad_created_date'
  END AS reason FROM api_feed) WHERE reason IS NOT NULL
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH v AS (SELECT payload FROM api_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
k AS (SELECT unnest(json_keys(payload)) AS key_name, payload FROM v),
seen AS (SELECT key_name, count(*) FILTER (WHERE json_type(payload, '$."' || key_name || '"') <> 'NULL') AS n
         FROM k GROUP BY 1),
declared AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in RAW_COLUMNS) + """]) AS key_name)
SELECT coalesce(d.key_name, s.key_name) AS key_name, coalesce(s.n, 0) AS records_with_key, d.key_name IS NOT NULL AS declared
FROM declared d FULL OUTER JOIN seen s ON s.key_name = d.key_name
"""
