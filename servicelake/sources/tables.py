"""Readers for the warehouse's stored inputs.

Every reader takes the folder that holds the tables, so the same jobs run
over any copy of them. Parquet scans keep filter and column pushdown: callers
select and filter lazily and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.functions.casts import to_timestamp
from servicelake.schema import RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only raw request table, aligned by name to the declared all-text schema."""
    df = read_table(spark, data_dir, "raw_requests")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ward-map seed with its interval bounds typed as timestamps."""
    return type_seed(read_table(spark, data_dir, "ward_map_versions"))


def type_seed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("map_version"),
        to_timestamp("effective_from", "effective_from").alias("effective_from"),
        to_timestamp("effective_to", "effective_to").alias("effective_to"))
