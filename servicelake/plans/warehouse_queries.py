"""Warehouse relations as queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.plans.staging import stage_requests as _stage
from servicelake.plans.warehouse import Warehouse
from servicelake.sources.tables import read_raw


def stage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row cleaned and typed."""
    return _stage(read_raw(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.from_dir(spark, data_dir).dim_location


def dim_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.from_dir(spark, data_dir).dim_service_type


def ward_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.from_dir(spark, data_dir).ward_history


def dim_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.from_dir(spark, data_dir).dim_ward


def fact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.from_dir(spark, data_dir).fact


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar, with the requests created and closed on each of its days; days without any have 0."""
    wh = Warehouse.from_dir(spark, data_dir)
    keys = wh.fact.select(F.explode(F.array(F.struct(F.col("created_date_key").alias("date_key"), F.lit(1).alias("created"), F.lit(0).alias("closed")),
                                            F.struct(F.col("closed_date_key").alias("date_key"), F.lit(0).alias("created"), F.lit(1).alias("closed")))).alias("d"))
    days = keys.select("d.*").groupBy("date_key").agg(F.sum("created").alias("created"), F.sum("closed").alias("closed"))
    return wh.dim_date.join(days, "date_key", "left").na.fill(0, ["created", "closed"])
