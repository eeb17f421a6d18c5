"""Queries built on the short-window repeat rule (see ``operators.repeats``).

Population: fact rows joined to the service-type dimension, with an address.
Groups are (dimension ``sr_type``, ``street_address``), addresses compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.operators.relational import top_k_per_group
from servicelake.operators.repeats import pair_counts, repeat_counts, repeat_flags, repeat_sessions
from servicelake.plans.analyses import REPEAT_WINDOW_DAYS, repeat_population
from servicelake.plans.warehouse import Warehouse

GROUP = ["sr_type", "street_address"]
TOP_ADDRESSES = 10


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir)


def top_repeat_addresses_of(wh: Warehouse, top: int = TOP_ADDRESSES) -> DataFrame:
    per_address = repeat_counts(repeat_population(wh), GROUP, "created_date", REPEAT_WINDOW_DAYS)
    order = [F.col("repeats").desc(), F.col("street_address").asc()]
    ranked = top_k_per_group(per_address, ["sr_type"], order, top, bucket_on=["street_address"])
    return ranked.select("sr_type", F.col("rank").cast("int"), "street_address",
                         F.col("requests").cast("long"), F.col("repeats").cast("long"))


def top_repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_repeat_addresses_of(_wh(spark, data_dir))


def repeat_sessions_of(wh: Warehouse) -> DataFrame:
    return repeat_sessions(repeat_population(wh), GROUP, "created_date", REPEAT_WINDOW_DAYS).select(
        "sr_type", "street_address", "session_start", "session_end", F.col("requests").cast("long"))


def repeat_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_sessions_of(_wh(spark, data_dir))


def repeat_pair_counts_of(wh: Warehouse) -> DataFrame:
    per_address = pair_counts(repeat_population(wh), GROUP, "created_date", REPEAT_WINDOW_DAYS)
    return per_address.groupBy("sr_type").agg(F.sum("requests").cast("long").alias("requests"),
                                              F.sum("pairs").cast("long").alias("pairs"))


def repeat_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_pair_counts_of(_wh(spark, data_dir))


def duplicate_flag_agreement_of(wh: Warehouse) -> DataFrame:
    flags = repeat_flags(repeat_population(wh), GROUP, "created_date", "sr_number", REPEAT_WINDOW_DAYS)
    flag, rep = F.col("is_duplicate"), F.col("is_repeat")
    return flags.groupBy("sr_type").agg(
        F.count_if(flag & rep).alias("both"), F.count_if(flag & ~rep).alias("flag_only"),
        F.count_if(~flag & rep).alias("repeat_only"), F.count_if(~flag & ~rep).alias("neither"))


def duplicate_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_flag_agreement_of(_wh(spark, data_dir))
