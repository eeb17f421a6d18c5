"""How requests develop: closing curves, volumes per ward across map changes and weekly forecasts.

Requests are counted per group and day or week first; running totals and averages then go over
those counts, so a busy type, address or department costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from servicelake.functions.dates import day_boundary_diff
from servicelake.plans.analyses import OLD_MAP
from servicelake.plans.reports import address_ward_changes_of
from servicelake.plans.warehouse import Warehouse

CURVE_AS_OF = "2026-07-01 00:00:00"
FORECAST_WEEKS = ("2025-01-06", "2026-06-22")  # first and last Monday forecast
HISTORY_DAYS = 735          # weeks before the first forecast that it can learn from
SPANS = (1, 2, 4, 8, 13, 26)  # numbers of past weeks whose mean may serve as the forecast
JUDGED_WEEKS = 52           # past weeks over which the spans compete


# ------------------------------------------------------------------ time_to_close_curve

def time_to_close_curve_of(current: DataFrame, as_of: str = CURVE_AS_OF) -> DataFrame:
    """Product-limit estimate of the share of requests still open, per service type and number of days.

    Requests not closed by ``as_of`` count as at risk up to then. Those closed before they were created are left out."""
    until = F.coalesce("closed_date", F.lit(as_of).cast("timestamp_ntz"))
    per_day = (current.select("sr_type", "closed_date", day_boundary_diff("created_date", until).alias("days"))
               .where("days >= 0").groupBy("sr_type", "days")
               .agg(F.count(F.lit(1)).alias("requests"), F.count("closed_date").alias("closed")))
    longest_first = Window.partitionBy("sr_type").orderBy(F.desc("days"))
    steps = per_day.withColumn("at_risk", F.sum("requests").over(longest_first)).where("closed > 0")
    return steps.select("sr_type", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(
        Window.partitionBy("sr_type").orderBy("days")).alias("open_share"))


def time_to_close_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_close_curve_of(Warehouse.from_dir(spark, data_dir).current)


# ------------------------------------------------------------------ restated_ward_volume

def restated_ward_volume_of(wh: Warehouse) -> DataFrame:
    """Requests per ward and year, those of the old map counted in the ward where their address lies on the new one.

    An address without requests under both maps cannot be restated; its requests stay in their ward as ``unmapped``."""
    counts = (wh.fact.join(wh.dim_ward.select("ward_map_key", "ward_id", "map_version"), "ward_map_key")
              .groupBy("street_address", "map_version", "ward_id", F.year("created_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("n")))
    moves = address_ward_changes_of(wh).select("street_address", "new_ward_id")
    old = F.col("map_version") == OLD_MAP
    restated = counts.join(moves, "street_address", "left").select(
        F.when(old, F.coalesce("new_ward_id", "ward_id")).otherwise(F.col("ward_id")).alias("restated"),
        "ward_id", "year", "n", (old & F.col("new_ward_id").isNull()).alias("unmapped"))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return restated.groupBy("restated", "year").agg(
        F.sum("n").alias("requests"), total(F.col("ward_id") != F.col("restated")).alias("moved_in"), total(F.col("unmapped")).alias("unmapped")
    ).withColumnRenamed("restated", "ward_id")


def restated_ward_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_ward_volume_of(Warehouse.from_dir(spark, data_dir))


# ------------------------------------------------------------------ volume_forecast

def volume_forecast_of(current: DataFrame, weeks: tuple[str, str] = FORECAST_WEEKS) -> DataFrame:
    """Each department's requests per week, and what the weeks before let expect.

    The forecast is the mean of the last few weeks; how many is learned anew for each department and week,
    as the number that would have forecast the past year best."""
    first, last = (F.lit(w).cast("date") for w in weeks)
    monday = F.date_sub(F.next_day(F.col("created_date").cast("date"), "Mon"), 7)
    counts = (current.where("created_date IS NOT NULL").groupBy("owner_department", monday.alias("week"))
              .agg(F.count(F.lit(1)).alias("n")))
    by_week = counts.groupBy("owner_department").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("known"), F.min("week").alias("since")).where(F.col("since") < first)
    series = by_week.select("owner_department", "known", F.explode(
        F.sequence(F.date_sub(first, HISTORY_DAYS), last, F.expr("INTERVAL 7 DAYS"))).alias("week_start")).select(
        "owner_department", "week_start", F.coalesce(F.try_element_at("known", F.col("week_start")), F.lit(0)).alias("n"))
    past = lambda rows: Window.partitionBy("owner_department").orderBy("week_start").rowsBetween(-rows, -1)
    means = series.select("*", *(F.avg("n").over(past(s)).alias(f"mean_{s}") for s in SPANS))
    judged = means.select("*", *(F.avg(F.abs(F.col("n") - F.col(f"mean_{s}"))).over(past(JUDGED_WEEKS)).alias(f"error_{s}") for s in SPANS))
    best = F.array_min(F.array(*(F.struct(F.col(f"error_{s}").alias("error"), F.col(f"mean_{s}").alias("mean")) for s in SPANS)))
    return judged.where(F.col("week_start") >= first).select(
        "owner_department", "week_start", F.col("n").alias("actual_requests"), best["mean"].alias("predicted_requests"))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_forecast_of(Warehouse.from_dir(spark, data_dir).current)
