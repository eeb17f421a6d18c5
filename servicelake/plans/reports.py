"""Operational reports over the current state of requests and the fact.

"Current rows" are each request's current version (``Warehouse.current``).
All reports are grouped aggregates; where a running total or a per-group
ranking is needed it runs over already aggregated rows (per day, per group),
never over raw request rows of one hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from servicelake.functions.dates import ntz_month
from servicelake.functions.numeric import round_half_away
from servicelake.operators.relational import prior_period_join
from servicelake.plans.analyses import NEW_MAP, OLD_MAP, SHIFT_YEARS, ward_volumes
from servicelake.plans.warehouse import Warehouse, warehouse_sql

BACKLOG_FIRST_DAY = "2018-01-01"
BACKLOG_LAST_DAY = "2026-06-30"
STALE_AS_OF = "2026-07-01 00:00:00"
STALE_DAYS = 90
LAT_RANGE = (41.6, 42.1)
LON_RANGE = (-87.95, -87.5)
QUANTILE_ACCURACY = 10000     # percentile_approx rank error about n / accuracy
DISTINCT_RSD = 0.004          # sketch error; a 5% miss on any one group is then a >10-sigma event
HEAVY_SHARE = 0.0015          # reported pairs carry at least this share of addressed requests

_MICROS_PER_DAY = 86_400_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0


def micros_between(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamp_ntz, no time zone involved)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a one-row broadcast)."""
    return df.join(F.broadcast(total), how="cross")


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir)


# ------------------------------------------------------------------ open_backlog_daily

def open_backlog_daily_of(wh: Warehouse, first_day: str = BACKLOG_FIRST_DAY,
                          last_day: str = BACKLOG_LAST_DAY) -> DataFrame:
    """Requests open at each day's end per owning department, with that day's openings and closures.

    Each request adds +1 on its creation day and -1 on its closing day (never before
    its creation day); a running sum per department over days gives the backlog. Days
    without events are filled from a per-department day sequence, so the window runs
    over at most one row per department and day.
    """
    cur = wh.current.select("owner_department", F.to_date("created_date").alias("c"),
                            F.to_date("closed_date").alias("k"))
    close_day = F.greatest(F.col("c"), F.col("k"))
    events = cur.select("owner_department", F.explode(F.array(
        F.struct(F.col("c").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.when(F.col("k").isNotNull(), F.struct(close_day.alias("day"), F.lit(-1).alias("delta"),
                                               F.lit(0).alias("opened"), F.lit(0).alias("closed"))),
        F.when(F.col("k").isNotNull(), F.struct(F.col("k").alias("day"), F.lit(0).alias("delta"),
                                               F.lit(0).alias("opened"), F.lit(1).alias("closed"))),
    )).alias("e")).where(F.col("e").isNotNull()).select("owner_department", "e.*")
    daily = events.groupBy("owner_department", "day").agg(
        F.sum("delta").alias("delta"), F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    spans = daily.groupBy("owner_department").agg(F.min("day").alias("_from"))
    spine = spans.select(F.col("owner_department").alias("_dept"),
                         F.explode(F.sequence(F.least(F.col("_from"), lo), hi)).alias("_day"))
    filled = spine.join(daily, F.col("_dept").eqNullSafe(F.col("owner_department"))
                        & (F.col("_day") == F.col("day")), "left").select(
        F.col("_dept").alias("owner_department"), F.col("_day").alias("day"),
        F.coalesce(F.col("delta"), F.lit(0)).alias("delta"),
        F.coalesce(F.col("opened"), F.lit(0)).alias("opened"),
        F.coalesce(F.col("closed"), F.lit(0)).alias("closed"))
    running = Window.partitionBy("owner_department").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = filled.withColumn("open_requests", F.sum("delta").over(running))
    # events after the last day never reach the spine, so they cannot affect the running sum
    return (out.where(F.col("day").between(lo, hi))
            .where((F.col("open_requests") > 0) | (F.col("opened") > 0) | (F.col("closed") > 0))
            .select("day", "owner_department", F.col("open_requests").cast("long"),
                    F.col("opened").cast("long"), F.col("closed").cast("long")))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_backlog_daily_of(_wh(spark, data_dir))


OPEN_BACKLOG_DAILY_SQL = warehouse_sql("""
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2018-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
depts AS (SELECT DISTINCT owner_department FROM cur),
grid AS (
  SELECT days.day, depts.owner_department,
    (SELECT count(*) FROM cur c WHERE c.owner_department IS NOT DISTINCT FROM depts.owner_department
       AND c.created_date < days.day + INTERVAL 1 DAY
       AND (c.closed_date IS NULL OR c.closed_date >= days.day + INTERVAL 1 DAY)) AS open_requests,
    (SELECT count(*) FROM cur c WHERE c.owner_department IS NOT DISTINCT FROM depts.owner_department
       AND CAST(c.created_date AS DATE) = days.day) AS opened,
    (SELECT count(*) FROM cur c WHERE c.owner_department IS NOT DISTINCT FROM depts.owner_department
       AND CAST(c.closed_date AS DATE) = days.day) AS closed
  FROM days CROSS JOIN depts)
SELECT * FROM grid WHERE open_requests > 0 OR opened > 0 OR closed > 0
""")


# ------------------------------------------------------------------ daily_volume_by_type

def daily_volume_by_type_of(wh: Warehouse) -> DataFrame:
    return (wh.current.groupBy(F.to_date("created_date").alias("day"), "sr_type")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("street_address").alias("distinct_addresses")))


def daily_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_volume_by_type_of(_wh(spark, data_dir))


DAILY_VOLUME_BY_TYPE_SQL = warehouse_sql("""
SELECT CAST(created_date AS DATE) AS day, sr_type, count(*) AS requests,
       count(DISTINCT street_address) AS distinct_addresses
FROM cur GROUP BY 1, 2
""")


# ------------------------------------------------------------------ monthly_ward_volume

def monthly_ward_volume_of(wh: Warehouse) -> DataFrame:
    rows = wh.fact.where(F.col("ward_map_key").isNotNull()).join(
        wh.dim_ward.select("ward_map_key", "ward_id", "map_version"), "ward_map_key")
    return rows.groupBy(ntz_month("created_date").alias("month"), "map_version", "ward_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("closed_date").alias("closed_requests"),
        F.median(F.when(F.col("closed_date").isNotNull(), F.col("resolution_time_days"))).alias("median_resolution_days"))


def monthly_ward_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_ward_volume_of(_wh(spark, data_dir))


MONTHLY_WARD_VOLUME_SQL = warehouse_sql("""
SELECT strftime(f.created_date, '%Y-%m') AS month, w.map_version, w.ward_id, count(*) AS requests,
       count(f.closed_date) AS closed_requests,
       median(CASE WHEN f.closed_date IS NOT NULL THEN f.resolution_time_days END) AS median_resolution_days
FROM fact_requests f JOIN dim_ward w ON w.ward_map_key = f.ward_map_key
GROUP BY 1, 2, 3
""")


# ------------------------------------------------------------------ resolution_stats_by_type

def resolution_stats_by_type_of(wh: Warehouse) -> DataFrame:
    rows = wh.fact.where(F.col("closed_date").isNotNull()).join(
        wh.dim_service_type.select("service_type_key", "sr_type"), "service_type_key")
    return rows.groupBy("sr_type", F.year("created_date").alias("year")).agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.avg("resolution_time_days").alias("mean_days"),
        F.median("resolution_time_days").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY resolution_time_days)").alias("p90_days"),
        F.count_if(F.col("resolution_time_hours") < 0).alias("negative_closures"))


def resolution_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution_stats_by_type_of(_wh(spark, data_dir))


RESOLUTION_STATS_BY_TYPE_SQL = warehouse_sql("""
, r AS (
  SELECT s.sr_type, CAST(year(f.created_date) AS INTEGER) AS year, f.resolution_time_days AS v,
         f.resolution_time_hours AS h,
         row_number() OVER (PARTITION BY s.sr_type, year(f.created_date) ORDER BY f.resolution_time_days) AS pos,
         count(*) OVER (PARTITION BY s.sr_type, year(f.created_date)) AS n
  FROM fact_requests f JOIN dim_service_type s ON s.service_type_key = f.service_type_key
  WHERE f.closed_date IS NOT NULL)
SELECT sr_type, year, count(*) AS closed_requests, avg(v) AS mean_days, median(v) AS median_days,
       max(CASE WHEN pos = CAST(ceil(0.9 * n) AS BIGINT) THEN v END) AS p90_days,
       count(*) FILTER (WHERE h < 0) AS negative_closures
FROM r GROUP BY 1, 2
""")


# ------------------------------------------------------------------ area_resolution_ranking

def area_resolution_ranking_of(wh: Warehouse, top: int = 10) -> DataFrame:
    rows = (wh.fact.where((F.col("status") == "COMPLETED") & F.col("closed_date").isNotNull())
            .join(wh.dim_location.select("location_key", "community_area_id"), "location_key")
            .where(F.col("community_area_id").isNotNull()))
    per_area = rows.groupBy(F.year("created_date").alias("year"), "community_area_id").agg(
        F.count(F.lit(1)).alias("requests"), F.median("resolution_time_days").alias("median_days"))
    w = Window.partitionBy("year").orderBy(F.col("median_days").desc())
    return (per_area.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("year", "community_area_id", F.col("rank").cast("int"), "median_days", "requests"))


def area_resolution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_resolution_ranking_of(_wh(spark, data_dir))


AREA_RESOLUTION_RANKING_SQL = warehouse_sql("""
, a AS (
  SELECT CAST(year(f.created_date) AS INTEGER) AS year, l.community_area_id, count(*) AS requests,
         median(f.resolution_time_days) AS median_days
  FROM fact_requests f JOIN dim_location l ON l.location_key = f.location_key
  WHERE f.status = 'COMPLETED' AND f.closed_date IS NOT NULL AND l.community_area_id IS NOT NULL
  GROUP BY 1, 2)
SELECT year, community_area_id, rank, median_days, requests FROM (
  SELECT *, CAST(1 + (SELECT count(*) FROM a b WHERE b.year = a.year AND b.median_days > a.median_days) AS INTEGER) AS rank
  FROM a) WHERE rank <= 10
""")


# ------------------------------------------------------------------ department_monthly_workload

def department_monthly_workload_of(wh: Warehouse) -> DataFrame:
    cur = wh.current
    days = micros_between("created_date", "closed_date") / F.lit(_MICROS_PER_DAY)
    created = cur.select("owner_department", ntz_month("created_date").alias("month"),
                         F.lit(1).alias("c"), F.lit(0).alias("k"), F.lit(None).cast("double").alias("d"))
    closed = cur.where(F.col("closed_date").isNotNull()).select(
        "owner_department", ntz_month("closed_date").alias("month"),
        F.lit(0).alias("c"), F.lit(1).alias("k"), days.alias("d"))
    return created.unionByName(closed).groupBy("owner_department", "month").agg(
        F.sum("c").cast("long").alias("created_requests"), F.sum("k").cast("long").alias("closed_requests"),
        F.median("d").alias("median_days_to_close"))


def department_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_monthly_workload_of(_wh(spark, data_dir))


DEPARTMENT_MONTHLY_WORKLOAD_SQL = warehouse_sql("""
, ev AS (
  SELECT owner_department, strftime(created_date, '%Y-%m') AS month, 1 AS c, 0 AS k, CAST(NULL AS DOUBLE) AS d FROM cur
  UNION ALL
  SELECT owner_department, strftime(closed_date, '%Y-%m'), 0, 1,
         date_diff('microsecond', created_date, closed_date) / 86400000000.0 FROM cur WHERE closed_date IS NOT NULL)
SELECT owner_department, month, CAST(sum(c) AS BIGINT) AS created_requests, CAST(sum(k) AS BIGINT) AS closed_requests,
       median(d) AS median_days_to_close
FROM ev GROUP BY 1, 2
""")


# ------------------------------------------------------------------ origin_mix_yearly

def origin_mix_yearly_of(wh: Warehouse) -> DataFrame:
    counts = wh.current.groupBy(F.year("created_date").alias("year"), "origin").agg(
        F.count(F.lit(1)).alias("requests"))
    year_total = F.sum("requests").over(Window.partitionBy("year"))
    return counts.withColumn("share", round_half_away(F.col("requests") / year_total, 4))


def origin_mix_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_mix_yearly_of(_wh(spark, data_dir))


ORIGIN_MIX_YEARLY_SQL = warehouse_sql("""
, c AS (SELECT CAST(year(created_date) AS INTEGER) AS year, origin, count(*) AS requests FROM cur GROUP BY 1, 2)
SELECT year, origin, requests,
       round(CAST(requests AS DOUBLE) / sum(requests) OVER (PARTITION BY year) * 10000) / 10000 AS share
FROM c
""")


# ------------------------------------------------------------------ ward_daily_rate_shift

def map_days(wh: Warehouse) -> DataFrame:
    """One row: per old and new map version, the calendar days of the shift years whose
    midnight lies within the version's interval (``days_<version>``)."""
    lo, hi = SHIFT_YEARS
    cal = wh.dim_date.where(F.col("date_year").between(lo, hi))
    bound = lambda name, c: F.max(F.when(F.col("map_version") == name, F.col(c))).alias(f"{c}_{name}")
    bounds = wh.seed.agg(*(bound(name, c) for name in (OLD_MAP, NEW_MAP) for c in ("effective_from", "effective_to")))
    inside = lambda name: F.col("date_day").between(F.col(f"effective_from_{name}"), F.col(f"effective_to_{name}"))
    return attach_total(cal, bounds).agg(*(F.count_if(inside(name)).alias(f"days_{name}") for name in (OLD_MAP, NEW_MAP)))


def ward_daily_rate_shift_of(wh: Warehouse) -> DataFrame:
    vols = attach_total(ward_volumes(wh), map_days(wh))
    old = F.try_divide(F.col("historical_map_volume"), F.col(f"days_{OLD_MAP}"))
    new = F.try_divide(F.col("current_map_volume"), F.col(f"days_{NEW_MAP}"))
    old = F.when(F.col("historical_map_volume") == 0, F.lit(0.0)).otherwise(old)
    new = F.when(F.col("current_map_volume") == 0, F.lit(0.0)).otherwise(new)
    return vols.select("ward_id", round_half_away(old, 4).alias("old_rate"), round_half_away(new, 4).alias("new_rate"),
                       round_half_away(new - old, 4).alias("rate_shift"))


def ward_daily_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_daily_rate_shift_of(_wh(spark, data_dir))


WARD_DAILY_RATE_SHIFT_SQL = warehouse_sql("""
, base AS (
  SELECT w.ward_id, w.map_version
  FROM fact_requests f JOIN dim_date d ON d.date_key = f.created_date_key
  LEFT JOIN dim_ward w ON w.ward_map_key = f.ward_map_key
  WHERE d.date_year BETWEEN 2022 AND 2026),
cnt AS (SELECT ward_id, count(*) FILTER (WHERE map_version = '2015_MAP') AS o,
               count(*) FILTER (WHERE map_version = '2023_MAP') AS n
        FROM base WHERE ward_id IS NOT NULL GROUP BY 1 HAVING o > 0 OR n > 0),
md AS (SELECT
  (SELECT count(*) FROM dim_date d, ward_map_versions v WHERE v.map_version = '2015_MAP' AND d.date_year BETWEEN 2022 AND 2026
     AND d.date_day BETWEEN CAST(v.effective_from AS TIMESTAMP) AND CAST(v.effective_to AS TIMESTAMP)) AS od,
  (SELECT count(*) FROM dim_date d, ward_map_versions v WHERE v.map_version = '2023_MAP' AND d.date_year BETWEEN 2022 AND 2026
     AND d.date_day BETWEEN CAST(v.effective_from AS TIMESTAMP) AND CAST(v.effective_to AS TIMESTAMP)) AS nd)
SELECT ward_id, round(CASE WHEN o = 0 THEN 0 ELSE o / od END * 10000) / 10000 AS old_rate,
       round(CASE WHEN n = 0 THEN 0 ELSE n / nd END * 10000) / 10000 AS new_rate,
       round((CASE WHEN n = 0 THEN 0 ELSE n / nd END - CASE WHEN o = 0 THEN 0 ELSE o / od END) * 10000) / 10000 AS rate_shift
FROM cnt, md
""")


# ------------------------------------------------------------------ area_volume_yoy

def area_volume_yoy_of(wh: Warehouse) -> DataFrame:
    counts = wh.current.groupBy("community_area_id", F.year("created_date").alias("year")).agg(
        F.count(F.lit(1)).alias("requests"))
    both = prior_period_join(counts, ["community_area_id"], "year", ["requests"])
    change = F.col("requests") - F.col("previous_requests")
    return both.select("community_area_id", "year", "requests", "previous_requests", change.alias("change"),
                       round_half_away(F.lit(100.0) * change / F.col("previous_requests"), 2).alias("pct_change"))


def area_volume_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_volume_yoy_of(_wh(spark, data_dir))


AREA_VOLUME_YOY_SQL = warehouse_sql("""
, c AS (SELECT community_area_id, CAST(year(created_date) AS INTEGER) AS year, count(*) AS requests FROM cur GROUP BY 1, 2)
SELECT c.community_area_id, c.year, c.requests, p.requests AS previous_requests, c.requests - p.requests AS change,
       round(100.0 * (c.requests - p.requests) / p.requests * 100) / 100 AS pct_change
FROM c LEFT JOIN c p ON p.community_area_id IS NOT DISTINCT FROM c.community_area_id AND p.year = c.year - 1
""")


# ------------------------------------------------------------------ weekly_hour_profile

def weekly_hour_profile_of(wh: Warehouse) -> DataFrame:
    return wh.current.groupBy("sr_type", (F.dayofweek("created_date") - 1).alias("day_of_week"),
                              F.hour("created_date").alias("hour")).agg(F.count(F.lit(1)).alias("requests"))


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_hour_profile_of(_wh(spark, data_dir))


WEEKLY_HOUR_PROFILE_SQL = warehouse_sql("""
SELECT sr_type, CAST(dayofweek(created_date) AS INTEGER) AS day_of_week, CAST(hour(created_date) AS INTEGER) AS hour,
       count(*) AS requests
FROM cur GROUP BY 1, 2, 3
""")


# ------------------------------------------------------------------ approximate aggregates

def approx_resolution_quantiles_of(wh: Warehouse) -> DataFrame:
    """Sketch-based 50th, 90th and 99th percentiles of resolution days per service type."""
    rows = wh.fact.where(F.col("closed_date").isNotNull()).join(
        wh.dim_service_type.select("service_type_key", "sr_type"), "service_type_key")
    q = F.percentile_approx("resolution_time_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("sr_type").agg(F.count(F.lit(1)).alias("closed_requests"), q.alias("_q")).select(
        "sr_type", "closed_requests", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"),
        F.col("_q")[2].alias("p99_days"))


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_resolution_quantiles_of(_wh(spark, data_dir))


def approx_distinct_addresses_of(wh: Warehouse) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per service type and creation year."""
    rows = wh.current.where(F.col("street_address").isNotNull())
    return rows.groupBy("sr_type", F.year("created_date").alias("year")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("street_address", DISTINCT_RSD).cast("double").alias("distinct_addresses_est"))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_addresses_of(_wh(spark, data_dir))


def approx_top_addresses_of(wh: Warehouse, share: float = HEAVY_SHARE) -> DataFrame:
    """Service-type and address pairs carrying at least ``share`` of all addressed requests.

    Counts are exact (a partially aggregated group-by), which meets any error bound;
    only pairs above the share are kept.
    """
    rows = wh.current.where(F.col("sr_type").isNotNull() & F.col("street_address").isNotNull())
    pairs = rows.groupBy("sr_type", "street_address").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return (attach_total(pairs, total).where(F.col("n") >= F.lit(share) * F.col("_total"))
            .select("sr_type", "street_address", F.col("n").cast("double").alias("est_requests")))


def approx_top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_addresses_of(_wh(spark, data_dir))


# ------------------------------------------------------------------ stale_open_requests

def stale_open_requests_of(wh: Warehouse, as_of: str = STALE_AS_OF, idle_days: int = STALE_DAYS) -> DataFrame:
    at = F.lit(as_of).cast("timestamp_ntz")
    rows = wh.current.where((F.col("status") == "OPEN")
                            & (F.coalesce("last_modified_date", "created_date") < at - F.expr(f"INTERVAL {idle_days} DAYS")))
    days_open = F.floor(F.expr(f"timestampdiff(MICROSECOND, created_date, TIMESTAMP_NTZ '{as_of}')")
                        / F.lit(_MICROS_PER_DAY)).cast("long")
    return rows.select("sr_number", "sr_type", "owner_department", "created_date", "last_modified_date",
                       days_open.alias("days_open"))


def stale_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_open_requests_of(_wh(spark, data_dir))


STALE_OPEN_REQUESTS_SQL = warehouse_sql("""
SELECT sr_number, sr_type, owner_department, created_date, last_modified_date,
       CAST(floor(date_diff('microsecond', created_date, TIMESTAMP '2026-07-01 00:00:00') / 86400000000.0) AS BIGINT) AS days_open
FROM cur WHERE status = 'OPEN' AND coalesce(last_modified_date, created_date) < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY
""")


# ------------------------------------------------------------------ geo_grid_density

def geo_grid_density_of(wh: Warehouse) -> DataFrame:
    inside = (F.col("latitude").between(*LAT_RANGE) & F.col("longitude").between(*LON_RANGE))
    rows = wh.current.where(inside)
    return rows.groupBy(F.floor(F.col("latitude") * 100).cast("int").alias("lat_cell"),
                        F.floor(F.col("longitude") * 100).cast("int").alias("lon_cell"),
                        "sr_type", F.year("created_date").alias("year")).agg(F.count(F.lit(1)).alias("requests"))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_grid_density_of(_wh(spark, data_dir))


GEO_GRID_DENSITY_SQL = warehouse_sql("""
SELECT CAST(floor(latitude * 100) AS INTEGER) AS lat_cell, CAST(floor(longitude * 100) AS INTEGER) AS lon_cell,
       sr_type, CAST(year(created_date) AS INTEGER) AS year, count(*) AS requests
FROM cur WHERE latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -87.95 AND -87.5
GROUP BY 1, 2, 3, 4
""")


# ------------------------------------------------------------------ address_ward_changes

def address_ward_changes_of(wh: Warehouse) -> DataFrame:
    rows = (wh.fact.where(F.col("street_address").isNotNull() & F.col("ward_map_key").isNotNull())
            .join(wh.dim_ward.select("ward_map_key", "ward_id", "map_version"), "ward_map_key"))
    per_ward = rows.groupBy("street_address", "map_version", "ward_id").agg(F.count(F.lit(1)).alias("n"))
    modal = per_ward.groupBy("street_address", "map_version").agg(
        F.max(F.struct(F.col("n"), (-F.col("ward_id")).alias("neg_ward"))).alias("_best"),
        F.sum("n").alias("requests"))
    modal = modal.select("street_address", "map_version", (-F.col("_best.neg_ward")).alias("ward_id"), "requests")
    old = modal.where(F.col("map_version") == OLD_MAP).select(
        "street_address", F.col("ward_id").alias("old_ward_id"), F.col("requests").alias("old_requests"))
    new = modal.where(F.col("map_version") == NEW_MAP).select(
        "street_address", F.col("ward_id").alias("new_ward_id"), F.col("requests").alias("new_requests"))
    return old.join(new, "street_address").select(
        "street_address", "old_ward_id", "new_ward_id", "old_requests", "new_requests",
        (F.col("old_ward_id") != F.col("new_ward_id")).alias("changed"))


def address_ward_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_ward_changes_of(_wh(spark, data_dir))


ADDRESS_WARD_CHANGES_SQL = warehouse_sql("""
, pw AS (
  SELECT f.street_address, w.map_version, w.ward_id, count(*) AS n
  FROM fact_requests f JOIN dim_ward w ON w.ward_map_key = f.ward_map_key
  WHERE f.street_address IS NOT NULL GROUP BY 1, 2, 3),
m AS (
  SELECT street_address, map_version, arg_max(ward_id, n * 1000000 - ward_id) AS ward_id, sum(n) AS requests
  FROM pw GROUP BY 1, 2)
SELECT o.street_address, o.ward_id AS old_ward_id, n.ward_id AS new_ward_id, CAST(o.requests AS BIGINT) AS old_requests,
       CAST(n.requests AS BIGINT) AS new_requests, o.ward_id <> n.ward_id AS changed
FROM m o JOIN m n ON n.street_address = o.street_address AND o.map_version = '2015_MAP' AND n.map_version = '2023_MAP'
""")


# ------------------------------------------------------------------ service_type_catalog

def service_type_catalog_of(wh: Warehouse) -> DataFrame:
    """Cleaned service types with their creation span, volume and raw spellings."""
    from servicelake.functions.casts import to_timestamp
    from servicelake.functions.text import blank_to_null, normalize_text

    rows = wh.raw.select(F.col("sr_type").alias("raw_type"), normalize_text("sr_type").alias("sr_type"),
                         to_timestamp("created_date").alias("created_date"),
                         blank_to_null("sr_number").alias("sr_number")).where(F.col("sr_type").isNotNull())
    return rows.groupBy("sr_type").agg(
        F.min("created_date").alias("first_created"), F.max("created_date").alias("last_created"),
        F.countDistinct("sr_number").alias("requests"), F.countDistinct("raw_type").alias("raw_spellings"))


def service_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_type_catalog_of(_wh(spark, data_dir))


SERVICE_TYPE_CATALOG_SQL = """
SELECT upper(trim(sr_type)) AS sr_type, min(CAST(created_date AS TIMESTAMP)) AS first_created,
       max(CAST(created_date AS TIMESTAMP)) AS last_created, count(DISTINCT nullif(trim(sr_number), '')) AS requests,
       count(DISTINCT sr_type) AS raw_spellings
FROM raw_requests WHERE sr_type IS NOT NULL GROUP BY 1
"""
