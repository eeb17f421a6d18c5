"""Request families: requests linked through parent request ids, following chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.operators.graph import connected_components
from servicelake.plans.warehouse import Warehouse, warehouse_sql
from servicelake.session import scratch_path, write_table


def linked_requests(wh: Warehouse) -> DataFrame:
    """What families need of the current rows, stored: the search for families reads it several times."""
    current = wh.current.select("sr_number", "parent_sr_number", "created_date", "closed_date", "status")
    return write_table(current, scratch_path(wh.spark, "linked-requests"))


def family_members(cur: DataFrame) -> DataFrame:
    """Every vertex of a component with at least two vertices: ``sr_number, family_id, family_size, in_data``."""
    edges = cur.where(F.col("parent_sr_number").isNotNull() & (F.col("parent_sr_number") != F.col("sr_number"))) \
        .select(F.col("sr_number").alias("src"), F.col("parent_sr_number").alias("dst"))
    vertices = edges.select(F.col("src").alias("v")).unionByName(edges.select(F.col("dst").alias("v")))
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    known = cur.select(F.col("sr_number").alias("v"), F.lit(True).alias("in_data"))
    return (comp.join(sizes, "component").where(F.col("family_size") >= 2)
            .join(known, "v", "left")
            .select(F.col("v").alias("sr_number"), F.col("component").alias("family_id"), "family_size",
                    F.coalesce(F.col("in_data"), F.lit(False)).alias("in_data")))


def request_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_members(linked_requests(Warehouse.from_dir(spark, data_dir)))


def family_rollup_of(wh: Warehouse) -> DataFrame:
    cur = linked_requests(wh)
    rows = family_members(cur).join(cur, "sr_number", "left")
    inside = F.col("in_data")
    return rows.groupBy("family_id").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(inside).alias("members_in_data"),
        F.min(F.when(inside, F.col("created_date"))).alias("first_created"),
        F.max(F.when(inside, F.col("created_date"))).alias("last_created"),
        F.max(F.when(inside, F.col("closed_date"))).alias("last_closed"),
        F.count_if(inside & (F.col("status") == "OPEN")).alias("open_members"))


def family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_rollup_of(Warehouse.from_dir(spark, data_dir))


FAMILY_CTES = """
, e AS (SELECT sr_number AS a, parent_sr_number AS b FROM cur WHERE parent_sr_number IS NOT NULL AND parent_sr_number <> sr_number),
ue AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
vx AS (SELECT a AS v FROM ue UNION SELECT b FROM ue),
reach AS (SELECT v, v AS r FROM vx),
members AS (
  WITH RECURSIVE walk(v, r) AS (SELECT v, v FROM vx UNION SELECT ue.b, walk.r FROM walk JOIN ue ON ue.a = walk.v)
  SELECT v, min(r) AS family_id FROM walk GROUP BY v),
fam AS (
  SELECT m.v AS sr_number, m.family_id, count(*) OVER (PARTITION BY m.family_id) AS family_size,
         m.v IN (SELECT sr_number FROM cur) AS in_data
  FROM members m)
"""

REQUEST_FAMILIES_SQL = warehouse_sql(FAMILY_CTES + "SELECT * FROM fam WHERE family_size >= 2")

FAMILY_ROLLUP_SQL = warehouse_sql(FAMILY_CTES + """
SELECT f.family_id, count(*) AS members, count(*) FILTER (WHERE f.in_data) AS members_in_data,
       min(c.created_date) AS first_created, max(c.created_date) AS last_created, max(c.closed_date) AS last_closed,
       count(*) FILTER (WHERE c.status = 'OPEN') AS open_members
FROM fam f LEFT JOIN cur c ON c.sr_number = f.sr_number WHERE f.family_size >= 2 GROUP BY f.family_id
""")
