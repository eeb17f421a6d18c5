"""Likely duplicate reports by place: requests of one type close to an earlier one.

Requests meet in grid cells some hundred metres wide and in slots of a few days. An earlier request is also put into
the cells and slots that it reaches across a border, so every pair of neighbours meets exactly once. Cells with very
many requests are split: their requests are dealt into blocks, each of which meets all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.plans.quality import LATITUDE, LONGITUDE
from servicelake.plans.warehouse import Warehouse
from servicelake.session import scratch_path, write_table

METRES = 100
DAYS = 3
EARTH = 6_371_000        # metres from the centre
CELL = 0.005             # degrees, at least twice as far as a neighbour can lie
BUSY = 5_000             # requests of a cell and slot that one block holds
# degrees that METRES span, with room for rounding: of latitude, and of longitude where the meridians lie closest
LAT_REACH, LON_REACH = 0.00091, 0.00125


def distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres (haversine, which is exact for short ways too)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    return 2 * EARTH * F.asin(F.sqrt(half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)))


def nearby_repeats_of(requests: DataFrame, busy: int = BUSY) -> DataFrame:
    """``requests(sr_number, sr_type, created_date, latitude, longitude, street_address)`` with an earlier neighbour.

    A neighbour has the same type, was created before (ties go by ``sr_number``) and at most ``DAYS`` midnights ago, and lies
    at most ``METRES`` away. ``neighbours`` counts all of a request, ``other_address`` those whose address is written
    differently. Requests without a type or a position within the city take no part."""
    spark = requests.sparkSession
    inside = F.col("latitude").between(*LATITUDE) & F.col("longitude").between(*LONGITUDE) & F.col("sr_type").isNotNull()
    day = F.unix_date(F.col("created_date").cast("date"))
    rows = write_table(requests.where(inside).select("sr_number", "sr_type", "created_date", "latitude", "longitude", "street_address", day.alias("day")),
                       scratch_path(spark, "located-requests"))
    cell = lambda c, by=0.0: F.floor((F.col(c) + by) / CELL)
    slot = lambda by=0: F.floor((F.col("day") + by) / (DAYS + 1))
    place = ["sr_type", "cell_y", "cell_x", "slot"]
    later = rows.select("*", cell("latitude").alias("cell_y"), cell("longitude").alias("cell_x"), slot().alias("slot"))
    # few cells are busy, at most one in `busy` requests
    crowded = write_table(later.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / busy).alias("blocks")).where("blocks > 1"), scratch_path(spark, "busy-cells"))
    split = lambda df: df.join(crowded, place, "left").na.fill(1, ["blocks"])
    later = split(later).withColumn("block", F.pmod(F.xxhash64("sr_number"), "blocks")).drop("blocks")
    reached = lambda low, high: F.explode(F.array_distinct(F.array(low, high)))
    earlier = (rows.withColumn("cell_y", reached(cell("latitude", -LAT_REACH), cell("latitude", LAT_REACH)))
               .withColumn("cell_x", reached(cell("longitude", -LON_REACH), cell("longitude", LON_REACH)))
               .withColumn("slot", reached(slot(), slot(DAYS))))
    earlier = split(earlier).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    a, b = later.alias("a"), earlier.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*place, "block"]]
    before = F.struct("b.created_date", "b.sr_number") < F.struct("a.created_date", "a.sr_number")
    near = ((F.abs(F.col("a.latitude") - F.col("b.latitude")) <= LAT_REACH) & (F.abs(F.col("a.longitude") - F.col("b.longitude")) <= LON_REACH)
            & (distance(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")) <= METRES))
    met = a.join(b, [*same, before, F.col("a.day") - F.col("b.day") <= DAYS, near])
    return met.groupBy("a.sr_number", "a.sr_type", "a.created_date").agg(
        F.count(F.lit(1)).alias("neighbours"), F.count_if(~F.col("a.street_address").eqNullSafe(F.col("b.street_address"))).alias("other_address"))


def nearby_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current requests that repeat one near by within three days."""
    return nearby_repeats_of(Warehouse.from_dir(spark, data_dir).current)
