"""All requests published in pages by creation time, for clients that fetch them page by page."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.operators.numbering import asc_nulls_last, number_rows
from servicelake.plans.warehouse import Warehouse
from servicelake.session import scratch_path, write_table

PAGE_ROWS = 50_000


@dataclass
class Pages:
    """Published pages: a folder per page, and an index with one row per page."""

    rows: DataFrame
    index: DataFrame

    def page(self, number: int) -> DataFrame:
        """One page in order; only its own files are read."""
        return self.rows.where(F.col("page_no") == number).orderBy("page_row")


def publish_pages(requests: DataFrame, out_dir: str, page_rows: int = PAGE_ROWS) -> Pages:
    """Write ``requests`` below ``out_dir`` in pages of ``page_rows``, ordered by ``created_date``, then ``sr_number``.

    Rows are range-partitioned by that order and numbered in place, so each task writes pages that follow each other
    and only pages on a border are written by two."""
    out, columns = out_dir.rstrip("/"), requests.columns
    place = F.col("_place") - 1
    numbered = number_rows(requests, asc_nulls_last(["created_date", "sr_number"]), "_place").select(
        (place / page_rows).cast("int").alias("page_no"), (place % page_rows + 1).cast("int").alias("page_row"), *columns)
    numbered.write.mode("overwrite").partitionBy("page_no").parquet(f"{out}/pages")
    rows = requests.sparkSession.read.schema(numbered.schema).parquet(f"{out}/pages").select(numbered.columns)
    index = rows.groupBy("page_no").agg(F.count(F.lit(1)).alias("row_count"), F.min("created_date").alias("first_created_date"),
                                        F.max("created_date").alias("last_created_date"))
    return Pages(rows, write_table(index, f"{out}/index", "overwrite"))


def paged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages of the whole fact."""
    return publish_pages(Warehouse.from_dir(spark, data_dir).fact, scratch_path(spark, "paged-export")).rows
