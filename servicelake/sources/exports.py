"""Export files read by path: bulk CSV files as numbered lines, and Parquet files, both as raw text rows.

A path names one export. It may be a folder of parts, whose lines follow each other in order of the parts' names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from servicelake.schema import RAW_COLUMNS
from servicelake.session import scratch_path, write_table
from servicelake.sources.csv_lines import csv_tolerant_scan_of


def export_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def read_csv_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(file_name, line_no, line)`` of text files; line 1 is a file's header.

    Large files are read by many tasks, each of which only knows where its part begins. The lines are stored with
    their place in their part, and the parts' line counts, one row per part, give the number of lines before each."""
    parts = [spark.read.text(path, lineSep="\n").select(
        F.lit(export_name(path)).alias("file_name"), F.struct("_metadata.file_path", "_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.regexp_replace("value", "\r$", "").alias("line")) for path in paths]
    lines = write_table(reduce(DataFrame.unionByName, parts), scratch_path(spark, "export-lines"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (lines.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("file_name", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("start")))
    return lines.join(starts, ["file_name", "part"]).select("file_name", (F.col("place") + F.col("start")).alias("line_no"), "line")


def read_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every row of the exports as ``(batch_id, raw columns)``, all text; ``batch_id`` is the file's name.

    Paths ending in ``.csv`` are scanned like other bulk lines, malformed ones skipped; any other path is Parquet, whose
    values stay as they are. Columns go by name in either case of letters; one that a file lacks is NULL. A path that does
    not exist raises."""
    names = [export_name(p) for p in paths]
    if not paths or len(set(names)) < len(names):
        raise ValueError(f"exports need names of their own, as each becomes a batch: {names}")
    found = []
    for path in paths:
        if not path.rstrip("/").endswith(".csv"):
            rows = spark.read.parquet(path)
            have = {c.lower(): c for c in rows.columns}
            found.append(rows.select(F.lit(export_name(path)).alias("batch_id"), *(
                (F.col(f"`{have[c]}`") if c in have else F.lit(None)).cast("string").alias(c) for c in RAW_COLUMNS)))
    csv = [p for p in paths if p.rstrip("/").endswith(".csv")]
    if csv:
        found.append(csv_tolerant_scan_of(read_csv_lines(spark, csv)).select(F.col("file_name").alias("batch_id"), *RAW_COLUMNS))
    return reduce(DataFrame.unionByName, found)
