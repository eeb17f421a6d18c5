"""Bulk CSV export lines: tolerant scan into raw text rows, and the rejected lines.

Lines arrive as rows (``file_name``, ``line_no``, ``line``); a field never spans
lines, so each line is validated and split on its own with JVM regular
expressions, and joined to its file's header (one row per file). A line is
kept when it is well-formed and has as many fields as the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.schema import RAW_COLUMNS
from servicelake.sources.tables import read_table

# One CSV field: a double-quoted field ("" stands for a quote) or an unquoted field.
# Possessive repetition never goes back, so a field's length costs no stack.
_OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_QUOTE}"|[^,"][^,]*+|)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
_UNTERMINATED = rf"^(?:{_FIELD},)*+{_OPEN_QUOTE}$"
_TOKEN = rf",({_FIELD})"
# Export timestamps such as 01/03/2017 04:41:17 AM.
_US_TIMESTAMP = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M$"
_US_TIMESTAMP_PARTS = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AP])M$"
TIMESTAMP_FIELDS = ("created_date", "last_modified_date", "closed_date")


def split_fields(line: Column) -> Column:
    """The raw field texts of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_TOKEN), 1)


def iso_timestamp_text(c: Column) -> Column:
    """'MM/DD/YYYY hh:mm:ss AM' text to 'YYYY-MM-DD HH:MM:SS' (12 AM is hour 0); other text is kept.

    Rearranged as text, so no time zone is involved.
    """
    part = lambda i: F.regexp_extract(c, _US_TIMESTAMP_PARTS, i)
    hour = part(4).cast("int") % 12 + F.when(part(7) == "P", 12).otherwise(0)
    iso = F.concat(part(3), F.lit("-"), part(1), F.lit("-"), part(2), F.lit(" "),
                   F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), part(5), F.lit(":"), part(6))
    return F.when(c.rlike(_US_TIMESTAMP), iso).otherwise(c)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, the file's header and a rejection reason (NULL when kept)."""
    header = (lines.where(F.col("line_no") == 1)
              .select("file_name", F.transform(split_fields(F.col("line")), lambda h: F.lower(F.trim(_unquote_expr(h)))).alias("_header")))
    data = lines.where(F.col("line_no") > 1).join(header, "file_name", "left")
    fields = split_fields(F.col("line"))
    well_formed = F.col("line").rlike(_WELL_FORMED)
    reason = (F.when(F.col("line") == "", "empty")
              .when(~well_formed & F.col("line").rlike(_UNTERMINATED), "unterminated_quote")
              .when(~well_formed | (F.size("_fields") != F.size("_header")), "field_count"))
    return (data.withColumn("_fields", F.when(F.col("line") != "", fields))
            .withColumn("reason", reason))


def csv_tolerant_scan_of(lines: DataFrame) -> DataFrame:
    """Kept lines as raw text rows named by the header in lower case, with file and line number."""
    kept = classified_lines(lines).where(F.col("reason").isNull())
    values = F.map_from_arrays(F.col("_header"),
                               F.transform(F.col("_fields"), lambda f: _unquote_expr(f)))
    row = kept.select("file_name", "line_no", values.alias("_v"))
    cols = []
    for c in RAW_COLUMNS:
        v = F.col("_v")[c]
        cols.append((iso_timestamp_text(v) if c in TIMESTAMP_FIELDS else v).alias(c))
    return row.select("file_name", "line_no", *cols)


def _unquote_expr(f: Column) -> Column:
    inner = F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")
    return (F.when(f == "", F.lit(None).cast("string"))
            .when(f.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .otherwise(f))


def csv_tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_tolerant_scan_of(read_table(spark, data_dir, "bulk_csv"))


def csv_rejects_of(lines: DataFrame) -> DataFrame:
    """Data lines the tolerant scan skips: reason, parsed field count and header field count."""
    rej = classified_lines(lines).where(F.col("reason").isNotNull())
    count = F.when(F.col("reason") == "field_count", F.size("_fields")).cast("long")
    return rej.select("file_name", "line_no", "reason", count.alias("field_count"),
                      F.size("_header").cast("long").alias("header_fields"))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_rejects_of(read_table(spark, data_dir, "bulk_csv"))
