"""Staging: clean and type every raw request row.

One ``select`` over the raw table: no filter and no deduplication, so every
landed row, repeats included, reaches staging. Casts are strict: text that
does not convert fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from servicelake.functions.casts import boolean_default, to_double, to_int, to_timestamp
from servicelake.functions.text import blank_to_null, normalize_text
from servicelake.schema import STAGE_COLUMNS

# Identifier and code columns: trimmed, empty becomes NULL.
NULLIF_BLANK = [
    "sr_number", "parent_sr_number", "legacy_sr_number", "zip_code", "electrical_district",
    "electricity_grid", "police_sector", "police_district", "police_beat", "precinct",
    "sanitation_division_days",
]
# Category and address-part columns: trimmed and upper-cased; empty stays empty.
UPPERED = [
    "sr_type", "sr_short_code", "status", "origin", "created_department", "owner_department",
    "street_number", "street_direction", "street_name", "street_type", "city", "state",
]
TIMESTAMPS = ["created_date", "last_modified_date", "closed_date"]
INTEGERS = {"created_hour": "created_hour", "created_day_of_week": "created_day_of_week",
            "created_month": "created_month", "ward": "ward_id", "community_area": "community_area_id"}
DOUBLES = ["x_coordinate", "y_coordinate", "latitude", "longitude"]
FLAGS = {"duplicate": "is_duplicate", "legacy_record": "is_legacy_record"}


def staging_expressions() -> dict[str, F.Column]:
    """Output column name -> cleaning expression over the raw columns."""
    out: dict[str, F.Column] = {}
    for c in NULLIF_BLANK:
        out[c] = blank_to_null(c)
    for c in UPPERED:
        out[c] = normalize_text(c)
    out["street_address"] = normalize_text("street_address", upper=False)
    for c in TIMESTAMPS:
        out[c] = to_timestamp(c, c)
    for src, dst in INTEGERS.items():
        out[dst] = to_int(src, src)
    for c in DOUBLES:
        out[c] = to_double(c, c)
    for src, dst in FLAGS.items():
        out[dst] = boolean_default(src, src)
    out["location_raw"] = F.col("location")
    out["batch_id"] = F.col("batch_id")
    out["landed_at"] = F.col("landed_at")
    return out


def stage_requests(raw: DataFrame) -> DataFrame:
    """41 typed columns, one row per raw row, in the published order."""
    exprs = staging_expressions()
    return raw.select(*[exprs[c].alias(c) for c in STAGE_COLUMNS])


def stage_by_request(raw: DataFrame, partitions: int) -> DataFrame:
    """The rows of ``stage_requests``, dealt out by request before they are cleaned.

    Choosing a request's current version or replaying its history then needs no further shuffle, and
    a table of few large files is cleaned by all tasks."""
    exprs = staging_expressions()
    dealt = raw.withColumn("sr_number", exprs.pop("sr_number")).repartition(partitions, "sr_number")
    return dealt.select(*[exprs[c].alias(c) if c in exprs else c for c in STAGE_COLUMNS])
