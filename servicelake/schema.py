"""Declared schemas of the raw and staged request tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 source columns of a request record, in the order the raw table stores them.
RAW_COLUMNS = [
    "sr_number", "sr_type", "sr_short_code", "created_department", "owner_department",
    "status", "origin", "created_date", "last_modified_date", "closed_date",
    "street_address", "city", "state", "zip_code", "street_number", "street_direction",
    "street_name", "street_type", "duplicate", "legacy_record", "legacy_sr_number",
    "parent_sr_number", "community_area", "ward", "electrical_district", "electricity_grid",
    "police_sector", "police_district", "police_beat", "precinct", "sanitation_division_days",
    "created_hour", "created_day_of_week", "created_month", "x_coordinate", "y_coordinate",
    "latitude", "longitude", "location",
]

# Landing metadata carried by every raw row.
BATCH_COLUMNS = ["batch_id", "landed_at"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS + ["batch_id"]]
    + [T.StructField("landed_at", T.TimestampNTZType(), True)]
)

# Raw record columns only, all text, as an extract produces them.
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Staged columns in published order.
STAGE_COLUMNS = [
    "sr_number", "parent_sr_number", "legacy_sr_number", "sr_type", "sr_short_code",
    "status", "origin", "created_department", "owner_department", "created_date",
    "last_modified_date", "closed_date", "created_hour", "created_day_of_week",
    "created_month", "is_duplicate", "is_legacy_record", "street_address", "street_number",
    "street_direction", "street_name", "street_type", "city", "state", "zip_code", "ward_id",
    "community_area_id", "electrical_district", "electricity_grid", "police_sector",
    "police_district", "police_beat", "precinct", "sanitation_division_days", "x_coordinate",
    "y_coordinate", "latitude", "longitude", "location_raw", "batch_id", "landed_at",
]

# Fact columns in published order.
FACT_COLUMNS = [
    "sr_number", "parent_sr_number", "legacy_sr_number", "ward_map_key", "service_type_key",
    "location_key", "created_date_key", "closed_date_key", "status", "origin", "is_duplicate",
    "is_legacy_record", "street_address", "street_number", "street_direction", "street_name",
    "street_type", "city", "state", "latitude", "longitude", "x_coordinate", "y_coordinate",
    "created_date", "last_modified_date", "closed_date", "resolution_time_hours",
    "resolution_time_days",
]

# Attributes of the location dimension, in member order after the three lookup columns.
LOCATION_ATTRIBUTES = [
    "community_area_id", "zip_code", "police_district", "police_sector", "police_beat",
    "precinct", "sanitation_division_days", "electrical_district", "electricity_grid",
]
LOCATION_ORDER = [
    "community_area_id", "zip_code", "police_beat", "police_district", "police_sector",
    "precinct", "sanitation_division_days", "electrical_district", "electricity_grid",
]
SERVICE_TYPE_ATTRIBUTES = ["sr_type", "sr_short_code", "created_department", "owner_department"]

# Columns the request history tracks, in published order.
REQUEST_HISTORY_COLUMNS = [
    "sr_number", "status", "created_date", "closed_date", "last_modified_date", "sr_type",
    "sr_short_code", "owner_department", "ward_id", "community_area_id",
]
