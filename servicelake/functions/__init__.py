"""Column expressions: cleaning, strict casts, calendar arithmetic and rounding.

Every function takes and returns ``pyspark.sql.Column`` values built from
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from servicelake.functions.text import blank_to_null, normalize_text, trim_spaces, contains_any
from servicelake.functions.casts import (
    boolean_default,
    strict_cast,
    to_double,
    to_int,
    to_timestamp,
)
from servicelake.functions.dates import (
    date_key,
    date_names,
    date_parts,
    day_boundary_diff,
    hour_boundary_diff,
    ntz_month,
    ntz_text,
)
from servicelake.functions.numeric import composite_key, round_half_away

__all__ = [
    "blank_to_null", "normalize_text", "trim_spaces", "contains_any", "boolean_default",
    "strict_cast", "to_double", "to_int", "to_timestamp", "date_key", "date_names",
    "date_parts", "day_boundary_diff", "hour_boundary_diff", "ntz_month", "ntz_text", "composite_key",
    "round_half_away",
]
