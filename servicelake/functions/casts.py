"""Strict casts that behave the same whatever the session's ANSI setting.

A value that is present but cannot be converted raises at run time
(``raise_error``) instead of silently becoming NULL, so bad text fails the
job rather than vanishing from counts.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: Column | str, to: str, what: str = "value") -> Column:
    """Cast ``c`` to ``to``; raise when a non-NULL input does not convert."""
    src = _col(c)
    out = src.try_cast(to)
    return F.when(src.isNotNull() & out.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast {what} to {to}: "), src.cast("string")))
                  ).otherwise(out)


def to_timestamp(c: Column | str, what: str = "timestamp") -> Column:
    """ISO text ('T' or space separator, optional fraction) to timestamp_ntz."""
    return strict_cast(c, "timestamp_ntz", what)


def to_int(c: Column | str, what: str = "integer") -> Column:
    """Integer or decimal text to int, rounding half away from zero ('12.0' is 12)."""
    dec = strict_cast(c, "decimal(38,9)", what)
    return F.round(dec, 0).cast("int")


def to_double(c: Column | str, what: str = "double") -> Column:
    return strict_cast(c, "double", what)


def boolean_default(c: Column | str, what: str = "flag") -> Column:
    """'true'/'false' in any case to boolean; NULL becomes false."""
    return F.coalesce(strict_cast(c, "boolean", what), F.lit(False))
