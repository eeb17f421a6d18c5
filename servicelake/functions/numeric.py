"""Numeric and key expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column | str, digits: int) -> Column:
    """Round a double half away from zero, judged by its exact binary value.

    1.115 is stored as slightly less and gives 1.11, where Spark's ``round(x, d)`` rounds the
    shortest decimal text. Scaling can itself round up to a tie; the part lost in the product,
    exact for the two halves of ``x``, then tells on which side the value lies.
    """
    x, scale = _col(x).cast("double"), F.lit(float(10 ** digits))
    scaled = x * scale
    high = x * F.lit(134217729.0) - (x * F.lit(134217729.0) - x)  # the upper 26 bits
    lost = (high * scale - scaled) + (x - high) * scale
    tie = F.abs(scaled) - F.floor(F.abs(scaled)) == 0.5
    over = F.when(tie & (lost * F.signum(scaled) < 0), F.signum(scaled)).otherwise(0.0)
    return (F.round(scaled, 0) - over) / scale


def composite_key(left: Column | str, right: Column | str, sep: str = "_") -> Column:
    """``left || sep || right``; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_col(left).cast("string"), F.lit(sep), _col(right).cast("string"))
