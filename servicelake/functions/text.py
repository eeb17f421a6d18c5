"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

# The Unicode space separators (general category Zs): U+0020, U+00A0, U+1680, U+2000-U+200A,
# U+202F, U+205F, U+3000. Trimming strips these from both ends; tabs and other controls stay.
SPACE_SEPARATORS = ("\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
                    "\u2008\u2009\u200a\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators, not tabs."""
    return F.btrim(_col(c).cast("string"), F.lit(SPACE_SEPARATORS))


def blank_to_null(c: Column | str) -> Column:
    """Trim, then turn empty text into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def normalize_text(c: Column | str, upper: bool = True) -> Column:
    """Trim and optionally upper-case; empty text stays empty."""
    t = trim_spaces(c)
    return F.upper(t) if upper else t


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """Case-insensitive substring match on any of ``words``; NULL text gives NULL."""
    low = F.lower(_col(c))
    cond = None
    for w in words:
        term = low.contains(w.lower())
        cond = term if cond is None else (cond | term)
    if cond is None:
        raise ValueError("contains_any needs at least one word")
    return cond
