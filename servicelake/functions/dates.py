"""Calendar expressions on timestamp_ntz values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: Column | str) -> Column:
    """yyyymmdd as an int; NULL stays NULL."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def date_parts(d: Column | str) -> dict[str, Column]:
    """Year, quarter, month, day, weekday (Sunday = 0) as longs, and a weekend flag."""
    t = _col(d)
    dow = (F.dayofweek(t) - 1).cast("long")
    return {
        "date_year": F.year(t).cast("long"),
        "date_quarter": F.quarter(t).cast("long"),
        "date_month": F.month(t).cast("long"),
        "day_of_month": F.dayofmonth(t).cast("long"),
        "day_of_week": dow,
        "is_weekend": dow.isin(0, 6),
    }


def date_names(d: Column | str) -> dict[str, Column]:
    """Full and short month name and full weekday name, in English."""
    t = _col(d)
    return {
        "month_name": F.date_format(t, "MMMM"),
        "month_name_short": F.date_format(t, "MMM"),
        "day_name": F.date_format(t, "EEEE"),
    }


def hour_boundary_diff(start: Column | str, end: Column | str) -> Column:
    """Signed count of hour boundaries crossed from start to end (10:59 -> 11:01 is 1)."""
    a, b = _col(start), _col(end)
    return (F.datediff(b, a).cast("long") * 24 + F.hour(b) - F.hour(a)).cast("long")


def day_boundary_diff(start: Column | str, end: Column | str) -> Column:
    """Count of midnights crossed from start to end (1 Mar 23:59 -> 4 Mar 00:01 is 3)."""
    return F.datediff(_col(end), _col(start))


def ntz_text(ts: Column | str, fraction: bool = False) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a timestamp_ntz (with ``fraction``, '.ffffff' appended).

    Built from the value's own text: ``date_format`` goes through the session time
    zone and would shift wall-clock times that fall in a daylight-saving gap there.
    """
    s = _col(ts).cast("string")
    base = F.substring(s, 1, 19)
    if not fraction:
        return base
    return F.concat(base, F.lit("."), F.rpad(F.regexp_extract(s, r"\.(\d+)$", 1), 6, "0"))


def ntz_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp_ntz, without going through a time zone."""
    return F.substring(_col(ts).cast("string"), 1, 7)
