"""Made-up requests, and comparison of query results."""

from __future__ import annotations

from datetime import datetime as T

from servicelake.schema import RAW_SCHEMA

WARD_MAPS = [("2015_MAP", T(2015, 5, 18), T(2023, 5, 14, 23, 59, 59)), ("2023_MAP", T(2023, 5, 15), T(9999, 12, 31, 23, 59, 59))]


def ward_maps(spark):
    return spark.createDataFrame(WARD_MAPS, "map_version string, effective_from timestamp_ntz, effective_to timestamp_ntz")


def made_up_requests(spark, requests):
    """Raw rows invented for a test, one per dict of the columns that matter to it."""
    base = {"batch_id": "b1", "landed_at": T(2026, 1, 1), "duplicate": "false", "legacy_record": "false", "status": "Completed"}
    rows = [{"sr_number": f"SR{i}", **base, **r} for i, r in enumerate(requests)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows):
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    assert a == b, f"differ: {only_a} / {only_b}"
