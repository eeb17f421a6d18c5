"""Closing curves, restated ward volumes, forecasts and the comparison with the source, on requests made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime as T, timedelta

import pytest
from pyspark.sql import functions as F

from servicelake.plans.loads import source_reconciliation_of
from servicelake.plans.trends import time_to_close_curve_of, volume_forecast_of
from servicelake.schema import RAW_SCHEMA


def raw(spark, requests):
    base = {"batch_id": "b1", "landed_at": T(2026, 1, 1), "duplicate": "false", "legacy_record": "false", "created_date": "2024-01-01 00:00:00"}
    rows = [{"sr_number": f"SR{i}", **base, **r} for i, r in enumerate(requests)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def test_open_requests_stay_at_risk_until_the_last_day(spark):
    start = T(2026, 6, 1, 23)
    closed = [start + timedelta(days=d) for d in (1, 1, 3)] + [None, start - timedelta(days=2)]
    rows = spark.createDataFrame([("A", start, c) for c in closed] + [("A", T(2026, 6, 29), None), (None, start, start)],
                                 "sr_type string, created_date timestamp_ntz, closed_date timestamp_ntz")
    got = {(r.sr_type, r.days): (r.at_risk, r.closed, r.open_share) for r in time_to_close_curve_of(rows).collect()}
    assert got == {("A", 1): (5, 2, pytest.approx(0.6)), ("A", 3): (2, 1, pytest.approx(0.3)), (None, 0): (1, 1, 0.0)}


def test_a_steady_department_is_forecast_exactly_and_later_weeks_do_not_matter(spark):
    weeks = [T(2023, 1, 2) + timedelta(days=7 * w, hours=5) for w in range(110)]
    rows = [(None, w) for w in weeks for _ in range(3)] + [("NEW", T(2025, 2, 1))]
    forecast = lambda r: {(x[0], str(x[1])): tuple(x[2:]) for x in volume_forecast_of(
        spark.createDataFrame(r, "owner_department string, created_date timestamp_ntz"), ("2025-01-06", "2025-02-03")).collect()}
    got = forecast(rows)
    assert got == {(None, d): (3, 3.0) for d in ("2025-01-06", "2025-01-13", "2025-01-20", "2025-01-27", "2025-02-03")}
    more = forecast(rows + [(None, T(2025, 1, 20))] * 50)
    assert more[None, "2025-01-20"] == (53, 3.0)


def test_served_requests_are_told_apart_by_what_has_landed(spark):
    served = [{"sr_number": " S1 ", "created_date": "2024-01-01T00:00:00.000"}, {"sr_number": "S2", "created_date": "2024-01-01", "last_modified_date": "2024-03-01"},
              {"sr_number": "S2", "created_date": "2024-01-01"}, {"sr_number": "S3", "created_date": "2025-01-02"},
              {"sr_number": "S4", "created_date": "2024-12-31"}, {"sr_number": " ", "created_date": "2024-12-31"}, {"sr_number": "S5"}]
    feed = spark.createDataFrame([(json.dumps(s),) for s in served] + [("{broken",)], "payload string")
    landed = raw(spark, [{"sr_number": "S1"}, {"sr_number": "S2 "}])
    got = source_reconciliation_of(feed, landed, "2025-01-01T00:00:00.000")
    assert dict(got.select("sr_number", "outcome").collect()) == {"S1": "current", "S2": "stale", "S3": "pending", "S4": "missed"}
    assert got.where(F.col("held_changed").isNull()).count() == 2
