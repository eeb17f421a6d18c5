"""Withdrawing a batch of made-up requests, and taking it back."""

from __future__ import annotations

from datetime import datetime as T

from servicelake.plans.withdrawals import largest_bulk_batch, mark_batch, standing_rows, withdraw_batch
from tests.helpers import made_up_requests, ward_maps

DAILY, BULK = {"batch_id": "api_1", "landed_at": T(2024, 1, 2)}, {"batch_id": "bulk_1", "landed_at": T(2024, 2, 1)}


def test_a_withdrawn_batch_leaves_no_trace_until_it_is_taken_back(spark, tmp_path):
    created = {"created_date": "2024-01-01T10:00:00.000", "sr_type": "Pothole", "ward": "3"}
    raw = made_up_requests(spark, [
        {**created, **DAILY, "sr_number": "SR1", "status": "Open"},
        {**created, **BULK, "sr_number": "SR1", "last_modified_date": "2024-01-20 10:00:00"},
        {**created, **BULK, "sr_number": "SR2", "ward": "4"}])
    marks = str(tmp_path / "marks")
    assert largest_bulk_batch(raw) == "bulk_1" and largest_bulk_batch(raw.where("batch_id = 'api_1'")) is None
    build = withdraw_batch(raw, ward_maps(spark), "bulk_1", marks, str(tmp_path / "warehouse"))
    assert [(r.sr_number, r.status) for r in build.table("fact_requests").collect()] == [("SR1", "OPEN")]
    assert {r.ward_id for r in build.table("dim_ward").collect()} == {3}
    mark_batch(spark, marks, "bulk_1")
    assert standing_rows(raw, marks).count() == 1
    mark_batch(spark, marks, "api_1")
    assert standing_rows(raw, marks).count() == 0
    mark_batch(spark, marks, "bulk_1", withdrawn=False)
    assert sorted(r.sr_number for r in standing_rows(raw, marks).collect()) == ["SR1", "SR2"]
