"""The headline analyses, the calendar and the ward history, with results worked out by hand.

All requests are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime as T

import pytest
from servicelake.plans.ingest import enforce_gate, ingest_gate_of
from tests.helpers import made_up_requests as raw, ward_maps

@pytest.fixture(scope="module")
def seed(spark):
    return ward_maps(spark)


def test_the_gate_stops_on_missing_ids_and_empty_tables(spark):
    for rows in ([], [{"sr_number": None}]):
        with pytest.raises(Exception):
            enforce_gate(ingest_gate_of(raw(spark, rows), spark))
    enforce_gate(ingest_gate_of(raw(spark, [{}]), spark))
