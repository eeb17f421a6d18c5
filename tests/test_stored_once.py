"""Queries that read requests several times store them first, and a column's profile holds only that column's values."""

from __future__ import annotations

import pytest

from servicelake.plans.families import family_rollup
from servicelake.plans.ingest import data_profile_of
from servicelake.plans.models import duplicate_flag_model, resolution_time_model
from servicelake.schema import RAW_COLUMNS, RAW_SCHEMA
from servicelake.sources.tables import read_raw


@pytest.mark.parametrize("query", [resolution_time_model, duplicate_flag_model, family_rollup])
def test_steps_read_stored_requests_instead_of_rebuilding_them(spark, small_dir, query):
    assert not [f for f in query(spark, small_dir).inputFiles() if "raw_requests" in f]


def test_the_profile_never_mixes_the_values_of_columns(spark, small_dir):
    profile = data_profile_of(read_raw(spark, small_dir))
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r["column_name"] for r in profile.collect()) == sorted(RAW_COLUMNS)
    assert data_profile_of(spark.createDataFrame([], RAW_SCHEMA)).isEmpty()
