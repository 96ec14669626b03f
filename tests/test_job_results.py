"""Tests that each deterministic job matches its pure-Python reference implementation."""

import pytest

from rowgate.jobs import get_all_jobs
from tests.brute_force import accounts, feeds, outlets, people, settings
from tests.compare import assert_output_schema, assert_same_rows

JOBS = get_all_jobs()
MODELS = {
    name: getattr(module, name)
    for module in (accounts, feeds, outlets, people, settings)
    for name in JOBS
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", sorted(MODELS))
def test_job_matches_reference_implementation(spark, tables, name):
    expected = list(MODELS[name](tables))
    assert expected
    result_df = JOBS[name](spark, tables.folder)
    assert_output_schema(result_df, name)
    assert_same_rows(result_df, expected)
