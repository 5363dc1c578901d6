"""Tests that reports and jobs exactly match their SQL definitions on dirty and skewed data."""

import pytest

from cardpulse.catalog import batch_jobs
from cardpulse.operators import engagement
from cardpulse.sql_definitions import get_sql
from tests.support import assert_matches_sql, run_checks_concurrently

JOBS = batch_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data):
    return run_checks_concurrently(
        request,
        lambda name: assert_matches_sql(
            JOBS[name](spark, odd_data), get_sql(name), odd_data
        ),
    )


@pytest.mark.parametrize("name", ["customer_priority", "rolling_category_spend"])
def test_hot_key_path_matches_sql_for_pooled_account(spark, large_data, name):
    assert_matches_sql(JOBS[name](spark, large_data), get_sql(name), large_data)


def test_chunked_fold_matches_sql_for_pooled_account(spark, large_data, monkeypatch):
    monkeypatch.setattr(engagement, "LONG_HISTORY", 500)
    result_df = JOBS["engagement_multiplier"](spark, large_data)
    assert "steps#" in result_df._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(result_df, get_sql("engagement_multiplier"), large_data)
