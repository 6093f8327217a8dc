"""Tests that jobs produce the same tables when tasks fail mid-execution and are retried."""

import pytest

from lendkit.catalog import get_all_queries
from tests.comparing import assert_matches_sql
from tests.test_crosschecks import STATEMENTS


@pytest.mark.parametrize(
    "name",
    [
        "star_schema_build",
        "star_full_refresh",
        "feed_upsert_latest",
        "band_label_repair",
        "borrower_income_measures",
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_folder, dying_tasks, name
):
    result_df = get_all_queries()[name](spark, awkward_folder)
    assert_matches_sql(result_df, awkward_folder, STATEMENTS[name])
    assert dying_tasks() > 0
