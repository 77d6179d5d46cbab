"""Test that every catalog query runs on every dataset and matches its reference SQL, if any."""

from functools import cache

import pytest

from siloweave.audits.copy_health import sample_for_audit
from siloweave.catalog import QUERIES
from siloweave.plain_sql import load_sql_for_query
from siloweave.sources.exports import ExportReader
from tests.comparison import assert_matches_sql, run_and_check_queries

parametrize_queries = pytest.mark.parametrize("name", QUERIES)


@pytest.fixture(scope="module")
def check(spark):
    @cache
    def get_query_errors(data_dir: str, broadcast_threshold: str) -> dict:
        return run_and_check_queries(spark, QUERIES, data_dir)

    def check_query(name: str, data_dir: str) -> None:
        if error := get_query_errors(
            data_dir, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        )[name]:
            raise error

    return check_query


def test_audit_sample_is_exact_when_initial_threshold_is_too_low(spark, sample_dir):
    reader = ExportReader(spark, sample_dir)
    sample_df = sample_for_audit(
        reader["users_actions_log"], reader["am_ual"], oversampling=0.5
    )
    assert_matches_sql(
        sample_df, load_sql_for_query(QUERIES["activity_audit_sample"]), sample_dir
    )
