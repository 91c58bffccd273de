"""Compare every named query that can be expressed in SQL against its reference SQL."""

import pytest

from flawmill.plans import discover_queries
from tests.support import assert_same_rows, run_sql, get_sql_queries

QUERIES = discover_queries()
SQL = get_sql_queries()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL[name])
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "dataset_load",
        "weakness_mapping_notes",
        "weakness_mitigations",
        "ticket_status",
        "latest_run_per_job",
        "daily_cost_report",
        "ml_runs_report",
        "routed_search",
        "explanation_prompts",
    ],
)
def test_query_matches_reference_sql_on_edge_case_data(spark, odd_dir, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), run_sql(odd_dir, SQL[name]))


@pytest.mark.parametrize(
    "name", ["ticket_status", "ml_metric_history", "routed_search", "retrieval_context"]
)
def test_query_matches_reference_sql_with_large_table_plan(
    spark, tiny_dir, many_partitions, name
):
    assert_same_rows(QUERIES[name](spark, tiny_dir), run_sql(tiny_dir, SQL[name]))
