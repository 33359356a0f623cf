"""Compare each query with its SQL definition on the sample tables with edge-case rows added."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deedbook.operators import joins
from deedbook.queries.catalogue import get_all_queries, get_sql_definitions
from deedbook.sources import tables
from tests import awkward
from tests.support import (
    assert_same_rows,
    write_input_file,
    read_input_rows,
    collect_rows,
    run_sql,
)

# Together, these queries cover every code path specific to hot keys.
SKEW_HANDLING_QUERIES = [
    "comparable_sales",
    "land_price_per_sqm",
    "market_cube",
    "missing_postcode_fill",
    "price_outliers",
    "property_identity_clusters",
    "sale_amendment_history",
    "suburb_comparison",
    "unresolved_failures",
    "yearly_replaces_weekly",
]


@pytest.fixture(scope="module")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    edge_case_rows = {
        tables.RAW_RECORDS: awkward.make_raw_records(),
        tables.LANDED_ARCHIVES: [],
        tables.QUEUE_MESSAGES: awkward.make_queue_messages(),
        tables.LOAD_LOG: awkward.make_load_log(),
        tables.SELECTOR_RUNS: awkward.make_selector_runs(),
        tables.FILTER_SELECTIONS: awkward.make_filter_selections(),
    }
    for table, rows in edge_case_rows.items():
        write_input_file(data_dir, table, read_input_rows(small_dir, table))
        write_input_file(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def answers(spark, awkward_dir, request):
    """Run the selected queries concurrently, since a single query uses only one core on small tables."""
    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_query_equals_its_definition
    )
    with ThreadPoolExecutor(4) as pool:
        query_names = [item.callspec.params["name"] for item in selected_tests]
        return {
            name: pool.submit(run_query, spark, awkward_dir, name)
            for name in query_names
        }


def run_query(spark, data_dir, name):
    result_df = get_all_queries()[name](spark, data_dir)
    return result_df.columns, collect_rows(result_df)


def assert_matches_sql_definition(data_dir, name, columns, rows):
    expected_columns, expected_rows = run_sql(data_dir, get_sql_definitions()[name])
    assert expected_rows
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", get_sql_definitions())
def test_query_equals_its_definition(awkward_dir, answers, name):
    assert_matches_sql_definition(awkward_dir, name, *answers[name].result())


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_skew_handling_preserves_results(
    spark, awkward_dir, tiny_tasks, monkeypatch, name
):
    hot_key_results = []
    find_hot_keys = joins._hottest
    monkeypatch.setattr(
        joins,
        "_hottest",
        lambda *args: hot_key_results.append(find_hot_keys(*args))
        or hot_key_results[-1],
    )
    assert_matches_sql_definition(
        awkward_dir, name, *run_query(spark, awkward_dir, name)
    )
    assert any(hot_key_results)
