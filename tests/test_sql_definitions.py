"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tailgauge.catalog import ESTIMATES, get_named_queries, load_reference_sql
from tests.support import assert_same_table, query_duckdb_table

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Error tolerances for histogram and distinct-count sketch estimates. Streaming percentile
# sketches are exact on groups this small; test_percentiles.py covers larger ones.
TOLERANCES = {
    "rolling_service_metrics": 0.01,
    "latency_summary_rollup": 0.01,
    "expire_request_log": 0.01,
    "distinct_users_rollup": 0.05,
}


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = QUERIES[name](spark, data_dir)
    reference_sql = load_reference_sql(QUERIES[name])

    assert_same_table(
        result_df.toArrow(),
        query_duckdb_table(data_dir, reference_sql),
        ESTIMATES.get(name, ()),
        TOLERANCES.get(name, 0.0),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in ESTIMATES]
)
def test_exact_query_matches_reference_sql_on_large_log(spark, large_tables, name):
    query = QUERIES[name]

    assert_same_table(
        query(spark, large_tables).toArrow(),
        query_duckdb_table(large_tables, load_reference_sql(query)),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_has_stable_schema(
    spark, awkward_tables, empty_tables, name
):
    edge_case_df = QUERIES[name](spark, awkward_tables)
    empty_input_df = QUERIES[name](spark, empty_tables)

    assert edge_case_df.toArrow().schema.types == empty_input_df.toArrow().schema.types
    assert edge_case_df.columns == empty_input_df.columns
