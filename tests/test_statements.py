"""Compare each query that has reference SQL with DuckDB on sample, edge-case and empty tables."""

import re

import pytest

from shelfline.plans import discover_queries, get_reference_sql
from tests.comparison import assert_matches_sql
from tests.frames import get_physical_plan

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

pytestmark = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


def test_matches_sql_on_sample_tables(spark, sample_tables, stored_plans, query):
    result_df = query(spark, sample_tables)
    assert_matches_sql(result_df, get_reference_sql(query), sample_tables)
    for plan in (*stored_plans, get_physical_plan(result_df)):
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.usefixtures("tiny_slices")
def test_matches_sql_on_edge_case_tables(spark, awkward_tables, query):
    assert_matches_sql(
        query(spark, awkward_tables), get_reference_sql(query), awkward_tables
    )


def test_matches_sql_on_empty_tables(spark, empty_tables, query):
    assert_matches_sql(
        query(spark, empty_tables), get_reference_sql(query), empty_tables
    )
