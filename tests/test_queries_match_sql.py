"""Check that each query with a DuckDB reference statement returns exactly the same result."""

import pytest

from pantrylens.queries import (
    clusters,
    clusters_sql,
    deliveries,
    deliveries_sql,
    ingestion,
    ingestion_sql,
    labels,
    labels_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from pantrylens.queries.index import all_queries
from tests import test_queries_by_brute_force as by_brute_force
from tests.support import assert_matches_sql

SQL_MODULES = {
    ingestion: ingestion_sql,
    profiling: profiling_sql,
    deliveries: deliveries_sql,
    clusters: clusters_sql,
    training: training_sql,
    labels: labels_sql,
    streams: streams_sql,
}

CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(result_of, duck, query, statement):
    assert_matches_sql(result_of(query), duck, statement)


def test_queries_without_sql_have_brute_force_tests():
    queries_without_sql = set(all_queries()) - {case.id for case in CASES}
    assert [
        name
        for name in queries_without_sql
        if not hasattr(by_brute_force, f"test_{name}")
    ] == []
