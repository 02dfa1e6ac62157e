"""Test empty input handling: jobs raise an error, while the queries wrapping them return no rows."""

import pyarrow.parquet as pq
import pytest

from pantrylens.errors import EmptyInputError
from pantrylens.plans.ingest import ingest_export
from pantrylens.queries.index import all_queries
from pantrylens.queries.labels import retrain_and_relabel
from pantrylens.sources.store import StoredTable

DECORATED_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if hasattr(query, "__wrapped__")
}


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    row_limits = {"saved_models": None, "products_clusters": 3}
    for name in ("products_raw", "export_lines", "processed_products", *row_limits):
        table = pq.read_table(f"{data_dir}/{name}.parquet").slice(
            0, row_limits.get(name, 0)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", DECORATED_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert DECORATED_QUERIES[name](spark, empty_dir).collect() == []


def test_retraining_without_products_preserves_labels(spark, empty_dir):
    rows = retrain_and_relabel(spark, empty_dir).collect()
    assert [
        row.cluster == row.previous_cluster and not row.rescored for row in rows
    ] == [True] * 3


def test_ingesting_empty_directory_raises_without_writing(spark, tmp_path, at):
    with pytest.raises(EmptyInputError, match="holds no files"):
        ingest_export(spark, str(tmp_path), at("raw"))
    assert not StoredTable(spark, at("raw")).exists()
