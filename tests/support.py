"""Helpers for building small test inputs and comparing DataFrames."""

import itertools
import json
import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pantrylens.clustering.model import ClusterModel, Scaler
from pantrylens.sources.labels import LabelStore
from pantrylens.sources.store import VersionedFolder
from pantrylens.sources.tables import create_local_dataframe

NAN = float("nan")
INF = float("inf")
LABELS = "_id string, cluster int"

# Prevent AQE from coalescing small test shuffles into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(number):
    """Raise `SimulatedCrash` on the `number`-th commit (1-based), after its data is written."""
    original_commit = VersionedFolder.commit
    call_counter = itertools.count(1)

    def commit_or_crash(*args, **kwargs):
        if next(call_counter) == number:
            raise SimulatedCrash("stopped by the test")
        return original_commit(*args, **kwargs)

    with mock.patch.object(VersionedFolder, "commit", commit_or_crash):
        yield


def timestamp_at_hour(number):
    """Return the timestamp `number` hours after 2025-03-01 00:00."""
    return datetime(2025, 3, 1) + timedelta(hours=number)


def make_post_body(**clusters):
    """Build a JSON upload body from cluster labels keyed by product ID."""
    return json.dumps(
        [{"_id": key, "cluster": cluster} for key, cluster in clusters.items()]
    )


def label_store(spark, path, cluster_by_id):
    """Initialize a label store from an ID-to-cluster mapping and return its path."""
    LabelStore(spark, path).start_from(
        create_local_dataframe(spark, cluster_by_id.items(), LABELS)
    )
    return path


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_matches_sql(df, connection, query):
    """Assert that the schema and rows match a DuckDB query, comparing doubles to nine digits."""
    expected = connection.sql(query).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows = _sorted_rows(df.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def make_model(input_cols, centroids, means=None, stds=None):
    """Build a `ClusterModel` that leaves its inputs unscaled by default."""
    means = np.zeros(len(input_cols)) if means is None else np.array(means, dtype=float)
    stds = np.ones(len(input_cols)) if stds is None else np.array(stds, dtype=float)
    return ClusterModel(
        Scaler(tuple(input_cols), means, stds), np.array(centroids, dtype=float)
    )


def matrix_table(spark, matrix):
    """Return the matrix as a DataFrame (`row_id`, `x0`, `x1`, ...) and its feature column names."""
    matrix = np.asarray(matrix, dtype=float)
    feature_cols = [f"x{col_index}" for col_index in range(matrix.shape[1])]
    schema = ", ".join(["row_id bigint", *(f"{name} double" for name in feature_cols)])
    return (
        create_local_dataframe(
            spark, [(i, *row) for i, row in enumerate(matrix)], schema
        ),
        feature_cols,
    )


def append_parquet_file(directory, rows, schema_ddl):
    """Add one Parquet file to a directory, with a later modification time than the previous files."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    file_index = len(list(Path(directory).iterdir()))
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    temp_path = Path(directory) / ".draft"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))
    temp_path.rename(temp_path.with_name(f"delivery-{file_index:03d}.parquet"))
    return directory


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Override Spark session config for the duration of a `with` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    exact_col_indices = [
        i
        for i, data_type in enumerate(table.schema.types)
        if not _is_approximate(data_type)
    ]
    return sorted(rows, key=lambda row: _sort_key([row[i] for i in exact_col_indices]))


def _is_approximate(data_type):
    return pa.types.is_floating(data_type) or pa.types.is_nested(data_type)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(left, right):
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return False
