"""Tests for exact and approximate order statistics against a sort-based reference."""

import math

import numpy as np
from hypothesis import HealthCheck, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from pantrylens.operators import medians
from pantrylens.operators.cells import feature_cells
from pantrylens.sources.tables import create_local_dataframe
from tests.brute_force import is_within_rank_tolerance
from tests.support import INF, NAN, matrix_table, collect_sorted_rows


def make_cells_table(spark, columns):
    rows = [
        (position, value) for position, column in enumerate(columns) for value in column
    ]
    names = [f"x{position}" for position in range(len(columns))]
    return create_local_dataframe(spark, rows, "position int, value double"), names


def compute_exact_medians(spark, columns):
    columns_by_name = {
        f"x{position}": column for position, column in enumerate(columns)
    }
    results = medians.exact_medians(
        lambda names: make_cells_table(
            spark, [columns_by_name[name] for name in names]
        )[0],
        list(columns_by_name),
    )
    return list(results.values())


def brute_force_median(column):
    values = sorted(
        value for value in column if value is not None and not math.isnan(value)
    )
    return len(values), values[(len(values) - 1) // 2] if values else None


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    columns=st.lists(
        st.lists(st.none() | st.floats(), max_size=30), min_size=10, max_size=20
    )
)
@example(
    columns=[[1, 2, 3, 4], [], [None, NAN], [-INF, -INF, 1], [INF], [-0.0, 0.0, 5e-324]]
)
def test_exact_medians_equal_those_from_sorting(spark, columns):
    assert compute_exact_medians(spark, columns) == [
        brute_force_median(column) for column in columns
    ]


def test_exact_medians_distinguish_adjacent_doubles(spark):
    adjacent_values = 1.0 + np.arange(500) * np.finfo(float).eps
    values = [*adjacent_values, *(1.0 + 2.0 ** -np.arange(12, 44))]
    rng = np.random.default_rng(1)
    columns = [
        values,
        [-value for value in values],
        rng.normal(50, 0.001, 4000),
        [7.0] * 99,
    ]
    assert compute_exact_medians(spark, columns) == [
        brute_force_median(column) for column in columns
    ]


def test_approximate_medians_meet_rank_tolerance_on_sparse_data(spark):
    rng = np.random.default_rng(2)
    densities = np.array([0.0, 0.1, 0.499, 0.502, 0.7, 1.0])
    values = rng.lognormal(size=(30_000, 6)) * (rng.random((30_000, 6)) < densities)
    values = np.hstack(
        [values, -values, values * rng.choice([-1, 1, 1, 1], values.shape)]
    )
    df, features = matrix_table(spark, values)
    estimates_df = medians.approximate_medians(feature_cells(df, features), features)
    for feature, n, median in estimates_df.collect():
        assert n == len(values)
        assert is_within_rank_tolerance(values[:, features.index(feature)], median, 0.5)


def test_approximate_medians_are_exact_for_small_groups(spark):
    df, features = matrix_table(
        spark, [[0, 1, 0], [0, 2, -3], [0, 3, -2], [0, 4, 0], [9, 9, 9]]
    )
    cells_df = feature_cells(
        df.selectExpr("*", "row_id = 4 AS alone"), features, keep=["alone"]
    )
    actual = collect_sorted_rows(
        medians.approximate_medians(cells_df, features, by=["alone"])
    )
    assert [row[2:] for row in actual] == [
        (4, 0),
        (4, 2),
        (4, -2),
        (1, 9),
        (1, 9),
        (1, 9),
    ]


def test_estimates_are_null_for_empty_input(spark):
    cells_df, features = make_cells_table(spark, [[]])
    assert collect_sorted_rows(medians.approximate_medians(cells_df, features)) == [
        ("x0", 0, None)
    ]
    assert collect_sorted_rows(
        medians.approximate_quantiles(cells_df, features, [50])
    ) == [("x0", 50, 0, None)]


def test_quantiles_exclude_non_finite_values(spark):
    cells_df, features = make_cells_table(
        spark, [[*range(1, 101), INF, -INF, NAN, None]]
    )
    actual = collect_sorted_rows(medians.approximate_quantiles(cells_df, features))
    assert actual == [("x0", percent, 100, percent) for percent in (1, 25, 50, 75, 99)]
