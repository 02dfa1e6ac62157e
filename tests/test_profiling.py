"""Tests for data profiling on a small synthetic catalogue with hand-computed expected values."""

import numpy as np
import pytest

from pantrylens.clustering.features import compute_correlations
from pantrylens.operators import profiling
from pantrylens.operators.cells import feature_cells
from pantrylens.operators.cleaning import compute_median_rules
from pantrylens.operators.consistency import (
    ConsistencyCheck,
    find_consistency_violations,
)
from pantrylens.operators.moments import cell_moments, merge_moments
from pantrylens.sources.tables import create_local_dataframe
from tests.support import INF, NAN, matrix_table, collect_sorted_rows

FEATURES = ["fat_100g", "salt_100g"]
PRODUCTS = [
    ("a", "Acme ", 0.0, "1"),
    ("b", "acme", 1000.0, ""),
    ("c", None, INF, " 3 "),
    ("d", "", -1.0, None),
    ("e", "\tAcme", NAN, "NaN"),
    ("f", "\tAcme", NAN, "traces"),
    ("g", "Ölmühle", None, None),
]


@pytest.fixture
def raw(spark):
    return create_local_dataframe(
        spark, PRODUCTS, "_id string, brands string, fat_100g double, salt_100g string"
    )


def test_shape_by_cleaning_stage(raw):
    expected = [("cleaned", 4, 3, 1), ("raw", 7, 4, 3), ("selected", 7, 3, 2)]
    assert collect_sorted_rows(profiling.shape_by_cleaning_stage(raw)) == expected
    assert [
        row.n_rows for row in profiling.shape_by_cleaning_stage(raw.limit(0)).collect()
    ] == [0, 0, 0]


def test_describe_counts_infinities_separately(raw):
    fat, salt = collect_sorted_rows(
        profiling.describe(raw.filter("_id < 'd'"), FEATURES)
    )
    assert fat == ("fat_100g", 3, 1, 500, pytest.approx(500 * 2**0.5), 0, 1000)
    assert salt == ("salt_100g", 2, 0, 2, pytest.approx(2**0.5), 1, 3)


def test_describe_before_and_after_repair(raw):
    stats_df = profiling.describe_repair(raw, compute_median_rules(raw, FEATURES))
    actual = {row[:2]: row[2:] for row in stats_df.collect()}
    assert actual["filled", "fat_100g"] == pytest.approx(
        (4, 1, 333, np.std([0, 1000, -1], ddof=1), -1, 1000)
    )
    assert actual["repaired", "fat_100g"] == pytest.approx((4, 0, 250, 500, 0, 1000))
    assert actual["repaired", "salt_100g"] == pytest.approx(
        actual["filled", "salt_100g"]
    )


def test_describe_repair_handles_single_row_and_empty_input(raw):
    rules = compute_median_rules(raw, FEATURES)
    single_row_stats = collect_sorted_rows(
        profiling.describe_repair(raw.filter("_id = 'c'"), rules)
    )
    assert single_row_stats[:2] == [
        ("filled", "fat_100g", 1, 1, None, None, None, None),
        ("filled", "salt_100g", 1, 0, 3, None, 3, 3),
    ]
    empty_stats = collect_sorted_rows(profiling.describe_repair(raw.limit(0), rules))
    assert [row[2:] for row in empty_stats] == [(0, 0, None, None, None, None)] * 4


def test_measure_zero_fill_effect(raw):
    expected = [("fat_100g", 4, 0, 4, 0), ("salt_100g", 4, 0, 2, 1)]
    assert collect_sorted_rows(profiling.measure_zero_fill_effect(raw)) == expected
    assert collect_sorted_rows(profiling.measure_zero_fill_effect(raw.limit(0)))[0] == (
        "fat_100g",
        0,
        None,
        0,
        None,
    )


def test_boundary_values_are_not_outliers(raw):
    assert collect_sorted_rows(
        profiling.find_outliers(raw, compute_median_rules(raw, FEATURES))
    ) == [
        ("c", "fat_100g", "high", INF, 0),
        ("d", "fat_100g", "low", -1, 0),
    ]


def test_every_cell_is_in_one_quality_class(raw):
    assert collect_sorted_rows(profiling.nutrient_quality(raw)) == [
        ("fat_100g", 1, 0, 2, 1, 1, 1, 1),
        ("salt_100g", 2, 2, 1, 0, 0, 0, 2),
    ]


def test_brand_normalization_only_lowercases_and_trims_spaces(raw):
    assert collect_sorted_rows(profiling.brand_quality(raw)) == [
        ("", 2, 0, 2, 0),
        ("\tacme", 2, 2, 0, 1),
        ("acme", 2, 0, 0, 1),
        ("ölmühle", 1, 1, 0, 0),
    ]


def test_dropped_products_report_first_matching_reason(raw):
    expected = [("e", "nan"), ("f", "unparsable"), ("g", "all_null")]
    assert collect_sorted_rows(profiling.dropped_products(raw)) == expected


def test_consistency_violations_require_known_total_and_excess_above_tolerance(raw):
    checks = [
        ConsistencyCheck("in_fat", ("salt_100g",), "fat_100g"),
        ConsistencyCheck("all", tuple(FEATURES)),
    ]
    assert collect_sorted_rows(find_consistency_violations(raw, checks)) == [
        ("b", "all", 1000, 100)
    ]
    assert collect_sorted_rows(
        find_consistency_violations(raw, checks[:1], tolerance=0.5)
    ) == [("a", "in_fat", 1, 0)]


def test_consistency_checks_ignore_out_of_range_values(spark):
    rows = [("negative", -5, 1), ("huge", 1, 1001), ("edge", 0, 1000)]
    raw_df = create_local_dataframe(
        spark, rows, "_id string, fat_100g double, salt_100g double"
    )
    violations_df = find_consistency_violations(
        raw_df, [ConsistencyCheck("in_fat", ("salt_100g",), "fat_100g")]
    )
    assert collect_sorted_rows(violations_df) == [("edge", "in_fat", 1000, 0)]


def test_cardinalities_count_distinct_raw_values(raw):
    assert collect_sorted_rows(
        profiling.estimate_cardinalities(
            raw.selectExpr("*", "CAST(NULL AS date) AS day")
        )
    ) == [
        (0, "_id", 7, 7),
        (1, "brands", 6, 5),
        (2, "fat_100g", 6, 5),
        (3, "salt_100g", 5, 5),
        (4, "day", 0, 0),
    ]


def test_merged_moments_are_numerically_stable_with_large_offset(spark):
    values = 1e9 + np.random.default_rng(3).random((50, 1))
    df, features = matrix_table(spark, np.hstack([values, np.full((50, 1), 0.1)]))
    parts = [
        df.filter(predicate) for predicate in ("row_id = 0", "row_id > 0", "row_id < 0")
    ]
    first_df, second_df, empty_df = (
        cell_moments(feature_cells(part, features), features) for part in parts
    )
    varying, constant = sorted(
        merge_moments(first_df.union(second_df).union(empty_df)).collect()
    )
    assert (varying.n, varying.min, varying.max) == (50, values.min(), values.max())
    assert (varying.mean, varying.std) == pytest.approx(
        (values.mean(), values.std(ddof=1)), rel=1e-6
    )
    assert constant.std == 0


def test_correlations_are_shift_and_scale_invariant(spark):
    x, y = np.random.default_rng(4).normal(size=(2, 40))
    df, features = matrix_table(
        spark, np.column_stack([x, 1e8 + 3 * x, 1e-9 * (y - x), [0.1] * 40])
    )
    correlations = {
        row[:2]: row[2] for row in compute_correlations(df, features).collect()
    }
    assert len(correlations) == 6
    assert correlations["x0", "x1"] == pytest.approx(1)
    assert correlations["x1", "x2"] == pytest.approx(np.corrcoef(x, y - x)[0, 1])
    assert correlations["x0", "x3"] is None


@pytest.mark.parametrize("rows", [0, 1])
def test_correlations_are_null_with_fewer_than_two_rows(spark, rows):
    df, features = matrix_table(spark, [[1, 2]])
    assert collect_sorted_rows(compute_correlations(df.limit(rows), features)) == [
        ("x0", "x1", None)
    ]
