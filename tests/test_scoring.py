"""Test model scoring, evaluation, reporting and comparison on hand-computed cases."""

from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose

from pantrylens.clustering import comparison, evaluation, features, reports, scoring
from pantrylens.operators import label_reports
from pantrylens.operators.cleaning import RepairRule
from pantrylens.sources.tables import create_local_dataframe
from tests import brute_force as plain
from tests.support import LABELS, NAN, make_model, matrix_table, collect_sorted_rows


def test_predict_matches_features_by_name_and_ignores_constant_features(spark):
    model = make_model(
        ["b-1", "a.0", "c"], [[0, 0, 0], [1, -1, 0]], [10, 0, 5], [2, 1, 0]
    )
    rows = [("x", -1, 1e9, "12"), ("y", 0, 0.0, "10")]
    df = create_local_dataframe(
        spark, rows, "name string, `a.0` int, c double, `b-1` string"
    )
    assert collect_sorted_rows(scoring.predict(df, model)) == [
        (*rows[0], 1),
        (*rows[1], 0),
    ]
    with pytest.raises(ValueError, match="lacks these columns: b-1, c"):
        scoring.predict(df.drop("b-1", "c"), model)


def test_ties_resolve_to_lowest_cluster_id(spark):
    df, input_cols = matrix_table(spark, [[0], [3]])
    model = make_model(input_cols, [[3], [1], [-1], [3]])
    assert collect_sorted_rows(scoring.compute_margins(df, model, "row_id")) == [
        (0, 1, 1, 2, 1),
        (1, 0, 0, 3, 0),
    ]
    assert collect_sorted_rows(scoring.label(df, model, "row_id")) == [(0, 1), (1, 0)]


@pytest.mark.parametrize("gap", [None, NAN])
def test_missing_feature_value_raises_with_column_name(spark, gap):
    df = create_local_dataframe(spark, [(1, gap)], "fine double, spoilt double")
    with pytest.raises(Exception, match="values: spoilt"):
        scoring.predict(df, make_model(df.columns, [[0, 0]])).collect()
    with pytest.raises(Exception, match="no number in the feature spoilt"):
        features.assemble_features(df, df.columns).collect()
    with pytest.raises(ValueError, match="values: spoilt"):
        features.fit_scaler(df, df.columns)


def test_standardize_uses_sample_standard_deviation(spark):
    df, input_cols = matrix_table(spark, [[1, 0.7], [2, 0.7], [3, 0.7]])
    scaled_df = features.standardize(df, features.fit_scaler(df, input_cols))
    assert collect_sorted_rows(scaled_df) == [(0, -1, 0), (1, 0, 0), (2, 1, 0)]


def test_cluster_costs_use_stored_centres(spark):
    df, _ = matrix_table(spark, [[1, 5], [2, 5], [9, 8]])
    models = {
        "wide": make_model(["x0", "x1"], [[0, 5], [50, 0], [9, 7]]),
        "narrow": make_model(["x1"], [[5], [6]]),
    }
    assert collect_sorted_rows(evaluation.cluster_costs(df, models)) == [
        ("narrow", 0, 2, 0, 4),
        ("narrow", 1, 1, 4, 4),
        ("wide", 0, 2, 5, 6),
        ("wide", 1, 0, 0, 6),
        ("wide", 2, 1, 1, 6),
    ]


def test_silhouettes_match_pairwise_reference(spark):
    values = np.vstack(
        [np.random.default_rng(4).normal(size=(60, 2)), [[0, 0]] * 20, [[40, 0]]]
    )
    df, input_cols = matrix_table(spark, values)
    model = make_model(input_cols, [[-1, 0], [1, 0.5], [0, 900], [39, 0], [0, -1.5]])
    labels = plain.squared_distances(values, model.centres).argmin(axis=1)
    actual = np.array(
        collect_sorted_rows(evaluation.row_silhouettes(df, model, "row_id"))
    )
    assert_allclose(actual[:, 3], plain.silhouettes(values, labels), atol=1e-12)
    assert actual[-1, 3] == 0
    assert 2 not in actual[:, 2]


def test_silhouette_is_null_with_fewer_than_two_non_empty_clusters(spark):
    df, input_cols = matrix_table(spark, [[1], [2], [3]])
    models = {
        "one": make_model(input_cols, [[2], [99]]),
        "two": make_model(input_cols, [[1.5], [3]]),
    }
    assert collect_sorted_rows(evaluation.silhouette_scores(df, models)) == [
        ("one", 1, None),
        ("two", 2, 0.25),
    ]
    row_scores_df = evaluation.row_silhouettes(df, models["one"], "row_id")
    assert collect_sorted_rows(row_scores_df)[0] == (0, 0, None, None)
    assert collect_sorted_rows(evaluation.silhouette_scores(df.limit(0), models))[
        0
    ] == ("one", 0, None)


def test_adjusted_rand_index_matches_pair_counting_reference(spark):
    values = np.random.default_rng(5).normal(size=(40, 2))
    df, input_cols = matrix_table(spark, values)
    centres = {
        "a": [[-1, 0], [1, 0]],
        "B": [[1, 0], [-1, 0]],
        "c": [[0, 1], [1, 0], [-1, -1]],
    }
    models = {name: make_model(input_cols, rows) for name, rows in centres.items()}
    same_cluster = {
        name: np.array(
            [
                x == y
                for x, y in combinations(
                    plain.squared_distances(values, rows).argmin(1), 2
                )
            ]
        )
        for name, rows in centres.items()
    }
    shared_pairs, (pairs_a, pairs_c) = (same_cluster["a"] & same_cluster["c"]).sum(), (
        same_cluster["a"].sum(),
        same_cluster["c"].sum(),
    )
    chance_pairs = pairs_a * pairs_c / len(same_cluster["a"])
    expected_ari = pytest.approx(
        (shared_pairs - chance_pairs) / ((pairs_a + pairs_c) / 2 - chance_pairs)
    )
    assert collect_sorted_rows(comparison.compute_adjusted_rand_index(df, models)) == [
        ("B", "a", 1),
        ("B", "c", expected_ari),
        ("a", "c", expected_ari),
    ]


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_adjusted_rand_index_defaults_to_one_when_undefined(spark, rows):
    df, input_cols = matrix_table(spark, [[0]] * 3)
    models = {
        "a": make_model(input_cols, [[0], [9]]),
        "b": make_model(input_cols, [[9], [0]]),
    }
    assert collect_sorted_rows(
        comparison.compute_adjusted_rand_index(df.limit(rows), models)
    ) == [("a", "b", 1)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 6).flatmap(lambda k: arrays(int, (k, k), elements=st.integers(0, 9)))
)
def test_linear_assignment_maximizes_total_gain(gains):
    row_indices = range(len(gains))
    assignment = comparison.solve_linear_assignment(gains)
    assert sorted(assignment) == list(row_indices)
    assert gains[row_indices, assignment].sum() == max(
        gains[row_indices, permutation].sum()
        for permutation in permutations(row_indices)
    )


def test_cluster_reports(spark):
    df, input_cols = matrix_table(spark, [[0, 0, 1], [0, 0, 1], [2, -2, 1], [10, 3, 5]])
    model = make_model(input_cols, [[0, 0, 0], [99, 0, 0], [10, 0, 0]], stds=[1, 1, 0])
    assert collect_sorted_rows(reports.sizes(df, model)) == [
        (0, 3, 0.75),
        (1, 0, 0),
        (2, 1, 0.25),
    ]
    assert collect_sorted_rows(
        reports.find_representatives(df, model, n=2, key="row_id")
    ) == [
        (0, 1, 0, 0),
        (0, 2, 1, 0),
        (2, 1, 3, 9),
    ]
    assert collect_sorted_rows(
        reports.find_anomalies(df, model, n=2, key="row_id")
    ) == [
        (2, 2, 0, 8, "x0", 2),
        (3, 1, 2, 9, "x1", 3),
    ]
    markers_df = reports.profile_clusters(df, model, markers=1).filter("is_marker")
    assert collect_sorted_rows(markers_df) == [
        (0, "x0", 3, 2 / 3, 2 / 3, True),
        (2, "x0", 1, 10, 10, True),
    ]
    assert collect_sorted_rows(reports.feature_drift(df, model.scaler))[2] == (
        "x2",
        2,
        2,
        None,
        None,
        True,
    )


def test_cluster_reports_on_empty_input(spark):
    df, input_cols = matrix_table(spark, [[0]])
    model = make_model(input_cols, [[0], [1]], stds=[0])
    assert collect_sorted_rows(reports.sizes(df.limit(0), model)) == [
        (0, 0, None),
        (1, 0, None),
    ]
    drift_df = reports.feature_drift(df.limit(0), model.scaler)
    assert collect_sorted_rows(drift_df) == [("x0", None, None, None, None, False)]


def test_label_reports_join_stored_labels_to_products(spark):
    products = [
        ("a", "Acme ", "tea", "b a b\tb", 1.0),
        ("b", "ACME", "Tea", " a\r\nc ", None),
        ("c", None, None, None, 1.0),
        ("d", "other", "tea", "unseen", 1.0),
        ("e", "other", "tea", "unseen", NAN),
    ]
    schema = "_id string, brands string, main_category string, ingredients_text string, x_100g double"
    labels_df = create_local_dataframe(
        spark, [("a", 0), ("b", 0), ("c", 5), ("gone", -1)], LABELS
    )
    input_dfs = create_local_dataframe(spark, products, schema), labels_df
    assert collect_sorted_rows(label_reports.find_coverage_problems(*input_dfs)) == [
        ("b", "empty_labelled", 0),
        ("c", "bad_cluster", 5),
        ("d", "unlabelled", None),
        ("gone", "orphan", -1),
    ]
    assert collect_sorted_rows(
        label_reports.brand_cluster_distribution(*input_dfs)
    ) == [("", 5, 1, 1, 3), ("acme", 0, 2, 1, 1.5)]
    assert collect_sorted_rows(label_reports.category_purity(*input_dfs)) == [
        (0, 2, 2, "Tea", 0.5, 1)
    ]
    assert collect_sorted_rows(label_reports.top_ingredient_words(*input_dfs, n=2)) == [
        (0, 1, "b", 2),
        (0, 2, "a", 1),
    ]


def test_duplicate_barcodes_conflict_only_when_labels_differ(spark):
    entries = [
        ("007", 3),
        ("007", 1),
        ("7", 2),
        ("8", 0),
        ("8", 0),
        (None, 0),
        (None, 1),
    ]
    rows = [(str(i), *entry) for i, entry in enumerate(entries)]
    df = create_local_dataframe(spark, rows, "_id string, code string, cluster int")
    conflicts_df = label_reports.find_barcode_conflicts(
        df.drop("cluster"), df.drop("code")
    )
    assert collect_sorted_rows(conflicts_df) == [("007", 2, 2, 1, 0.5)]


def test_migration_matrix_between_two_models(spark):
    df, input_cols = matrix_table(spark, [[0], [1], [2], [4], [9]])
    current = make_model(input_cols, [[0], [10]])
    candidate = make_model(input_cols, [[5], [0], [99]])
    migration_df = comparison.compute_migration_matrix(df, current, candidate)
    assert collect_sorted_rows(migration_df) == [
        (0, 0, 1, 0.25),
        (0, 1, 3, 0.75),
        (1, 0, 1, 1),
    ]


def test_changing_cleaning_rules_reassigns_affected_products(spark):
    raw_df = create_local_dataframe(
        spark, [("1",), ("9",), ("50",), ("2000",), ("n/a",)], "x_100g string"
    )
    current_rules = {"x_100g": RepairRule(10)}
    proposed_rules = {"x_100g": RepairRule(0, upper=20)}
    migration_df = comparison.compare_cleaning_rules(
        raw_df, make_model(["x_100g"], [[0], [10]]), current_rules, proposed_rules
    )
    assert collect_sorted_rows(migration_df) == [
        (0, 0, 1, 1),
        (1, 0, 2, 2 / 3),
        (1, 1, 1, 1 / 3),
    ]


def test_label_comparison_counts_only_products_in_both_tables(spark):
    stored_df = create_local_dataframe(
        spark, [("a", 0), ("b", 0), ("c", 7), ("gone", 0)], LABELS
    )
    rescored_df = create_local_dataframe(
        spark, [("a", 0), ("b", 1), ("c", 1), ("new", 1)], LABELS
    )
    expected = [(0, 0, 1, 0.5), (0, 1, 1, 0.5), (7, 1, 1, 1)]
    assert (
        collect_sorted_rows(comparison.compare_stored_labels(stored_df, rescored_df))
        == expected
    )
