"""Tests for the cleaning operators, using small DataFrames of synthetic dirty data."""

import pytest
from pyspark.sql import functions as F

from pantrylens.functions.numbers import to_double_array
from pantrylens.operators import cleaning
from pantrylens.operators.cleaning import RepairRule
from pantrylens.plans.mart import freeze_rules
from pantrylens.sources.rules import RULE_SCHEMA, read_rules
from pantrylens.sources.tables import create_local_dataframe
from tests.support import INF, NAN, append_parquet_file, collect_sorted_rows, settings

FEATURES = ["a_100g", "b-x.y_100g"]
COLUMNS = "_id string, note string, a_100g string, `b-x.y_100g` double"
DIRTY_ROWS = [
    ("r1", "plain", "10", 1.0),
    ("r2", "nothing stated", None, None),
    ("r3", "only rubbish", "n/a", NAN),
    ("r4", "below the range", "-5", 2.0),
    ("r5", "at the upper bound", " 1e3 ", None),
    ("r6", "above the range", "1000.5", 3.0),
    ("r7", "infinite", "+20", INF),
    ("r8", "at the lower bound", "0", 4.0),
]
CLEAN_ROWS = [
    ("r1", 10, 1),
    ("r4", 10, 2),
    ("r5", 1000, 0),
    ("r6", 10, 3),
    ("r7", 20, 2),
    ("r8", 0, 4),
]


@pytest.fixture
def dirty(spark):
    return create_local_dataframe(spark, DIRTY_ROWS, COLUMNS)


@pytest.mark.parametrize("accuracy", [None, 1000])
def test_clean_drops_empty_rows_fills_nulls_and_replaces_outliers(dirty, accuracy):
    assert (
        collect_sorted_rows(cleaning.clean(dirty, accuracy=accuracy).drop("note"))
        == CLEAN_ROWS
    )


def test_clean_vectors_match_and_substitute_for_feature_columns(dirty):
    vectors_df = cleaning.clean_vectors(dirty, FEATURES[::-1])
    assert collect_sorted_rows(vectors_df) == [
        (key, [b, a]) for key, a, b in CLEAN_ROWS
    ]
    assert (
        vectors_df.select("_id", to_double_array(vectors_df, FEATURES[::-1])).columns
        == vectors_df.columns
    )
    with pytest.raises(ValueError, match="lacks these columns"):
        to_double_array(vectors_df, FEATURES)


def test_clean_does_not_depend_on_ansi_mode(spark, dirty):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert collect_sorted_rows(cleaning.clean(dirty).drop("note")) == CLEAN_ROWS


def test_chained_steps_match_clean(dirty):
    numeric_df = cleaning.cast_numeric(cleaning.select_by_suffix(dirty), FEATURES)
    filled_df = cleaning.fill_missing(
        cleaning.drop_empty_rows(numeric_df, FEATURES), FEATURES
    )
    rules = cleaning.compute_median_rules(filled_df, FEATURES)
    assert rules == {"a_100g": RepairRule(10), "b-x.y_100g": RepairRule(2)}
    assert (
        collect_sorted_rows(cleaning.replace_outliers(filled_df, rules)) == CLEAN_ROWS
    )


def test_column_selection_is_case_sensitive_and_puts_key_first(spark):
    df = create_local_dataframe(
        spark, [], "b_100g int, x_100G int, per_100g_basis int, _id int, a_100g int"
    )
    assert cleaning.select_by_suffix(df).columns == ["_id", "b_100g", "a_100g"]
    assert cleaning.select_from_position(df, 3).columns == ["_id", "a_100g"]


def test_empty_column_selection_raises(dirty):
    with pytest.raises(ValueError, match="no column name ends in"):
        cleaning.select_by_suffix(dirty, "_mg")
    with pytest.raises(ValueError, match="none at position 88"):
        cleaning.select_from_position(dirty)
    with pytest.raises(ValueError, match="at least one feature"):
        cleaning.drop_empty_rows(dirty, [])


def test_cast_parses_numeric_strings_and_nulls_invalid_values(spark):
    cases = {"007": 7, ".5": 0.5, "+4": 4, "1E-2": 0.01, "\t3 ": 3, "-Infinity": -INF}
    cases |= dict.fromkeys(["", " ", "1,5", "<0.5", "12 g", "-", "true", "\u00a01"])
    df = create_local_dataframe(
        spark, [(text, text) for text in cases], "text string, x string"
    )
    assert dict(cleaning.cast_numeric(df, ["x"]).collect()) == cases


def test_booleans_and_dates_cast_to_null(spark):
    df = spark.sql("SELECT true AS a, DATE'2025-03-01' AS b, 3 AS c")
    assert collect_sorted_rows(cleaning.cast_numeric(df, ["a", "b", "c"])) == [
        (None, None, 3.0)
    ]


def test_drop_empty_rows_can_keep_nan_rows(dirty):
    non_empty_df = cleaning.drop_empty_rows(dirty, FEATURES, nan_is_missing=False)
    assert {row[0] for row in DIRTY_ROWS} - {
        row[0] for row in non_empty_df.collect()
    } == {"r2"}


def test_out_of_range_median_still_replaces_outliers(spark):
    df = create_local_dataframe(
        spark, [(v,) for v in (5, 1200, 1500, 9000)], "energy_100g double"
    )
    assert collect_sorted_rows(cleaning.clean(df)) == [(5,), (1200,), (1200,), (1200,)]


def test_infinite_median_renders_as_valid_literal(spark):
    df = create_local_dataframe(spark, [(-1,), (INF,), (INF,)], "a_100g double")
    assert collect_sorted_rows(cleaning.clean(df)) == [(INF,)] * 3


def test_clean_returns_empty_dataframe_when_no_rows_are_usable(dirty):
    assert cleaning.clean(dirty.filter("_id IN ('r2', 'r3')")).count() == 0


def test_supplied_rules_with_default_and_per_feature_bounds(spark, at):
    rules_path = append_parquet_file(
        at("rules"), [("ph_100g", 2, 14, 7), ("score_100g", -15, 40, -1)], RULE_SCHEMA
    )
    products_df = create_local_dataframe(
        spark, [(None, -3), (20, 2000)], "ph_100g double, score_100g int"
    )
    default_rules = read_rules(spark, rules_path)
    per_feature_rules = read_rules(spark, rules_path, own_bounds=True)
    assert collect_sorted_rows(cleaning.clean(products_df, default_rules)) == [
        (0, -1),
        (20, -1),
    ]
    assert collect_sorted_rows(cleaning.clean(products_df, per_feature_rules)) == [
        (7, -3),
        (7, -1),
    ]
    with pytest.raises(ValueError, match="several rules for ph_100g"):
        read_rules(
            spark, append_parquet_file(rules_path, [("ph_100g", 0, 1, 0)], RULE_SCHEMA)
        )


def test_frozen_rules_match_computed_median_rules(spark, dirty, at):
    freeze_rules(
        spark, append_parquet_file(at("raw"), DIRTY_ROWS, COLUMNS), at("rules")
    )
    assert (
        collect_sorted_rows(
            cleaning.clean(dirty, read_rules(spark, at("rules"))).drop("note")
        )
        == CLEAN_ROWS
    )


def test_widen_rule_bounds_ignores_non_finite_values(dirty):
    widened_rules = cleaning.widen_rule_bounds(
        dirty, cleaning.compute_median_rules(dirty, FEATURES)
    )
    assert widened_rules == {
        "a_100g": RepairRule(10, -5, 1000.5),
        "b-x.y_100g": RepairRule(2, 0, 1000),
    }


def test_wide_string_dataframe_can_be_joined_after_cleaning(spark):
    feature_cols = [f"f-{i}_100g" for i in range(121)]
    sparse_exprs = [
        f"if(id % 121 = {i}, '5', NULL) AS `{name}`"
        for i, name in enumerate(feature_cols[:60])
    ]
    non_numeric_exprs = [f"concat(id, ' g') AS `{name}`" for name in feature_cols[60:]]
    wide_df = spark.range(121).selectExpr("id", *sparse_exprs, *non_numeric_exprs)
    non_empty_df = cleaning.drop_empty_rows(
        cleaning.cast_numeric(wide_df, feature_cols), feature_cols
    )
    assert (
        len(non_empty_df.join(spark.range(200), "id").filter(F.col("id") > 9).collect())
        == 50
    )
