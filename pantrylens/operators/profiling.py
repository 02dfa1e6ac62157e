"""Data profiling and data quality reports, including the effects of cleaning."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY, LOWER_BOUND, UPPER_BOUND, get_nutrient_columns
from pantrylens.functions.numbers import (
    to_double_array,
    has_numeric_value,
    has_unparsable_text,
    is_finite,
)
from pantrylens.functions.sql import array_of, quoted
from pantrylens.functions.text import normalize_brand
from pantrylens.operators.cells import (
    aggregate_cells,
    feature_cells,
    feature_name,
    explode_vector,
)
from pantrylens.operators.cleaning import (
    Rules,
    cast_numeric,
    build_cell_repair_columns,
    explode_filled_cells,
    nonzero_cells,
    select_by_suffix,
)
from pantrylens.operators.medians import exact_medians
from pantrylens.operators.moments import sample_std
from pantrylens.sources.tables import create_local_dataframe

# Relative standard error of approximate distinct counts. Estimates are almost always within 5%.
DISTINCT_COUNT_ERROR = 0.01


def shape_by_cleaning_stage(raw_df: DataFrame) -> DataFrame:
    """Return the catalogue's row and column counts at the 'raw', 'selected' and 'cleaned' stages."""
    features = get_nutrient_columns(raw_df.columns)
    selected_df = select_by_suffix(raw_df)

    def build_stage_struct(name: str, df: DataFrame, row_count_col: str) -> Column:
        text_column_count = sum(dtype == "string" for _, dtype in df.dtypes)
        return F.struct(
            F.lit(name).alias("stage"),
            F.col(row_count_col).alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(text_column_count).alias("n_text_columns"),
        )

    has_nutrients = has_numeric_value(raw_df, features)
    counts_df = raw_df.agg(
        F.count("*").alias("read"), F.count_if(has_nutrients).alias("kept")
    )
    stages = F.array(
        build_stage_struct("raw", raw_df, "read"),
        build_stage_struct("selected", selected_df, "read"),
        build_stage_struct("cleaned", cast_numeric(selected_df, features), "kept"),
    )
    return counts_df.select(F.inline(stages))


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return summary statistics (feature, n, n_infinite, mean, stddev, min, max) per feature.

    `n` counts non-null values. The mean, stddev, min and max use finite values only.
    """
    aggregates = [
        expr.alias(name) for name, expr in _summary_aggregates(F.col("value")).items()
    ]
    return aggregate_cells(feature_cells(df, features), features, *aggregates).drop(
        "position"
    )


def describe_repair(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Compute the `describe` statistics for the 'filled' and 'repaired' stages in a single pass."""
    features = list(rules)
    _, repaired_value = build_cell_repair_columns(rules)
    stages = {"filled": F.col("value"), "repaired": repaired_value}
    cells_df = explode_filled_cells(raw_df, features).withColumns(stages)
    aggregates, stage_structs = [], []
    for stage in stages:
        summary = _summary_aggregates(F.col(stage))
        aggregates += [expr.alias(f"{stage}_{name}") for name, expr in summary.items()]
        stat_cols = [F.col(f"{stage}_{name}").alias(name) for name in summary]
        stage_structs.append(
            F.struct(F.lit(stage).alias("stage"), "feature", *stat_cols)
        )
    return aggregate_cells(cells_df, features, *aggregates).select(
        F.inline(F.array(*stage_structs))
    )


def measure_zero_fill_effect(raw_df: DataFrame) -> DataFrame:
    """Measure how much filling missing values with zero lowers each nutrient's exact median.

    Returns one row (feature, n, median, n_stated, stated_median) per nutrient: the count and
    median of the zero-filled column, followed by those of the original non-missing values.
    """
    features = get_nutrient_columns(raw_df.columns)
    filled_stats = exact_medians(partial(nonzero_cells, raw_df), features)
    observed_stats = exact_medians(partial(feature_cells, raw_df), features)
    rows = [(name, *filled_stats[name], *observed_stats[name]) for name in features]
    schema = (
        "feature string, n bigint, median double, n_stated bigint, stated_median double"
    )
    return create_local_dataframe(raw_df.sparkSession, rows, schema)


def find_outliers(raw_df: DataFrame, rules: Rules, key: str = KEY) -> DataFrame:
    """Return one row (key, feature, side, old_value, new_value) per value the rules replace."""
    features = list(rules)
    outlier_side, repaired_value = build_cell_repair_columns(rules)
    return (
        explode_filled_cells(raw_df, features, keep=[key])
        .filter(outlier_side.isNotNull())
        .select(
            key,
            feature_name(features),
            outlier_side.alias("side"),
            F.col("value").alias("old_value"),
            repaired_value.alias("new_value"),
        )
    )


def estimate_cardinalities(
    df: DataFrame, rsd: float = DISTINCT_COUNT_ERROR
) -> DataFrame:
    """Estimate the number of distinct values in each column.

    Returns one row (position, column_name, n_filled, n_distinct) per column. Values are hashed
    first so that columns of any type can share a single aggregation.
    """
    quoted_names = map(quoted, df.columns)
    hashes = array_of(
        f"if({name} IS NULL, NULL, xxhash64({name}))" for name in quoted_names
    )
    counts_df = aggregate_cells(
        explode_vector(df, hashes).filter("value IS NOT NULL"),
        df.columns,
        F.count("value").alias("n_filled"),
        F.least(F.approx_count_distinct("value", rsd), F.count("value")).alias(
            "n_distinct"
        ),
    )
    return counts_df.withColumnRenamed("feature", "column_name")


def nutrient_quality(raw_df: DataFrame) -> DataFrame:
    """Count each nutrient's values in seven mutually exclusive data quality categories."""
    features = get_nutrient_columns(raw_df.columns)
    null_flags = array_of(f"{quoted(name)} IS NULL" for name in features)
    vectors_df = raw_df.select(
        to_double_array(raw_df, features).alias("amounts"), null_flags.alias("nulls")
    )
    cells_df = explode_vector(vectors_df, F.col("amounts"), keep=["nulls"]).select(
        "position", "value", F.get("nulls", "position").alias("is_null")
    )
    value, is_null = F.col("value"), F.col("is_null")
    conditions = {
        "n_null": is_null,
        "n_unparsable": ~is_null & value.isNull(),
        "n_nan": F.isnan(value),
        "n_below": value < LOWER_BOUND,
        "n_above": (value > UPPER_BOUND) & ~F.isnan(value),
        "n_zero": value == 0,
        "n_positive": (value > 0) & (value <= UPPER_BOUND),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return aggregate_cells(cells_df, features, *counts).drop("position")


def brand_quality(raw_df: DataFrame) -> DataFrame:
    """Count each brand's products that have outliers, unparsable text or no nutrient values."""
    features = get_nutrient_columns(raw_df.columns)
    products_df = raw_df.select(
        normalize_brand(F.col("brands")).alias("brand"),
        F.array_remove(to_double_array(raw_df, features), float("nan")).alias(
            "amounts"
        ),
        has_unparsable_text(raw_df, features).alias("has_bad_text"),
    )
    min_amount = F.array_min("amounts")
    max_amount = F.array_max("amounts")
    return products_df.groupBy("brand").agg(
        F.count("*").alias("n_products"),
        F.count_if(min_amount.isNull()).alias("n_empty"),
        F.count_if((min_amount < LOWER_BOUND) | (max_amount > UPPER_BOUND)).alias(
            "n_with_outlier"
        ),
        F.count_if("has_bad_text").alias("n_with_bad_text"),
    )


def dropped_products(raw_df: DataFrame, keep_cols: Sequence[str] = (KEY,)) -> DataFrame:
    """Return the products dropped by cleaning, with a `reason`: 'unparsable', 'nan' or 'all_null'."""
    features = get_nutrient_columns(raw_df.columns)
    reason = (
        F.when(has_unparsable_text(raw_df, features), "unparsable")
        .when(has_numeric_value(raw_df, features, nan_is_missing=False), "nan")
        .otherwise("all_null")
    )
    return raw_df.filter(~has_numeric_value(raw_df, features)).select(
        *keep_cols, reason.alias("reason")
    )


def _summary_aggregates(value: Column) -> dict[str, Column]:
    finite_value = F.when(is_finite(value), value)
    return {
        "n": F.count(value),
        "n_infinite": F.count_if(F.abs(value) == float("inf")),
        "mean": F.avg(finite_value),
        "stddev": F.when(F.count(finite_value) > 1, sample_std(finite_value)),
        "min": F.min(finite_value),
        "max": F.max(finite_value),
    }
