"""Queries that profile the raw catalogue and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import KEY, get_feature_columns, get_nutrient_columns
from pantrylens.clustering.features import compute_correlations
from pantrylens.operators import cleaning, consistency, medians, profiling
from pantrylens.operators.cells import feature_cells
from pantrylens.operators.ordering import preview
from pantrylens.plans.mart import freeze_rules
from pantrylens.queries.dataset import Dataset
from pantrylens.sources.collections import read_collection
from pantrylens.sources.rules import read_rules

PREVIEW_ROWS = 5
PREVIEW_COLUMNS = (
    KEY,
    "code",
    "product_name",
    "brands",
    "ingredients_text",
    "energy_kcal_100g",
    "sugars_100g",
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's row and column counts at the raw, selected and cleaned stages."""
    return profiling.shape_by_cleaning_stage(
        Dataset(spark, data_dir).table("products_raw")
    )


def preview_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw products in key order, without truncating values."""
    raw_df = Dataset(spark, data_dir).table("products_raw")
    return preview(raw_df.select(*PREVIEW_COLUMNS), PREVIEW_ROWS, KEY)


def numeric_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and cast nutrients to double, keeping missing values and outliers."""
    raw_df, nutrient_cols = _load_raw_and_nutrient_columns(spark, data_dir)
    return cleaning.cast_numeric(cleaning.select_by_suffix(raw_df), nutrient_cols)


def filled_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and zero-filled nutrients of non-empty products, keeping outliers."""
    raw_df, nutrient_cols = _load_raw_and_nutrient_columns(spark, data_dir)
    usable_df = cleaning.drop_empty_rows(
        cleaning.select_by_suffix(raw_df), nutrient_cols
    )
    return cleaning.fill_missing(usable_df, nutrient_cols)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and cleaned nutrients of every usable product."""
    return Dataset(spark, data_dir).clean_products()


def clean_products_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean products using the per-nutrient bounds and replacement values in the rules table."""
    data = Dataset(spark, data_dir)
    rules = read_rules(spark, data.location("nutrient_rules"), own_bounds=True)
    return cleaning.clean(cleaning.select_by_suffix(data.table("products_raw")), rules)


def suggest_nutrient_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive cleaning rules from the catalogue's medians and observed value ranges."""
    data = Dataset(spark, data_dir)
    freeze_rules(spark, data.location("products_raw"), data.output("rules"), widen=True)
    return read_collection(spark, data.output("rules"))


def describe_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each nutrient before and after outlier replacement."""
    raw_df, nutrient_cols = _load_raw_and_nutrient_columns(spark, data_dir)
    return profiling.describe_repair(
        raw_df, cleaning.compute_median_rules(raw_df, nutrient_cols)
    )


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier value and the median that replaces it."""
    raw_df, nutrient_cols = _load_raw_and_nutrient_columns(spark, data_dir)
    return profiling.find_outliers(
        raw_df, cleaning.compute_median_rules(raw_df, nutrient_cols)
    )


def column_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median of each zero-filled nutrient."""
    raw_df, nutrient_cols = _load_raw_and_nutrient_columns(spark, data_dir)
    return medians.approximate_medians(
        cleaning.explode_filled_cells(raw_df, nutrient_cols), nutrient_cols
    )


def column_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of each nutrient, with and without zero-filling."""
    return profiling.measure_zero_fill_effect(
        Dataset(spark, data_dir).table("products_raw")
    )


def nutrient_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles and quartiles of each nutrient's finite values to help set bounds."""
    raw_df, nutrient_cols = _load_raw_and_nutrient_columns(spark, data_dir)
    return medians.approximate_quantiles(
        feature_cells(raw_df, nutrient_cols), nutrient_cols
    )


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column."""
    return profiling.estimate_cardinalities(
        Dataset(spark, data_dir).table("products_raw")
    )


def nutrient_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparsable, out-of-range and valid values of each nutrient."""
    return profiling.nutrient_quality(Dataset(spark, data_dir).table("products_raw"))


def nutrient_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with inconsistent nutrient values, such as sugars exceeding carbohydrates."""
    return consistency.find_consistency_violations(
        Dataset(spark, data_dir).table("products_raw")
    )


def brand_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that cleaning drops or corrects, by brand."""
    return profiling.brand_quality(Dataset(spark, data_dir).table("products_raw"))


def empty_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products dropped for having no usable nutrient values, with the reason."""
    return profiling.dropped_products(
        Dataset(spark, data_dir).table("products_raw"), [KEY, "code"]
    )


def nutrient_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations to identify redundant training features."""
    training_df = Dataset(spark, data_dir).table("processed_products")
    return compute_correlations(training_df, get_feature_columns(training_df.columns))


def _load_raw_and_nutrient_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    raw_df = Dataset(spark, data_dir).table("products_raw")
    return raw_df, get_nutrient_columns(raw_df.columns)
