"""Profiling and audit jobs that write one table per report and return the row counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import CLUSTER_COUNT, get_nutrient_columns
from pantrylens.clustering import evaluation, reports
from pantrylens.operators import label_reports, profiling
from pantrylens.operators.cleaning import clean_vectors, compute_median_rules
from pantrylens.plans.reporting import Report, report
from pantrylens.sources.collections import read_collection
from pantrylens.sources.labels import read_labels
from pantrylens.sources.models import load_model
from pantrylens.sources.store import StoredTable
from pantrylens.sources.workspace import materialize


def profile_collection(spark: SparkSession, collection: str, output: str) -> Report:
    """Profile raw nutrient completeness and report what cleaning would drop or replace.

    Args:
        collection: Location of the raw product collection.
        output: Output directory. Existing reports are overwritten.
    """
    raw_df = read_collection(spark, collection)
    rules = compute_median_rules(raw_df, get_nutrient_columns(raw_df.columns))
    tables = {
        "shape": profiling.shape_by_cleaning_stage(raw_df),
        "quality": profiling.nutrient_quality(raw_df),
        "statistics": profiling.describe_repair(raw_df, rules),
        "dropped": profiling.dropped_products(raw_df),
        "outliers": profiling.find_outliers(raw_df, rules),
    }
    return _write_report_tables("profile", tables, output)


def describe_clusters(
    spark: SparkSession, collection: str, model: str, output: str
) -> Report:
    """Profile a model's clusters and evaluate their fit on the cleaned collection.

    Args:
        collection: Location of the raw product collection.
        model: Directory of the saved model.
        output: Output directory. Existing reports are overwritten.
    """
    cluster_model = load_model(spark, model)
    products_df = materialize(
        clean_vectors(read_collection(spark, collection), cluster_model.inputs), "clean"
    )
    tables = {
        "sizes": reports.sizes(products_df, cluster_model),
        "profiles": reports.profile_clusters(products_df, cluster_model),
        "representatives": reports.find_representatives(products_df, cluster_model),
        "anomalies": reports.find_anomalies(products_df, cluster_model),
        "drift": reports.feature_drift(products_df, cluster_model.scaler),
        "costs": evaluation.cluster_costs(products_df, {model: cluster_model}),
        "silhouette": evaluation.silhouette_scores(products_df, {model: cluster_model}),
    }
    return _write_report_tables("clusters", tables, output)


def audit_labels(
    spark: SparkSession,
    collection: str,
    store: str,
    output: str,
    k: int = CLUSTER_COUNT,
) -> Report:
    """Report label coverage gaps and how the clusters relate to catalogue attributes.

    Args:
        collection: Location of the raw products, with barcodes, brands, categories and ingredients.
        store: A label store, or a plain table of labels.
        output: Output directory. Existing reports are overwritten.
        k: Expected number of clusters, used to validate the labels.
    """
    raw_df = read_collection(spark, collection)
    labels_df = read_labels(spark, store)
    tables = {
        "coverage": label_reports.find_coverage_problems(raw_df, labels_df, k),
        "barcodes": label_reports.find_barcode_conflicts(raw_df, labels_df),
        "brands": label_reports.brand_cluster_distribution(raw_df, labels_df),
        "categories": label_reports.category_purity(raw_df, labels_df),
        "ingredients": label_reports.top_ingredient_words(raw_df, labels_df),
    }
    return _write_report_tables("labels", tables, output)


def _write_report_tables(
    job_name: str, tables: Mapping[str, DataFrame], output: str
) -> Report:
    row_counts = {
        name: StoredTable(df.sparkSession, f"{output}/{name}").replace(df)
        for name, df in tables.items()
    }
    return report(job_name, **row_counts)
