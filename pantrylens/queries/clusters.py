"""Queries that apply the saved models, and profile and compare their clusters."""

from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import KEY, ROW_KEY, get_feature_columns, get_nutrient_columns
from pantrylens.clustering import comparison, evaluation, reports, scoring
from pantrylens.clustering.model import ClusterModel
from pantrylens.operators.cleaning import clean_vectors, compute_median_rules
from pantrylens.queries.dataset import Dataset
from pantrylens.sources.rules import read_rules


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue products in each cluster of the current model."""
    return reports.sizes(*_load_catalogue_and_model(Dataset(spark, data_dir)))


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products closest to each centroid, to help name the clusters."""
    products_df, model = _load_catalogue_and_model(
        Dataset(spark, data_dir), "product_name"
    )
    return reports.find_representatives(products_df, model, keep=["product_name"])


def cluster_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 products farthest from their centroid (likely in-range data entry errors)."""
    return reports.find_anomalies(*_load_catalogue_and_model(Dataset(spark, data_dir)))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cleaned nutrient's drift from the current model's training statistics."""
    products_df, model = _load_catalogue_and_model(Dataset(spark, data_dir))
    return reports.feature_drift(products_df, model.scaler)


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster assignments under median imputation and per-nutrient cleaning rules."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset.table("products_raw")
    current_rules = compute_median_rules(raw_df, get_nutrient_columns(raw_df.columns))
    proposed_rules = read_rules(
        spark, dataset.location("nutrient_rules"), own_bounds=True
    )
    return comparison.compare_cleaning_rules(
        raw_df, dataset.models["current"], current_rules, proposed_rules
    )


def stale_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored labels with the current model's predictions."""
    dataset = Dataset(spark, data_dir)
    predictions_df = scoring.label(*_load_catalogue_and_model(dataset), KEY)
    return comparison.compare_stored_labels(
        dataset.table("products_clusters"), predictions_df
    )


def assign_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's two nearest clusters, to show assignment confidence."""
    dataset = Dataset(spark, data_dir)
    return scoring.compute_margins(
        dataset.table("processed_products"), dataset.models["current"], ROW_KEY
    )


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's within-cluster sum of squares, per cluster and in total."""
    dataset = Dataset(spark, data_dir)
    return evaluation.cluster_costs(dataset.table("processed_products"), dataset.models)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's mean silhouette score over the full training table."""
    dataset = Dataset(spark, data_dir)
    return evaluation.silhouette_scores(
        dataset.table("processed_products"), dataset.models
    )


def silhouette_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training row's silhouette score and nearest neighbouring cluster."""
    dataset = Dataset(spark, data_dir)
    training_df = dataset.table("processed_products")
    return evaluation.row_silhouettes(training_df, dataset.models["current"], ROW_KEY)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's nutrient means and flag its five most distinctive nutrients."""
    dataset = Dataset(spark, data_dir)
    return reports.profile_clusters(
        dataset.table("processed_products"), dataset.models["current"]
    )


def cluster_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's approximate nutrient medians, which are robust to heavy tails."""
    dataset = Dataset(spark, data_dir)
    training_df = dataset.table("processed_products")
    return reports.compute_cluster_medians(
        training_df, dataset.models["current"], get_feature_columns(training_df.columns)
    )


def model_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster migration matrix from the current model to the candidate model."""
    dataset = Dataset(spark, data_dir)
    training_df = dataset.table("processed_products")
    return comparison.compute_migration_matrix(
        training_df, dataset.models["current"], dataset.models["candidate"]
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index on the training rows for each pair of saved models."""
    dataset = Dataset(spark, data_dir)
    return comparison.compute_adjusted_rand_index(
        dataset.table("processed_products"), dataset.models
    )


def _load_catalogue_and_model(
    dataset: Dataset, *keep: str
) -> tuple[DataFrame, ClusterModel]:
    """Return the cleaned catalogue as feature vectors, along with the current model."""
    model = dataset.models["current"]
    return (
        clean_vectors(dataset.table("products_raw"), model.inputs, [KEY, *keep]),
        model,
    )
