"""Queries that score products into the label store and evaluate the stored labels."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY, get_nutrient_columns
from pantrylens.errors import EmptyInputError
from pantrylens.operators import label_reports
from pantrylens.operators.cleaning import drop_empty_rows
from pantrylens.operators.merging import shuffle_join
from pantrylens.plans import mart, predictions, scoring, training
from pantrylens.queries.dataset import Dataset
from pantrylens.sources.collections import named_collection, read_collection
from pantrylens.sources.labels import CATALOGUE_SOURCE, LabelStore, read_labels


def predict_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training files with the current model and return all columns plus `cluster`."""
    data = Dataset(spark, data_dir)
    output_path = data.output("labelled")
    scoring.predict_files(
        spark, data.training_files(), data.model_folder(), output_path
    )
    return read_collection(spark, output_path)


def score_slices_and_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all fetched slices, upsert their labels and return the updated label store."""
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    payloads_path = data.location("slice_payloads")
    scoring.score_fetches(
        spark, payloads_path, data.model_folder(), store_path, data.output("quarantine")
    )
    return read_labels(spark, store_path)


def upsert_labels_to_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploads and scored slices into a collection and return each label with its source."""
    data = Dataset(spark, data_dir)
    address = data.output("server"), "catalogue", "products_clusters"
    collection = named_collection(spark, *address)
    collection.replace(data.table("products_clusters"))
    input_paths = data.location("prediction_posts"), data.location("slice_payloads")
    predictions.upsert_labels(
        spark, *input_paths, data.model_folder(), *address, data.output("journal")
    )
    latest_writes_df = read_collection(
        spark, data.output(f"journal/{predictions.LATEST_WRITES}")
    )
    return shuffle_join(
        collection.read(), latest_writes_df.select(KEY, "source"), KEY, "left"
    )


def score_mart_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart, score its JSON slices and return the updated label store."""
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    mart.publish_mart(spark, data.location("products_raw"), data.output("mart"))
    scoring.score_mart(spark, data.output("mart"), data.model_folder(), store_path)
    return read_labels(spark, store_path)


def refresh_catalogue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full catalogue and return the updated and previous labels."""
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    scoring.refresh_labels(
        spark, data.location("products_raw"), data.model_folder(), store_path
    )
    return _with_previous_labels(data, store_path).select(
        KEY, "cluster", "previous_cluster"
    )


def score_unlabelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled products and return the updated label store."""
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    scoring.score_unlabelled(
        spark, data.location("products_raw"), data.model_folder(), store_path
    )
    is_new = F.col("source") == CATALOGUE_SOURCE
    return (
        LabelStore(spark, store_path)
        .read()
        .select(KEY, "cluster", is_new.alias("is_new"))
    )


def retrain_and_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the catalogue and return the updated and previous labels."""
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    model_path = data.output("model")
    # With no usable products, skip retraining and leave the label store unchanged.
    with suppress(EmptyInputError):
        training.retrain_catalogue(
            spark, data.location("products_raw"), model_path, store_path
        )
    raw_df = data.table("products_raw")
    usable_df = drop_empty_rows(
        raw_df, get_nutrient_columns(raw_df.columns)
    ).selectExpr(KEY, "true AS rescored")
    labels_df = _with_previous_labels(data, store_path).select(
        KEY, "cluster", "previous_cluster"
    )
    return shuffle_join(labels_df, usable_df, KEY, "left").fillna({"rescored": False})


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlabelled products and orphaned or invalid labels."""
    return label_reports.find_coverage_problems(
        *_load_products_and_labels(spark, data_dir)
    )


def brand_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each brand's products across the stored clusters."""
    return label_reports.brand_cluster_distribution(
        *_load_products_and_labels(spark, data_dir)
    )


def cluster_category_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the purity of each stored cluster against the catalogue's food categories."""
    return label_reports.category_purity(*_load_products_and_labels(spark, data_dir))


def barcode_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate barcodes whose products are assigned to different clusters."""
    return label_reports.find_barcode_conflicts(
        *_load_products_and_labels(spark, data_dir)
    )


def cluster_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent ingredient words in each stored cluster."""
    return label_reports.top_ingredient_words(
        *_load_products_and_labels(spark, data_dir)
    )


def _load_products_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = Dataset(spark, data_dir)
    return data.table("products_raw"), data.table("products_clusters")


def _with_previous_labels(data: Dataset, store_path: str) -> DataFrame:
    previous_df = data.table("products_clusters").withColumnRenamed(
        "cluster", "previous_cluster"
    )
    return shuffle_join(
        LabelStore(data.spark, store_path).read(), previous_df, KEY, "left"
    )
