"""Queries that run a stream over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY, get_nutrient_columns
from pantrylens.functions.numbers import count_numeric_values
from pantrylens.operators.cells import feature_name
from pantrylens.queries.dataset import Dataset
from pantrylens.sources.collections import read_collection
from pantrylens.sources.labels import LabelStore
from pantrylens.streaming import centres, exports, labels, retraining, statistics


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports into a collection and count documents and nutrient values per file."""
    data = Dataset(spark, data_dir)
    exports.follow_exports(
        spark, data.export_files(), data.output("collection"), data.output("checkpoint")
    ).awaitTermination()
    ingested_df = read_collection(spark, data.output("collection"))
    value_count = count_numeric_values(
        ingested_df, get_nutrient_columns(ingested_df.columns)
    )
    return (
        ingested_df.select("file_name", value_count.alias("amounts"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.col("amounts") > 0).alias("n_with_nutrients"),
            F.sum("amounts").alias("n_values"),
        )
    )


def stream_score_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of fetched slices and return each stored label with its payload ID."""
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    labels.follow_fetches(
        spark,
        data.location("slice_payloads"),
        data.model_folder(),
        store_path,
        data.output("quarantine"),
        data.output("checkpoint"),
    ).awaitTermination()
    return (
        LabelStore(spark, store_path)
        .read()
        .selectExpr(KEY, "cluster", "source_id AS payload_id")
    )


def stream_store_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads into the label store and return labels with post IDs and write counts."""
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    labels.follow_posts(
        spark,
        data.location("prediction_posts"),
        store_path,
        data.output("quarantine"),
        data.output("checkpoint"),
    ).awaitTermination()
    labels_df = LabelStore(spark, store_path).read()
    return labels_df.selectExpr(KEY, "cluster", "source_id AS post_id", "n_writes")


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the product document stream and return each stored label with its update ID."""
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    labels.follow_documents(
        spark,
        data.location("product_docs"),
        data.location("nutrient_rules"),
        data.model_folder(),
        store_path,
        data.output("quarantine"),
        data.output("checkpoint"),
    ).awaitTermination()
    return (
        LabelStore(spark, store_path)
        .read()
        .selectExpr(KEY, "cluster", "source_id AS update_id")
    )


def stream_running_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics for each cleaned nutrient in the product document stream."""
    data = Dataset(spark, data_dir)
    statistics.follow_moments(
        spark,
        data.location("product_docs"),
        data.location("nutrient_rules"),
        data.output("moments"),
        data.output("checkpoint"),
    ).awaitTermination()
    return (
        statistics.open_moments_table(spark, data.output("moments"))
        .read()
        .drop("position")
    )


def stream_daily_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product updates by event date and cluster, including late arrivals."""
    data = Dataset(spark, data_dir)
    statistics.follow_daily_counts(
        spark,
        data.location("product_docs"),
        data.location("nutrient_rules"),
        data.model_folder(),
        data.output("counts"),
        data.output("checkpoint"),
    ).awaitTermination()
    return statistics.open_daily_counts_table(spark, data.output("counts")).read()


def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's centres after daily updates from the product document stream."""
    data = Dataset(spark, data_dir)
    model_path = data.model_folder()
    centres.follow_centres(
        spark,
        data.location("product_docs"),
        data.location("nutrient_rules"),
        model_path,
        data.output("history"),
        data.output("checkpoint"),
    ).awaitTermination()
    return (
        centres.latest_centres(spark, model_path, data.output("history"))
        .select(
            "cluster", "n_versions", F.posexplode("centre").alias("position", "centre")
        )
        .select(
            "cluster",
            feature_name(data.models["current"].inputs),
            "centre",
            "n_versions",
        )
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over the `documents` table."""
    data = Dataset(spark, data_dir)
    statistics.follow_words(
        spark,
        data.location("documents"),
        data.output("counts"),
        data.output("checkpoint"),
    ).awaitTermination()
    return statistics.open_word_counts_table(spark, data.output("counts")).read()


def stream_retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the product document stream, retraining on drift, and return the stored labels.

    `source` indicates whether a label was imported, scored from a document or changed by
    relabelling the catalogue. `update_id` identifies the product's latest usable version, and
    `n_retrainings` is the number of times the model was replaced.
    """
    data = Dataset(spark, data_dir)
    store_path = data.label_store()
    retraining.follow_and_retrain(
        spark,
        data.location("product_docs"),
        data.location("products_raw"),
        data.location("nutrient_rules"),
        data.model_folder(),
        store_path,
        data.output("workshop"),
        data.output("checkpoint"),
    ).awaitTermination()
    generation = (
        retraining.RetrainingWorkspace(spark, data.output("workshop"))
        .status()
        .generation
    )
    labels_df = (
        LabelStore(spark, store_path)
        .read()
        .withColumn("n_retrainings", F.lit(generation))
    )
    return labels_df.selectExpr(
        KEY, "cluster", "source", "source_id AS update_id", "n_retrainings"
    )
