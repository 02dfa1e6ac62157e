"""Queries that fit, select, save and reload models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import ROW_KEY, get_feature_columns
from pantrylens.clustering import features, kmeans, labelling, scoring, selection
from pantrylens.clustering.reports import model_parameters
from pantrylens.clustering.training_set import scaled_by
from pantrylens.functions.sql import lookup
from pantrylens.plans import end_to_end, exploration, training
from pantrylens.plans.reporting import Report
from pantrylens.queries.dataset import Dataset, empty_result_on_empty_input
from pantrylens.sources.collections import read_collection
from pantrylens.sources.labels import read_labels
from pantrylens.sources.models import load_model, save_model
from pantrylens.sources.tables import create_local_dataframe

CURVE_COLUMNS = ("k", "cluster", "centre", "n_rows", "wssse", "silhouette")


@empty_result_on_empty_input("row_id bigint, scaled_features array<double>")
def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training table and return each row's vector of z-scores."""
    training_df = Dataset(spark, data_dir).table("processed_products")
    feature_cols = get_feature_columns(training_df.columns)
    scaled_df = features.standardize(
        training_df, features.fit_scaler(training_df, feature_cols)
    )
    return features.assemble_features(
        scaled_df, feature_cols, "scaled_features"
    ).select(ROW_KEY, "scaled_features")


@empty_result_on_empty_input(
    "cluster int, feature string, position int, mean double, std double, centre double, "
    "n_rows bigint"
)
def train_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five-cluster model on the training files and return its saved parameters."""
    data = Dataset(spark, data_dir)
    metrics = training.train_model(spark, data.training_files(), data.output("model"))
    return _load_fit_parameters(spark, data.output("model"), metrics).select(
        "cluster", "feature", "position", "mean", "std", "centre", "n_rows"
    )


@empty_result_on_empty_input("row_id bigint, cluster int")
def mllib_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload built-in MLlib stages, then use them to label every training row."""
    data = Dataset(spark, data_dir)
    training.train_mllib_model(
        spark, data.location("processed_products"), data.output("model")
    )
    model = load_model(spark, data.output("model"))
    return scoring.label(data.table("processed_products"), model, ROW_KEY)


@empty_result_on_empty_input(
    "row_id bigint, old_cluster int, cluster int, sq_distance double"
)
def retrain_into_model_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved pipeline with a retrained model and return the labels from both."""
    data = Dataset(spark, data_dir)
    training_df = data.table("processed_products")
    model_path = data.output("deployed")
    save_model(spark, data.models["candidate"], model_path, as_pipeline=True)
    old_model = load_model(spark, model_path)
    training.train_model(spark, data.location("processed_products"), model_path)
    new_model = load_model(spark, model_path)
    return training_df.select(
        ROW_KEY,
        scoring.predict_cluster(
            old_model, scoring.model_inputs(training_df, old_model)
        ).alias("old_cluster"),
        scoring.nearest_centre(
            new_model, scoring.model_inputs(training_df, new_model)
        ).alias("fit"),
    ).select(ROW_KEY, "old_cluster", "fit.*")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload every registered model and return the reloaded parameters."""
    data = Dataset(spark, data_dir)
    reloaded_models = {
        name: load_model(spark, data.model_folder(name)) for name in data.models
    }
    return model_parameters(spark, reloaded_models)


@empty_result_on_empty_input(
    "k int, cluster int, centre array<double>, n_rows bigint, wssse double, silhouette double"
)
def explore_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each k from 2 to 14 on the exports and return its clusters, cost and silhouette score."""
    data = Dataset(spark, data_dir)
    exploration.explore_export(spark, data.export_files(), data.output("findings"))
    clusters_df = read_collection(
        spark, data.output(f"findings/{exploration.CLUSTERS}")
    )
    return clusters_df.select(*CURVE_COLUMNS)


@empty_result_on_empty_input(
    "k int, cluster int, centre array<double>, n_rows bigint, wssse double, silhouette double, "
    "is_best boolean"
)
def select_model_by_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each k from 2 to 14 on the training table, then save and flag the best model."""
    data = Dataset(spark, data_dir)
    training_path = data.location("processed_products")
    trials_path = data.output("trials")
    training.select_cluster_count(
        spark, training_path, data.output("model"), trials_path
    )
    return read_collection(spark, trials_path).select(*CURVE_COLUMNS, "is_best")


@empty_result_on_empty_input(
    "k int, n_train bigint, n_holdout bigint, train_cost double, holdout_cost double"
)
def cluster_count_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout cost for each k."""
    training_df = Dataset(spark, data_dir).table("processed_products")
    return selection.holdout_costs(
        training_df, get_feature_columns(training_df.columns), ROW_KEY
    )


@empty_result_on_empty_input(
    "seed int, cluster int, centre array<double>, n_rows bigint, wssse double, is_best boolean"
)
def kmeans_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with five random initializations, then save and flag the best model."""
    data = Dataset(spark, data_dir)
    training_path = data.location("processed_products")
    trials_path = data.output("trials")
    training.train_best_of_restarts(
        spark, training_path, data.output("model"), trials_path
    )
    return read_collection(spark, trials_path).select(
        "seed", "cluster", "centre", "n_rows", "wssse", "is_best"
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the current model's centres and return the new model's saved parameters."""
    data = Dataset(spark, data_dir)
    training_path = data.location("processed_products")
    refit_path = data.output("models/refitted")
    metrics = training.refit_model(
        spark, training_path, data.model_folder(), refit_path
    )
    return _load_fit_parameters(spark, refit_path, metrics).select(
        "cluster",
        "feature",
        "centre",
        "n_rows",
        F.lit(metrics["iterations"]).alias("rounds"),
    )


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the candidate model and return the cost and number of label changes per iteration."""
    data = Dataset(spark, data_dir)
    initial_model = data.models["candidate"]
    with scaled_by(
        data.table("processed_products"), initial_model.scaler
    ) as training_set:
        iterations = list(kmeans.trace_iterations(training_set, initial_model.centres))
    return create_local_dataframe(
        spark, iterations, "round_no int, cost double, n_changed bigint, n_empty int"
    )


@empty_result_on_empty_input("row_id bigint, cluster int")
def kmeans_repeatable_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the training rows deterministically, regardless of row order or partitioning."""
    training_df = Dataset(spark, data_dir).table("processed_products")
    return labelling.fit_deterministic_labels(
        training_df, get_feature_columns(training_df.columns), ROW_KEY
    )


@empty_result_on_empty_input(
    "row_id bigint, in_sample boolean, cluster int, sq_distance double"
)
def kmeans_sample_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centres on a 10% random sample and use them to label all training rows."""
    training_df = Dataset(spark, data_dir).table("processed_products")
    return labelling.labels_from_sample(
        training_df, get_feature_columns(training_df.columns), ROW_KEY
    )


@empty_result_on_empty_input(
    "row_id bigint, cluster int, is_split boolean, subcluster int"
)
def split_largest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows with the current model and split its largest cluster into five subclusters."""
    data = Dataset(spark, data_dir)
    training_df = data.table("processed_products")
    return labelling.split_largest(training_df, data.models["current"], ROW_KEY)


@empty_result_on_empty_input(
    "cluster int, centre array<double>, n_products bigint, n_ingested bigint, n_labelled bigint"
)
def cluster_catalogue_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from exports to stored labels and summarize the resulting clusters."""
    data = Dataset(spark, data_dir)
    metrics = end_to_end.cluster_catalogue(
        spark, data.export_files(), data.output("run")
    )
    model = load_model(spark, data.output(f"run/{end_to_end.MODEL}"))
    labels_df = read_labels(spark, data.output(f"run/{end_to_end.LABELS}"))
    centres_df = create_local_dataframe(
        spark, enumerate(model.centres), "cluster int, centre array<double>"
    )
    return centres_df.join(
        labels_df.groupBy("cluster").count(), "cluster", "left"
    ).select(
        "cluster",
        "centre",
        F.coalesce("count", F.lit(0)).alias("n_products"),
        F.lit(metrics["ingest"]["rows_read"]).cast("bigint").alias("n_ingested"),
        F.lit(metrics["score"]["rows_labelled"]).cast("bigint").alias("n_labelled"),
    )


def _load_fit_parameters(
    spark: SparkSession, folder: str, figures: Report
) -> DataFrame:
    parameters_df = model_parameters(spark, {folder: load_model(spark, folder)})
    return parameters_df.withColumn(
        "n_rows", lookup(figures["cluster_sizes"], "cluster", "bigint")
    )
