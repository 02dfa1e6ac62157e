"""Jobs that train and save models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import (
    CLUSTER_COUNT,
    CLUSTER_COUNTS_TO_TRY,
    KEY,
    SEED,
    get_feature_columns,
    get_nutrient_columns,
)
from pantrylens.clustering import kmeans
from pantrylens.clustering.comparison import match_cluster_labels
from pantrylens.clustering.mllib import fit_mllib
from pantrylens.clustering.scoring import label
from pantrylens.clustering.selection import (
    RESTARTS,
    SelectionResult,
    sweep_cluster_counts,
    try_restarts,
)
from pantrylens.clustering.training_set import scaled_by, standardized
from pantrylens.functions.sql import lookup
from pantrylens.operators.cleaning import clean_vectors
from pantrylens.plans.reporting import Report, report
from pantrylens.sources.collections import read_collection, read_training_table
from pantrylens.sources.labels import LabelStore
from pantrylens.sources.models import load_model, save_model, save_pipeline
from pantrylens.sources.rules import read_optional_rules
from pantrylens.sources.store import StoredTable
from pantrylens.sources.workspace import cached


def train_model(
    spark: SparkSession,
    table: str,
    model: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    as_pipeline: bool = False,
) -> Report:
    """Fit the scaler and k-means on a cleaned table and save them as one model.

    All non-key columns are features. Null, NaN or non-numeric values raise an error.

    Args:
        table: TSV files with a header, or a Parquet table.
        model: Output model directory. Overwrites any existing model.
        k: Number of clusters.
        seed: Random seed for centroid initialization.
        as_pipeline: Save as a three-stage MLlib pipeline that plain Spark can load. This format is
            always used if the directory already contains such a pipeline.
    """
    df = read_training_table(spark, table)
    with standardized(df, get_feature_columns(df.columns)) as training_set:
        fit = kmeans.fit(training_set, k, seed)
    save_model(spark, fit.model, model, as_pipeline)
    return _fit_report("train", fit)


def train_mllib_model(
    spark: SparkSession,
    table: str,
    model: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
) -> Report:
    """Fit a standard MLlib pipeline and save it in MLlib format, which the scoring jobs support.

    Args:
        table: TSV files with a header, or a Parquet table.
        model: Output model directory. Overwrites any existing model.
        k: Number of clusters.
        seed: Random seed for centroid initialization, which also depends on table partitioning.
    """
    df = read_training_table(spark, table)
    pipeline_model = fit_mllib(df, get_feature_columns(df.columns), k, seed)
    save_pipeline(spark, pipeline_model, model)
    summary = pipeline_model.stages[-1].summary
    return report("train", iterations=summary.numIter, wssse=summary.trainingCost)


def select_cluster_count(
    spark: SparkSession,
    table: str,
    model: str,
    trials: str,
    min_k: int = min(CLUSTER_COUNTS_TO_TRY),
    max_k: int = max(CLUSTER_COUNTS_TO_TRY),
    seed: int = SEED,
) -> Report:
    """Fit a model for each k in a range and save the one with the best silhouette score.

    Args:
        table: TSV files with a header, or a Parquet table.
        model: Output directory for the best model. Overwrites any existing model.
        trials: Output table for the centroids, cost and silhouette score of each trial.
        min_k: Minimum number of clusters to try.
        max_k: Maximum number of clusters to try.
        seed: Random seed for centroid initialization.
    """
    df = read_training_table(spark, table)
    with standardized(df, get_feature_columns(df.columns)) as training_set:
        selection = sweep_cluster_counts(training_set, range(min_k, max_k + 1), seed)
    return _save_selection(spark, selection, model, trials)


def train_best_of_restarts(
    spark: SparkSession,
    table: str,
    model: str,
    trials: str,
    restarts: int = RESTARTS,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
) -> Report:
    """Fit with several random initializations and save the model with the lowest cost.

    Args:
        table: TSV files with a header, or a Parquet table.
        model: Output directory for the best model. Overwrites any existing model.
        trials: Output table for the centroids and cost of each trial.
        restarts: Number of random initializations.
        k: Number of clusters.
        seed: Random seed for the first trial, incremented for each subsequent trial.
    """
    df = read_training_table(spark, table)
    with standardized(df, get_feature_columns(df.columns)) as training_set:
        selection = try_restarts(training_set, range(seed, seed + restarts), k)
    return _save_selection(spark, selection, model, trials)


def refit_model(spark: SparkSession, table: str, model: str, refitted: str) -> Report:
    """Refit a saved model on new data, warm-starting from its centroids to preserve cluster IDs.

    Args:
        table: TSV files with a header, or a Parquet table.
        model: Directory of the initial model. Its scaler is reused.
        refitted: Output directory for the refitted model.
    """
    initial_model = load_model(spark, model)
    with scaled_by(
        read_training_table(spark, table), initial_model.scaler
    ) as training_set:
        fit = kmeans.fit_from_centres(training_set, initial_model.centres)
    save_model(spark, fit.model, refitted)
    return _fit_report("refit", fit)


def retrain_catalogue(
    spark: SparkSession,
    collection: str,
    model: str,
    store: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    rules: str | None = None,
) -> Report:
    """Train on the cleaned collection and relabel it, minimizing changes to stored labels.

    Args:
        collection: Raw product collection.
        model: Output model directory. Overwrites any existing model.
        store: Label store directory.
        k: Number of clusters.
        seed: Random seed for centroid initialization.
        rules: Table of per-nutrient bounds and fill values to use instead of median imputation.
    """
    raw_df = read_collection(spark, collection)
    nutrient_columns = get_nutrient_columns(raw_df.columns)
    products_df = clean_vectors(
        raw_df, nutrient_columns, rules=read_optional_rules(spark, rules)
    )
    fit = retrain(
        products_df, nutrient_columns, model, LabelStore(spark, store), k, seed
    )
    return _fit_report("retrain", fit)


def retrain(
    products_df: DataFrame,
    features: Sequence[str],
    model: str,
    store: LabelStore,
    k: int,
    seed: int,
) -> kmeans.Fit:
    """Fit on cleaned products, align cluster IDs with stored labels, save the model and relabel.

    Training is deterministic, so this is safe to rerun from scratch after a failure.
    """
    with standardized(products_df, features) as training_set:
        fit = kmeans.fit(training_set, k, seed)
    with cached(label(products_df, fit.model, KEY)) as labels_df:
        cluster_ids = list(range(fit.model.k))
        if store.exists():
            cluster_ids = match_cluster_labels(labels_df, store.labels(), fit.model.k)
        aligned_fit = fit.renumbered(cluster_ids)
        save_model(products_df.sparkSession, aligned_fit.model, model)
        store.note_scorer(aligned_fit.model.digest)
        store.relabel(
            labels_df.withColumn("cluster", lookup(cluster_ids, "cluster", "int"))
        )
    return aligned_fit


def _save_selection(
    spark: SparkSession, selection: SelectionResult, model: str, trials: str
) -> Report:
    save_model(spark, selection.best_model, model)
    StoredTable(spark, trials).replace(selection.clusters(spark))
    best = selection.best
    wssse = selection.fits[best].clusters.wssse
    return report(
        "select", trials=len(selection.fits), k=best.k, seed=best.seed, wssse=wssse
    )


def _fit_report(job: str, fit: kmeans.Fit) -> Report:
    sizes = fit.clusters.sizes.tolist()
    return report(
        job, iterations=fit.iterations, wssse=fit.clusters.wssse, cluster_sizes=sizes
    )
