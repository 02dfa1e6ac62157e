"""Cluster profile, anomaly and drift reports on cleaned data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY
from pantrylens.clustering.model import ClusterModel, Scaler
from pantrylens.clustering.scoring import (
    predict_cluster,
    explain_distance,
    model_inputs,
    nearest_centre,
    predict,
)
from pantrylens.functions.sql import array_of, lookup
from pantrylens.operators.cells import feature_cells, feature_name
from pantrylens.operators.medians import SKETCH_ACCURACY, approximate_medians
from pantrylens.operators.moments import cell_moments
from pantrylens.operators.ordering import top_per_group
from pantrylens.sources.tables import create_local_dataframe

MARKER_COUNT = 5
REPRESENTATIVE_COUNT = 10
ANOMALY_COUNT = 100
PARAMETER_SCHEMA = (
    "model_name string, cluster int, position int, feature string, mean double, std double, "
    "centre double"
)


def model_parameters(
    spark: SparkSession, models: Mapping[str, ClusterModel]
) -> DataFrame:
    """Return the scaler parameters and centre coordinate for each model, cluster and feature."""
    rows = [
        (name, cluster, position, *values)
        for name, model in models.items()
        for cluster, centre in enumerate(model.centres)
        for position, values in enumerate(
            zip(
                model.inputs, model.scaler.means, model.scaler.stds, centre, strict=True
            )
        )
    ]
    return create_local_dataframe(spark, rows, PARAMETER_SCHEMA)


def sizes(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return (cluster, n_products, share) for each cluster, including empty clusters."""
    labels_df = df.select(predict_cluster(model, model_inputs(df, model)))
    counts_df = labels_df.agg(
        array_of(f"count_if(cluster = {cluster})" for cluster in range(model.k)).alias(
            "sizes"
        ),
        F.count("*").alias("total"),
    )
    sizes_df = counts_df.select(
        "total", F.posexplode("sizes").alias("cluster", "n_products")
    )
    return sizes_df.withColumn("share", F.try_divide("n_products", "total")).drop(
        "total"
    )


def profile_clusters(
    df: DataFrame, model: ClusterModel, markers: int = MARKER_COUNT
) -> DataFrame:
    """Return (cluster, feature, n_rows, mean, z_mean, is_marker) per non-empty cluster and feature.

    A cluster's markers are the features with the largest absolute standardized mean.
    """
    cells_df = feature_cells(predict(df, model), model.inputs, keep=["cluster"])
    means_df = cells_df.groupBy("cluster", "position").agg(
        F.count("*").alias("n_rows"), F.avg("value").alias("mean")
    )
    model_mean, model_std = _scaler_columns(model.scaler)
    z_mean = F.coalesce(F.try_divide(F.col("mean") - model_mean, model_std), F.lit(0.0))
    marker_window = Window.partitionBy("cluster").orderBy(
        F.abs("z_mean").desc(), "position"
    )
    is_marker = (F.row_number().over(marker_window) <= markers).alias("is_marker")
    return means_df.withColumn("z_mean", z_mean).select(
        "cluster", feature_name(model.inputs), "n_rows", "mean", "z_mean", is_marker
    )


def compute_cluster_medians(
    df: DataFrame,
    model: ClusterModel,
    features: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return approximate medians as (cluster, feature, n_rows, median) for non-empty clusters."""
    cells_df = feature_cells(predict(df, model), features, keep=["cluster"])
    medians_df = approximate_medians(cells_df, features, ["cluster"], accuracy)
    return medians_df.withColumnRenamed("n", "n_rows")


def find_representatives(
    df: DataFrame,
    model: ClusterModel,
    keep: Sequence[str] = (),
    n: int = REPRESENTATIVE_COUNT,
    key: str = KEY,
) -> DataFrame:
    """Return the `n` rows closest to each centre as (cluster, rank, key, *keep, sq_distance)."""
    prediction = nearest_centre(model, model_inputs(df, model))
    scored_df = df.select(key, *keep, prediction.alias("fit")).select(
        key, *keep, "fit.*"
    )
    closest_df = top_per_group(scored_df, "cluster", ["sq_distance", key], n)
    return closest_df.select("cluster", "rank", key, *keep, "sq_distance")


def find_anomalies(
    df: DataFrame, model: ClusterModel, n: int = ANOMALY_COUNT, key: str = KEY
) -> DataFrame:
    """Return the `n` rows farthest from their nearest centre, with the top contributing feature.

    Output columns are (key, rank, cluster, sq_distance, top_feature, top_value).
    """
    explanation = explain_distance(model, model_inputs(df, model))
    scored_df = df.select(key, explanation.alias("fit"))
    sortable_df = scored_df.select(
        (-F.col("fit.sq_distance")).alias("closeness"), key, "fit.*"
    )
    farthest_df = sortable_df.orderBy("closeness", key).limit(n)
    sorted_df = farthest_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("entries")
    )
    ranked_df = sorted_df.select(F.posexplode("entries").alias("place", "entry"))
    return ranked_df.select("place", "entry.*").select(
        key,
        (F.col("place") + 1).alias("rank"),
        "cluster",
        "sq_distance",
        lookup(model.inputs, "top_position", "string").alias("top_feature"),
        "top_value",
    )


def feature_drift(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return (feature, mean, std, mean_shift, std_ratio, ignored) for each scaler input.

    Shift and ratio are in units of the scaler's standard deviation, and null where that is 0. A
    feature is `ignored` if it varies now but was constant in training, so it cannot affect labels.
    """
    model_mean, model_std = _scaler_columns(scaler)
    has_variance = F.coalesce(F.col("min") < F.col("max"), F.lit(False))
    return cell_moments(feature_cells(df, scaler.inputs), scaler.inputs).select(
        "feature",
        "mean",
        "std",
        F.try_divide(F.col("mean") - model_mean, model_std).alias("mean_shift"),
        F.try_divide("std", model_std).alias("std_ratio"),
        ((model_std == 0) & has_variance).alias("ignored"),
    )


def _scaler_columns(scaler: Scaler) -> tuple[Column, Column]:
    """Look up the scaler's mean and standard deviation by the `position` column."""
    return lookup(scaler.means, "position", "double"), lookup(
        scaler.stds, "position", "double"
    )
