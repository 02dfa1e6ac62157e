"""Model scoring for batch and streaming DataFrames, without a shuffle.

Each row is standardized with the model's scaler and assigned to its nearest centre, breaking ties
by lowest cluster ID. A null vector yields null, but a null or NaN inside a vector fails the job.
"""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame

from pantrylens.clustering.geometry import (
    assign_clusters,
    squared_distances,
    squared_norms,
)
from pantrylens.clustering.model import ClusterModel
from pantrylens.functions.numbers import to_double_array
from pantrylens.functions.vectors import map_vectors


def model_inputs(df: DataFrame, model: ClusterModel) -> Column:
    """Assemble the model's input columns, matched by name, into a feature vector."""
    return to_double_array(df, model.inputs)


def map_points(
    model: ClusterModel,
    vector: Column,
    func: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    schema: str,
) -> Column:
    """Standardize the vectors and apply `func`, returning a struct with the given schema."""
    return map_vectors(
        vector,
        len(model.inputs),
        lambda values: func(model.scaler.standardize(values)),
        schema,
    )


def predict_cluster(model: ClusterModel, vector: Column) -> Column:
    """Return the predicted cluster ID as a column named `cluster`."""
    prediction = map_points(
        model,
        vector,
        lambda points: {"cluster": assign_clusters(points, model.centres)},
        "cluster int",
    )
    return prediction["cluster"].alias("cluster")


def nearest_centre(model: ClusterModel, vector: Column) -> Column:
    """Return a (cluster, sq_distance) struct for the nearest centre."""

    def score_batch(points: np.ndarray) -> dict[str, np.ndarray]:
        labels = assign_clusters(points, model.centres)
        return {
            "cluster": labels,
            "sq_distance": squared_norms(points - model.centres[labels]),
        }

    return map_points(model, vector, score_batch, "cluster int, sq_distance double")


def two_nearest_centres(model: ClusterModel, vector: Column) -> Column:
    """Return a (cluster, sq_distance, second_cluster, second_sq_distance) struct."""
    if model.k < 2:
        raise ValueError("a model with one centre has no second-nearest centre")

    def score_batch(points: np.ndarray) -> dict[str, np.ndarray]:
        distances = squared_distances(points, model.centres)
        sorted_clusters = distances.argsort(axis=1, kind="stable").astype(np.int32)
        sorted_distances = np.take_along_axis(distances, sorted_clusters, axis=1)
        return {
            "cluster": sorted_clusters[:, 0],
            "sq_distance": sorted_distances[:, 0],
            "second_cluster": sorted_clusters[:, 1],
            "second_sq_distance": sorted_distances[:, 1],
        }

    schema = (
        "cluster int, sq_distance double, second_cluster int, second_sq_distance double"
    )
    return map_points(model, vector, score_batch, schema)


def explain_distance(model: ClusterModel, vector: Column) -> Column:
    """Return a (cluster, sq_distance, top_position, top_value) struct.

    The last two fields are the index and unscaled value of the feature that contributes most to
    the distance. Ties are broken by lowest index.
    """

    def score_batch(values: np.ndarray) -> dict[str, np.ndarray]:
        points = model.scaler.standardize(values)
        labels = assign_clusters(points, model.centres)
        residuals = points - model.centres[labels]
        top_positions = np.abs(residuals).argmax(axis=1)
        return {
            "cluster": labels,
            "sq_distance": squared_norms(residuals),
            "top_position": top_positions.astype(np.int32),
            "top_value": values[np.arange(len(values)), top_positions],
        }

    schema = "cluster int, sq_distance double, top_position int, top_value double"
    return map_vectors(vector, len(model.inputs), score_batch, schema)


def predict(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add a `cluster` column with each row's predicted cluster ID."""
    return df.withColumn("cluster", predict_cluster(model, model_inputs(df, model)))


def label(df: DataFrame, model: ClusterModel, key: str) -> DataFrame:
    """Return only the key and predicted `cluster` for each row."""
    return df.select(key, predict_cluster(model, model_inputs(df, model)))


def compute_margins(df: DataFrame, model: ClusterModel, key: str) -> DataFrame:
    """Return each row's key and two nearest clusters with their squared distances."""
    two_nearest = two_nearest_centres(model, model_inputs(df, model))
    return df.select(key, two_nearest.alias("ranked")).select(key, "ranked.*")
