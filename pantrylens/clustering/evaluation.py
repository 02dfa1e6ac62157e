"""Evaluate saved models on a DataFrame by cost (WSSSE) and silhouette score.

All models share the same passes over the data, and every pass is linear in the number of rows.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.clustering.geometry import residual_sums
from pantrylens.clustering.model import ClusterModel
from pantrylens.clustering.scoring import label, map_points, model_inputs
from pantrylens.clustering.shapes import Clusters
from pantrylens.functions.numbers import to_double_array
from pantrylens.functions.vectors import collect_sums, sum_vectors_per_partition
from pantrylens.sources.tables import create_local_dataframe


def compute_cluster_stats(
    df: DataFrame, models: Sequence[ClusterModel]
) -> list[Clusters]:
    """Compute the size, cost, mean and dispersion of every model's clusters in a single pass."""
    features = list(dict.fromkeys(name for model in models for name in model.inputs))
    feature_indices = [
        [features.index(name) for name in model.inputs] for model in models
    ]

    def summarize(values: np.ndarray) -> np.ndarray:
        sums = [
            residual_sums(
                model.scaler.standardize(values.take(indices, axis=1)), [model.centres]
            )
            for model, indices in zip(models, feature_indices, strict=True)
        ]
        return np.concatenate(sums, axis=None)

    *split_indices, size = np.cumsum(
        [model.k * (len(model.inputs) + 2) for model in models]
    )
    partial_sums = sum_vectors_per_partition(
        df, to_double_array(df, features), len(features), summarize
    )
    totals = np.split(collect_sums(partial_sums, (size,)), split_indices)
    return [
        Clusters.from_residuals(model.centres, residuals.reshape(model.k, -1))
        for model, residuals in zip(models, totals, strict=True)
    ]


def cluster_costs(df: DataFrame, models: Mapping[str, ClusterModel]) -> DataFrame:
    """Return one row (model_name, cluster, n_rows, cost, wssse) per cluster, including empty ones.

    `cost` sums the squared distances to the stored centre, and `wssse` is the model's total.
    """
    stats_by_model = dict(
        zip(models, compute_cluster_stats(df, list(models.values())), strict=True)
    )
    rows = [
        (name, cluster, stats.sizes[cluster], cost, stats.wssse)
        for name, stats in stats_by_model.items()
        for cluster, cost in enumerate(stats.costs)
    ]
    schema = "model_name string, cluster int, n_rows bigint, cost double, wssse double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def silhouette_scores(df: DataFrame, models: Mapping[str, ClusterModel]) -> DataFrame:
    """Return (model_name, n_clusters, silhouette) per model, using squared Euclidean distance.

    `n_clusters` counts the non-empty clusters. With fewer than two, the silhouette is null.
    """
    cluster_stats = compute_cluster_stats(df, list(models.values()))
    scores, results = [], []
    for (name, model), stats in zip(models.items(), cluster_stats, strict=True):
        column = f"score_{len(scores)}"
        score = (
            _silhouette_column(df, model, stats)["silhouette"]
            if stats.n_used > 1
            else None
        )
        scores.append(F.lit(score).cast("double").alias(column))
        results.append(
            F.struct(
                F.lit(name).alias("model_name"),
                F.lit(stats.n_used).alias("n_clusters"),
                F.avg(column).alias("silhouette"),
            )
        )
    means_df = df.select(*scores).agg(F.array(*results).alias("models"))
    return means_df.select(F.inline("models"))


def row_silhouettes(df: DataFrame, model: ClusterModel, key: str) -> DataFrame:
    """Return (key, cluster, neighbour_cluster, silhouette) for each input row.

    The last two columns are null if there are fewer than two non-empty clusters.
    """
    (stats,) = compute_cluster_stats(df, [model])
    if stats.n_used < 2:
        return label(df, model, key).select(
            "*",
            F.lit(None).cast("int").alias("neighbour_cluster"),
            F.lit(None).cast("double").alias("silhouette"),
        )
    return df.select(key, _silhouette_column(df, model, stats).alias("fit")).select(
        key, "fit.*"
    )


def _silhouette_column(df: DataFrame, model: ClusterModel, stats: Clusters) -> Column:
    schema = "cluster int, neighbour_cluster int, silhouette double"
    return map_points(model, model_inputs(df, model), stats.silhouettes, schema)
