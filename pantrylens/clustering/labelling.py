"""Functions that fit k-means and assign cluster labels to the same DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import CLUSTER_COUNT, SEED
from pantrylens.clustering import kmeans
from pantrylens.clustering.features import fit_scaler
from pantrylens.clustering.model import ClusterModel
from pantrylens.clustering.scoring import (
    predict_cluster,
    label,
    model_inputs,
    nearest_centre,
    predict,
)
from pantrylens.clustering.training_set import scaled_by, standardized
from pantrylens.functions.numbers import is_sampled, hash_to_uniform
from pantrylens.functions.sql import lookup

SAMPLE_FRACTION = 0.1


def fit_deterministic_labels(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means and return (key, cluster) labels independent of row order and partitioning.

    Clusters are numbered in the order of their smallest key.
    """
    with standardized(df, features) as training_set:
        model = kmeans.fit(training_set, k, seed).model
    labels_df = label(df, model, key)
    min_keys_df = (
        labels_df.groupBy("cluster")
        .agg(F.min(key).alias("first"))
        .select("first", "cluster")
    )
    ranks = {
        cluster: rank for rank, (_, cluster) in enumerate(sorted(min_keys_df.collect()))
    }
    new_cluster_ids = [ranks.get(cluster) for cluster in range(model.k)]
    return labels_df.withColumn("cluster", lookup(new_cluster_ids, "cluster", "int"))


def labels_from_sample(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    fraction: float = SAMPLE_FRACTION,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means on a random sample and return (key, in_sample, cluster, sq_distance) for all rows.

    The scaler is fitted on all rows, but only the sample is cached and iterated over. The row with
    the lowest key hash is always included, so the sample is never empty.
    """
    scaler = fit_scaler(df, features)
    min_hash = df.agg(F.min(hash_to_uniform(key, seed))).first()[0]
    in_sample = is_sampled(key, fraction, seed) | (
        hash_to_uniform(key, seed) == min_hash
    )
    with scaled_by(df.filter(in_sample), scaler) as training_set:
        model = kmeans.fit(training_set, k, seed).model
    prediction = nearest_centre(model, model_inputs(df, model))
    scored_df = df.select(key, in_sample.alias("in_sample"), prediction.alias("fit"))
    return scored_df.select(key, "in_sample", "fit.*")


def split_largest(
    df: DataFrame,
    model: ClusterModel,
    key: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Split the largest cluster into subclusters, reusing the model's scaler.

    Returns (key, cluster, is_split, subcluster). `subcluster` is null for all other clusters.
    """
    vector = model_inputs(df, model)
    counts = (
        df.select(predict_cluster(model, vector)).groupBy("cluster").count().collect()
    )
    largest_cluster, _ = min(
        counts, key=lambda row: (-row["count"], row.cluster), default=(0, 0)
    )
    is_split = F.col("cluster") == largest_cluster
    with scaled_by(predict(df, model).filter(is_split), model.scaler) as training_set:
        submodel = kmeans.fit(training_set, k, seed).model
    labels_df = df.select(
        key,
        predict_cluster(model, vector),
        predict_cluster(submodel, vector).alias("finer"),
    )
    subcluster = F.when(is_split, F.col("finer"))
    return labels_df.select(
        key, "cluster", is_split.alias("is_split"), subcluster.alias("subcluster")
    )
