"""MLlib interoperability: fit standard pipelines and convert them to and from `ClusterModel`."""

import math
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import CLUSTER_COUNT, SEED
from pantrylens.clustering.model import ClusterModel, Scaler
from pantrylens.errors import EmptyInputError
from pantrylens.sources.workspace import cached

# K-means caches each partition as one block of dense vectors. These are about 30 times larger than
# the same rows in Parquet, so the input split size alone does not keep the blocks small.
MAX_BLOCK_BYTES = 64 * 2**20
VECTOR_OVERHEAD_BYTES = 64


def fit_mllib(
    df: DataFrame, features: Sequence[str], k: int = CLUSTER_COUNT, seed: int = SEED
) -> PipelineModel:
    """Fit an MLlib assembler, scaler and k-means pipeline. Labels depend on input partitioning."""
    if df.isEmpty():
        raise EmptyInputError("there are no rows to train on")
    assembler = VectorAssembler(inputCols=list(features), outputCol="amounts")
    stages = [
        StandardScaler(inputCol="amounts", outputCol="scores", withMean=True),
        KMeans(featuresCol="scores", predictionCol="cluster", k=k, seed=seed),
    ]
    vectors_df = assembler.transform(df).select("amounts")
    with cached(_repartition_if_oversized(vectors_df, len(features))) as training_df:
        pipeline_model = Pipeline(stages=stages).fit(training_df)
    return PipelineModel([assembler, *pipeline_model.stages])


def to_mllib(spark: SparkSession, model: ClusterModel) -> PipelineModel:
    """Convert a `ClusterModel` to an MLlib `PipelineModel` that predicts the same labels.

    PySpark can only create fitted stages by training, so they are constructed directly in the JVM.
    """
    gateway = spark.sparkContext._gateway
    jvm_spark = gateway.jvm.org.apache.spark

    def to_java_vector(values: np.ndarray) -> object:
        return jvm_spark.mllib.linalg.Vectors.parse(
            str(values.tolist()).replace(" ", "")
        )

    centres = gateway.new_array(jvm_spark.mllib.linalg.Vector, model.k)
    for cluster, centre in enumerate(model.centres):
        centres[cluster] = to_java_vector(centre)
    stds = to_java_vector(model.scaler.stds).asML()
    means = to_java_vector(model.scaler.means).asML()
    uid = uuid.uuid4().hex[:12]
    java_scaler = jvm_spark.ml.feature.StandardScalerModel(
        f"StandardScaler_{uid}", stds, means
    )
    java_scaler.set(java_scaler.withMean(), True).setInputCol("amounts").setOutputCol(
        "scores"
    )
    mllib_model = jvm_spark.mllib.clustering.KMeansModel(centres)
    java_kmeans = jvm_spark.ml.clustering.KMeansModel(f"KMeans_{uid}", mllib_model)
    java_kmeans.set(java_kmeans.k(), max(model.k, 2))
    java_kmeans.setFeaturesCol("scores").setPredictionCol("cluster")
    assembler = VectorAssembler(inputCols=list(model.inputs), outputCol="amounts")
    return PipelineModel(
        [
            assembler,
            StandardScalerModel._from_java(java_scaler),
            KMeansModel._from_java(java_kmeans),
        ]
    )


def from_mllib(pipeline_model: PipelineModel) -> ClusterModel:
    """Convert a fitted MLlib pipeline to a `ClusterModel` for the scoring jobs."""
    stage_types = [type(stage) for stage in pipeline_model.stages]
    if stage_types != [VectorAssembler, StandardScalerModel, KMeansModel]:
        raise ValueError(
            "expected an assembler, a standard scaler and k-means, in that order"
        )
    assembler, scaler_model, kmeans_model = pipeline_model.stages
    if kmeans_model.getDistanceMeasure() != "euclidean":
        raise ValueError("only Euclidean k-means is supported")
    input_cols = tuple(assembler.getInputCols())
    means = (
        scaler_model.mean.toArray()
        if scaler_model.getWithMean()
        else np.zeros(len(input_cols))
    )
    stds = (
        scaler_model.std.toArray()
        if scaler_model.getWithStd()
        else np.ones(len(input_cols))
    )
    return ClusterModel(
        Scaler(input_cols, means, stds), np.array(kmeans_model.clusterCenters())
    )


def _repartition_if_oversized(vectors_df: DataFrame, n_features: int) -> DataFrame:
    """Repartition evenly if any partition would exceed `MAX_BLOCK_BYTES` as dense vectors."""
    max_rows = math.ceil(MAX_BLOCK_BYTES / (8 * n_features + VECTOR_OVERHEAD_BYTES))
    partition_sizes_df = vectors_df.groupBy(F.spark_partition_id()).count()
    total_rows, largest_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if largest_partition_rows <= max_rows:
        return vectors_df
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * math.ceil(total_rows / (parallelism * max_rows))
    # Sort because initial centres are sampled by position and shuffle order is nondeterministic.
    return vectors_df.repartition(n_partitions).sortWithinPartitions(
        F.xxhash64("amounts")
    )
