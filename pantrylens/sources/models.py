"""Model persistence: input columns, scaler and cluster centres saved in one directory."""

import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from pantrylens.clustering.mllib import from_mllib, to_mllib
from pantrylens.clustering.model import ClusterModel
from pantrylens.errors import ModelFolderError
from pantrylens.sources.files import Folder

MODEL_FILE = "model.json"
MLLIB_STAGES = "stages"
MLLIB_METADATA = "metadata"
REGISTRY_SCHEMA = (
    "model_name string, input_cols array<string>, means array<double>, stds array<double>, "
    "centres array<array<double>>"
)


def save_model(
    spark: SparkSession, model: ClusterModel, location: str, as_pipeline: bool = False
) -> None:
    """Save a model, atomically replacing any existing one.

    With `as_pipeline`, or if the directory already holds a pipeline, it is saved as MLlib stages,
    which `PipelineModel.load` can read without this library. Otherwise it is a single JSON file.
    """
    folder = Folder(spark, location)
    if as_pipeline or folder.holds(MLLIB_STAGES):
        save_pipeline(spark, to_mllib(spark, model), location)
    else:
        folder.write_json(MODEL_FILE, model.to_record(), replace=True)


def save_pipeline(
    spark: SparkSession, pipeline_model: PipelineModel, location: str
) -> None:
    """Save a fitted MLlib pipeline, replacing any existing model in either format.

    MLlib's overwrite mode clears the directory first, so a failed save would leave no model.
    Instead, the new stages are written alongside the old ones, then the metadata is swapped.
    """
    folder = Folder(spark, location)
    for index, stage in enumerate(pipeline_model.stages):
        stage.save(folder.child(f"{MLLIB_STAGES}/{index}_{stage.uid}"))
    metadata = {
        "class": "org.apache.spark.ml.PipelineModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": pipeline_model.uid,
        "paramMap": {"stageUids": [stage.uid for stage in pipeline_model.stages]},
        "defaultParamMap": {},
    }
    metadata_file = (
        f"{MLLIB_METADATA}/{folder.last_entry(MLLIB_METADATA) or 'part-00000'}"
    )
    Folder(spark, location, checksums=True).write_json(
        metadata_file, metadata, replace=True
    )
    if folder.holds(MODEL_FILE):
        folder.write_json(
            MODEL_FILE, from_mllib(pipeline_model).to_record(), replace=True
        )


def load_model(spark: SparkSession, location: str) -> ClusterModel:
    """Load a model saved by `save_model`, or an MLlib pipeline of assembler, scaler and k-means."""
    folder = Folder(spark, location)
    try:
        if folder.holds(MODEL_FILE):
            return ClusterModel.from_record(folder.read_json(MODEL_FILE))
        if folder.holds(MLLIB_STAGES):
            return from_mllib(PipelineModel.load(location))
    except (ValueError, TypeError, PySparkException, Py4JJavaError) as error:
        raise ModelFolderError(
            f"the model in {location} is incomplete: {error}"
        ) from error
    raise ModelFolderError(f"{location} holds no model: {MODEL_FILE} is missing")


def read_registry(spark: SparkSession, location: str) -> dict[str, ClusterModel]:
    """Read models from a Parquet table with one row per model, keyed and sorted by name."""
    rows = spark.read.schema(REGISTRY_SCHEMA).parquet(location).collect()
    return {
        row.model_name: ClusterModel.from_record(row.asDict()) for row in sorted(rows)
    }
