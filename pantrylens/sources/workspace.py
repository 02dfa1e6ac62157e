"""Checkpointing and caching for intermediate results that must survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. A cluster never does, because
    each of its machines would see a different one.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pantrylens-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return posixpath.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(table: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back to truncate its lineage."""
    spark = table.sparkSession
    location = new_folder(spark, prefix)
    table.write.parquet(location)
    return spark.read.schema(table.schema).parquet(location)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    table.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield table
    finally:
        table.unpersist()
