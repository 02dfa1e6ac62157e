"""Helpers for reading Parquet feeds, counting written rows and creating small local DataFrames."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Schemas of the input feeds. Timestamps are UTC and are read as timestamp_ntz, so that the session
# time zone cannot shift a row to another day.
DOCUMENT_FEED_SCHEMA = "update_id bigint, _id string, modified_at timestamp_ntz, received_at timestamp_ntz, doc string"
SLICE_FEED_SCHEMA = (
    "payload_id bigint, run_id bigint, slice_index int, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
POST_FEED_SCHEMA = "post_id bigint, received_at timestamp_ntz, body string"
TEXT_FEED_SCHEMA = "text string"


def read_feed(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a feed's current contents, with enough partitions to parse on every core."""
    return ensure_min_partitions(spark.read.schema(schema).parquet(location))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Spark already creates enough splits for inputs above a few megabytes per core, so only small
    inputs are shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def write_and_count(df: DataFrame, write: Callable[[DataFrameWriter], None]) -> int:
    """Write `df` and return its row count, observed during the write to avoid a second pass."""
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as fitted centres, and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
