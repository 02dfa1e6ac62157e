"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.sources.workspace import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_THRESHOLD_BYTES = 16 << 20


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its upstream shuffle files.

    This limits an operator's local disk usage to its largest step instead of the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Measure a materialized DataFrame and hint a broadcast join if it fits, else sort-merge."""
    size_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df.hint("merge")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_hash() -> Column:
    """Hash `text` to distinguish rows that share a `doc_id`."""
    return F.xxhash64("text").alias("version")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
