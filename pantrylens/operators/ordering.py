"""Operators that need a global row order but avoid moving all rows into a single partition."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pantrylens.sources.tables import create_local_dataframe
from pantrylens.sources.workspace import materialize

CHUNK_COLUMN = "_chunk"
SEQUENCE_COLUMN = "_serial"


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based global row number in the given order, using cumulative chunk sizes."""
    chunks = _sort_into_chunks(df, order)
    offsets, start_row = [], 0
    for chunk_id, size, min_sequence in _collect_chunk_aggregates(
        chunks, F.count("*"), F.min(SEQUENCE_COLUMN)
    ):
        offsets.append((chunk_id, start_row - min_sequence))
        start_row += size
    offsets = create_local_dataframe(
        df.sparkSession, offsets, f"{CHUNK_COLUMN} int, _shift bigint"
    )
    row_number = F.col(SEQUENCE_COLUMN) + F.col("_shift")
    return chunks.join(F.broadcast(offsets), CHUNK_COLUMN).select(
        *df.columns, row_number.alias(output_col)
    )


def with_lag(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the lag of the non-null column `value_col` per key, or null for each key's first row.

    A skewed key is split across several chunks. The lag is computed within each chunk, so only a
    chunk's first row needs the last value from the previous chunk.
    """
    chunks = _sort_into_chunks(df, [key, *order])
    last_rows = _collect_chunk_aggregates(
        chunks, F.max_by(F.struct(key, value_col), SEQUENCE_COLUMN)
    )
    dtypes = dict(df.dtypes)
    boundary_values = create_local_dataframe(
        df.sparkSession,
        [
            (chunk_id, *previous_row)
            for (_, previous_row), (chunk_id, _) in pairwise(last_rows)
        ],
        f"{CHUNK_COLUMN} int, {key} {dtypes[key]}, _carried {dtypes[value_col]}",
    )
    chunk_lag = F.lag(value_col).over(
        Window.partitionBy(CHUNK_COLUMN, key).orderBy(SEQUENCE_COLUMN)
    )
    return chunks.join(
        F.broadcast(boundary_values), [CHUNK_COLUMN, key], "left"
    ).select(*df.columns, F.coalesce(chunk_lag, "_carried").alias(output_col))


def top_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a one-based `rank` column.

    Spark applies the limit within each task before the shuffle, so groups can be of any size.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def preview(df: DataFrame, n: int, key: str | None = None) -> DataFrame:
    """Return the first `n` rows ordered by `key`, or any `n` rows if no key is given."""
    return df.orderBy(key).limit(n) if key else df.limit(n)


def _sort_into_chunks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition into sorted chunks of similar size, each with consecutive sequence numbers.

    Partition boundaries are sampled and can change on recomputation, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        CHUNK_COLUMN: F.spark_partition_id(),
        SEQUENCE_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns), "sorted")


def _collect_chunk_aggregates(chunks: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one aggregate row per chunk, in order. There is at most one per shuffle partition."""
    return sorted(chunks.groupBy(CHUNK_COLUMN).agg(*aggregates).collect())
