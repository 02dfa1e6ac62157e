"""Process feature vectors with NumPy, one Arrow batch at a time.

Distances to a set of centroids are a matrix product. Written as column expressions they expand to
thousands of terms, which Spark is slow to compile and evaluates no faster.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

# A matrix of this many vectors fits in the CPU cache.
BLOCK_ROWS = 1024

FEW_TASKS = 32
PARTIAL_SUMS = StructType().add("sums", ArrayType(DoubleType()))

Summarize = Callable[[np.ndarray], np.ndarray]


def to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, skipping null vectors. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split an array into views of at most `BLOCK_ROWS` rows. Empty input gives one empty block."""
    return np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS))


def map_vectors(
    vector: Column,
    dim: int,
    func: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    schema_ddl: str,
) -> Column:
    """Apply `func` block-wise, returning a `schema_ddl` struct per vector. Nulls stay null."""

    @F.arrow_udf(schema_ddl)
    def map_blocks(vectors: pa.Array) -> pa.Array:
        results = [func(block) for block in split_into_blocks(to_matrix(vectors, dim))]
        structs = pa.concat_arrays(
            [pa.record_batch(part).to_struct_array() for part in results]
        )
        if vectors.null_count == 0:
            return structs
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        return structs.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return map_blocks(vector)


def sum_per_partition(
    table: DataFrame, batch_to_arrays: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> DataFrame:
    """Sum same-shaped arrays within each partition and emit the flattened sum as one row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(array for batch in batches for array in batch_to_arrays(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"sums": to_vectors(total.reshape(1, -1).astype(np.float64))}
            )

    return table.mapInArrow(sum_partition, PARTIAL_SUMS)


def sum_vectors_per_partition(
    table: DataFrame, vector: Column, dim: int, summarize: Summarize
) -> DataFrame:
    """Apply `summarize` to each block of a vector column and sum the results per partition."""
    return sum_per_partition(
        table.select(vector.alias("vector")),
        lambda batch: map(
            summarize, split_into_blocks(to_matrix(batch["vector"], dim))
        ),
    )


def collect_sums(
    partials_df: DataFrame, shape: tuple[int, ...], num_tasks: float = math.inf
) -> np.ndarray:
    """Sum the output of `sum_per_partition` into an array of `shape`. Empty input returns zeros.

    Partial sums are aggregated by array index, which balances the load regardless of data skew.
    They are collected directly to the driver only when `num_tasks` is known to be small.
    """
    total = np.zeros(math.prod(shape))
    if num_tasks <= FEW_TASKS:
        total += to_matrix(
            partials_df.toArrow()["sums"].combine_chunks(), total.size
        ).sum(axis=0)
    else:
        exploded_df = partials_df.select(F.posexplode("sums").alias("slot", "partial"))
        merged = (
            exploded_df.groupBy("slot").agg(F.sum("partial").alias("total")).toArrow()
        )
        total[merged["slot"].to_numpy()] = merged["total"].to_numpy()
    return total.reshape(shape)
