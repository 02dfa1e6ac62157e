"""Feature vectors packed into matrices and cached on the executors for iterative algorithms."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.numbers import to_double_array
from pantrylens.functions.vectors import (
    Summarize,
    split_into_blocks,
    collect_sums,
    sum_per_partition,
    to_matrix,
)
from pantrylens.sources.workspace import cached

# Most amounts are 0, so compression shrinks both the cache and the data sent to Python per pass.
CODEC = "lz4"

MAX_IMBALANCE = 2
MIN_BLOCKS_PER_TASK = 4

# A tuple of (per-vector hashes, matrix of vectors).
Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorBlocks:
    """A cached DataFrame with one block of vectors per row."""

    table: DataFrame
    width: int
    partitions: int

    def total(self, summarize: Summarize) -> np.ndarray:
        """Apply `summarize` to each block's matrix and sum the results in a single pass."""
        width = self.width
        partial_sums = sum_per_partition(
            self.table,
            lambda batch: (
                summarize(matrix) for _, matrix in _unpack_blocks(batch, width)
            ),
        )
        return collect_sums(
            partial_sums, summarize(np.empty((0, width))).shape, self.partitions
        )

    def scan(
        self,
        process_blocks: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `process_blocks` to each partition's blocks and return the resulting rows."""
        width = self.width

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from process_blocks(
                block for batch in batches for block in _unpack_blocks(batch, width)
            )

        return self.table.mapInArrow(process_partition, schema)


@contextmanager
def cached_blocks(table: DataFrame, features: Sequence[str]) -> Iterator[VectorBlocks]:
    """Pack the feature columns into blocks and cache them for the duration of the context.

    Every pass waits for its slowest task, so the blocks are repartitioned first if they are skewed:
    one partition holds far more than a core's share, as happens with an unsplittable file.
    """
    width = len(features)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                block.tobytes()
                for block in split_into_blocks(batch["fingerprint"].to_numpy())
            ]
            matrices = split_into_blocks(to_matrix(batch["vector"], width))
            compressed = [
                pa.compress(matrix, CODEC, asbytes=True) for matrix in matrices
            ]
            yield pa.record_batch({"fingerprints": hashes, "matrix": compressed})

    vectors_df = table.select(to_double_array(table, features).alias("vector"))
    hashed_df = vectors_df.withColumn("fingerprint", F.xxhash64("vector"))
    with cached(
        hashed_df.mapInArrow(pack_blocks, "fingerprints binary, matrix binary")
    ) as blocks_df:
        n_partitions, n_blocks, max_partition_blocks = _get_partition_stats(blocks_df)
        n_cores = table.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(n_cores, max(1, n_blocks // MIN_BLOCKS_PER_TASK))
        if max_partition_blocks * n_tasks > MAX_IMBALANCE * n_blocks:
            with cached(blocks_df.repartition(n_tasks)) as balanced_df:
                yield VectorBlocks(balanced_df, width, n_tasks)
        else:
            yield VectorBlocks(blocks_df, width, n_partitions)


def _get_partition_stats(blocks_df: DataFrame) -> tuple[int, int, int]:
    """Return the non-empty partition count, total block count and maximum blocks per partition."""
    sizes_df = blocks_df.groupBy(F.spark_partition_id()).count()
    n_partitions, n_blocks, max_partition_blocks = sizes_df.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    return n_partitions, n_blocks or 0, max_partition_blocks or 0


def _unpack_blocks(batch: pa.RecordBatch, width: int) -> Iterator[Block]:
    for hashes, compressed in zip(batch["fingerprints"], batch["matrix"], strict=True):
        fingerprints = np.frombuffer(hashes.as_buffer(), dtype=np.int64)
        values = pa.decompress(
            compressed.as_buffer(), fingerprints.nbytes * width, CODEC
        )
        yield fingerprints, np.frombuffer(values).reshape(-1, width)
