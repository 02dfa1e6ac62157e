"""Run NumPy code over Arrow batches in chunks to limit memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pantrylens.llm.tables import with_struct_fields
from pantrylens.llm.words import lengths_to_offsets

CHUNK_BYTES = 1 << 21
BATCH_BYTES = 1 << 22
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices covering about `size` bytes of text each. Longer texts are not split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = find_run_boundaries(lengths_to_offsets(lengths)[:-1] // size)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose `text` column holds about `size` bytes."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], size)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default is 64 MB. Several copies of a batch are held in JVM off-heap memory and in the
    Python worker, so long texts would exhaust an executor's memory overhead. The limit is read at
    execution time, so it is left set. Rows larger than the limit are not split.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain arrays in `schema_ddl` column order."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # The worker outlives its task and would otherwise retain Arrow's freed memory while idle.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Run `applyInArrow` with a function returning plain arrays. Each group must fit in memory."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    limit_arrow_batch_size(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_text_results(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    func: Callable[..., Columns],
    schema_ddl: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the `schema_ddl` columns that `func` computes for each row from `input_cols`.

    The first input must be a text column. Existing columns with the same names as the outputs are
    replaced. Only the input columns leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                func(*(arr[chunk] for arr in arrays)), arrow_schema
            ).to_struct_array()
            for chunk in iter_chunk_slices(arrays[0], portion_bytes)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return with_struct_fields(
        df, F.arrow_udf(apply, schema).asNondeterministic()(*input_cols)
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
