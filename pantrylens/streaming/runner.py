"""Shared streaming utilities for reading feeds, deduplicating rows and writing micro-batches."""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pantrylens.plans.reporting import report
from pantrylens.sources.files import Folder
from pantrylens.sources.store import Batch
from pantrylens.sources.tables import DOCUMENT_FEED_SCHEMA
from pantrylens.sources.workspace import cached

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
QUERY_ID_PROPERTY = "sql.streaming.queryId"

# By default, Spark ignores files whose timestamp is over a week older than the newest file's.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limits and trigger interval.

    Args:
        max_files: Maximum files per batch. Overrides `max_bytes` if set.
        max_bytes: Maximum total file size per batch, in bytes.
        interval: Processing-time trigger interval, such as '1 minute'. If unset, the stream
            processes all available data and then stops.
    """

    max_files: int | None = None
    max_bytes: int | None = 64 * 2**30
    interval: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """File source options that enforce the batch size limits."""
        options = {"maxFileAge": UNLIMITED_FILE_AGE}
        if self.max_files:
            options["maxFilesPerTrigger"] = str(self.max_files)
        elif self.max_bytes:
            options["maxBytesPerTrigger"] = str(self.max_bytes)
        return options


AVAILABLE_NOW = TriggerConfig()


def read_feed_stream(
    spark: SparkSession, location: str, schema: str, pace: TriggerConfig
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, or a single Parquet file."""
    if Folder(spark, location).is_file():
        # The file source requires a directory or a glob, so wrap the file name in a glob.
        parent, name = posixpath.split(location)
        location = posixpath.join(parent, f"{{{name}}}")
    return (
        spark.readStream.schema(schema).options(**pace.source_options).parquet(location)
    )


def read_deduplicated_version_stream(
    spark: SparkSession, documents: str, pace: TriggerConfig
) -> DataFrame:
    """Read the product version feed as a stream, deduplicated by `update_id`."""
    return deduplicate_stream(
        read_feed_stream(spark, documents, DOCUMENT_FEED_SCHEMA, pace), ["update_id"]
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, without a watermark. The state holds only the keys.

    Spark shuffles all rows for a key to one task before dropping duplicates. Deduplicating within
    each Arrow batch first reduces the skew caused by hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    pace: TriggerConfig,
    cache: bool = True,
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` for each micro-batch.

    On restart, Spark replays the last batch with the same ID. To keep writes idempotent,
    `write_batch` should pass the `Batch` to every table it writes, so each can skip a replay.

    With `cache`, each batch is fully materialized first. It can then be read repeatedly, and the
    stream's state advances even if all tables skip it. Only disable this for stateless streams.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            QUERY_ID_PROPERTY
        )
        with ExitStack() as stack:
            if cache:
                stack.enter_context(cached(batch_df)).write.format("noop").mode(
                    "append"
                ).save()
            write_batch(batch_df, Batch(query_id, batch_id))
        report("stream", id=query_id, batch_done=batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    with _default_to_rocksdb_state_store(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, so state can exceed executor memory."""
    if spark.conf.get(STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
