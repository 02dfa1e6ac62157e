"""Streaming ingestion of export files into the raw collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pantrylens.catalogue import EXPORT_COLUMNS, KEY
from pantrylens.operators.exports import with_surrogate_keys
from pantrylens.sources.archive import export_name
from pantrylens.sources.collections import open_collection
from pantrylens.sources.delimited import process_tsv, read_tsv, text_schema
from pantrylens.sources.files import escape_glob
from pantrylens.sources.store import Batch
from pantrylens.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream

# Fixed schema of Spark's binaryFile source, which only reads `content` when it is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def follow_exports(
    spark: SparkSession,
    exports: str,
    collection: str,
    checkpoint: str,
    header_file: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each incoming export row exactly once, with its `file_name` and a new `_id`.

    All columns are declared as strings, since later files may not fit types inferred from earlier
    ones. An existing collection must therefore have been loaded without schema inference. A file
    with a mismatched header fails the stream.

    The stream tracks only file paths, and each micro-batch parses its own files. This lets a batch
    handle rows with any number of extra fields, which would otherwise fail on every restart.

    Args:
        exports: Landing directory for tab-separated files.
        collection: Directory of the raw collection.
        checkpoint: Checkpoint directory for the streaming query.
        header_file: File whose header defines the columns, if they differ from the defaults.
    """
    columns = read_tsv(spark, header_file).columns if header_file else EXPORT_COLUMNS
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    path_stream = reader.load(
        exports, recursiveFileLookup=True, **pace.source_options
    ).select("path")
    target = open_collection(spark, collection)
    target.declare(text_schema([KEY, *columns, "file_name"]))

    def write_batch(files: DataFrame, batch: Batch) -> None:
        def append_rows(parsed: DataFrame) -> None:
            rows = parsed.withColumn("file_name", export_name())
            target.append(
                with_surrogate_keys(rows, load_number=target.version().number + 1),
                batch,
            )

        if paths := [escape_glob(file.path) for file in files.collect()]:
            process_tsv(files.sparkSession, paths, append_rows, text_schema(columns))

    return start_stream(path_stream, write_batch, checkpoint, pace, cache=False)
