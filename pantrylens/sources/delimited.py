"""I/O helpers for TSV files with a header row and for plain text files."""

from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pantrylens.catalogue import get_feature_columns, require_columns
from pantrylens.errors import EmptyInputError
from pantrylens.sources.tables import write_and_count

# Short lines are padded with nulls, extra fields are dropped, and blank lines are skipped.
# Backslashes are literal. A header that does not match the schema raises an error.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": "500000",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "recursiveFileLookup": "true",
}

# Substrings of the errors Spark raises when a line has more fields than `maxColumns`.
TOO_MANY_FIELDS_ERRORS = ("MALFORMED_CSV_RECORD", "TextParsingException")

Result = TypeVar("Result")
Locations = str | list[str]


def text_schema(columns: Iterable[str], doubles: Iterable[str] = ()) -> StructType:
    """Build a schema with the `doubles` columns as doubles and all other columns as strings."""
    numeric_columns = set(doubles)
    return StructType(
        [
            StructField(name, DoubleType() if name in numeric_columns else StringType())
            for name in columns
        ]
    )


def read_tsv(
    spark: SparkSession,
    location: Locations,
    schema: StructType | None = None,
    **options: object,
) -> DataFrame:
    """Read TSV files, or a directory recursively. Without a schema, every column is a string.

    Use `operators.schemas.with_inferred_types` to infer types for the string columns.
    """
    try:
        return spark.read.options(**TSV_OPTIONS | options).csv(location, schema=schema)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise EmptyInputError(f"{location} holds no files") from error
        raise


def process_tsv(
    spark: SparkSession,
    location: Locations,
    action: Callable[[DataFrame], Result],
    schema: StructType | None = None,
) -> Result:
    """Run an idempotent `action` on TSV files whose lines may have any number of extra fields.

    The parser preallocates `maxColumns` fields. Only if a line exceeds that limit are the files
    scanned for the widest line, and `action` is retried with a limit large enough for it.
    """
    try:
        return action(read_tsv(spark, location, schema))
    except (PySparkException, Py4JJavaError) as error:
        if not any(marker in str(error) for marker in TOO_MANY_FIELDS_ERRORS):
            raise
    max_tabs = (
        read_lines(spark, location)
        .agg(F.max(F.regexp_count("value", F.lit("\t"))))
        .first()[0]
    )
    return action(read_tsv(spark, location, schema, maxColumns=max_tabs + 2))


def read_feature_tsv(
    spark: SparkSession, location: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Read a training table with its features as doubles. Non-numeric values become null."""
    return read_tsv(spark, location, feature_schema(spark, location, features))


def feature_schema(
    spark: SparkSession, location: str, features: Sequence[str] | None = None
) -> StructType:
    """Build a schema from a training table's header, with its features as doubles.

    By default every non-key column is a feature. Declaring the types avoids the extra scan that
    schema inference would need.
    """
    columns = read_tsv(spark, location).columns
    features = features or get_feature_columns(columns)
    require_columns(columns, features, location)
    return text_schema(columns, doubles=features)


def write_tsv(df: DataFrame, output_dir: str) -> int:
    """Write TSV files, each with a header, to a new directory and return the row count."""
    return write_and_count(
        df, lambda writer: writer.options(**TSV_OPTIONS).csv(output_dir)
    )


def read_lines(spark: SparkSession, location: Locations) -> DataFrame:
    """Read text files, or a directory recursively, into a `value` column with one row per line."""
    return spark.read.text(location, recursiveFileLookup=True)


def find_lines(
    spark: SparkSession, location: str, filter_lines: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the lines selected by `filter_lines`, with `file_name` and a zero-based `line_no`.

    `filter_lines` receives the text in `line` and must preserve all columns. Large files are read
    in splits, so a second pass counts the lines per split to find each split's first line number.
    """
    lines_df = read_lines(spark, location).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("size"), F.min("line_no").alias("first")
    )
    start_line = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("size")
    offsets_df = splits_df.select(
        "file_name", "split", (start_line - F.col("first")).alias("by")
    )
    matched_df = filter_lines(lines_df).join(offsets_df, ["file_name", "split"])
    return matched_df.withColumn("line_no", F.col("line_no") + F.col("by")).drop(
        "split", "by"
    )
