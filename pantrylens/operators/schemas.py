"""Schema inference for string columns, based on a full scan of their values.

Spark's built-in inference parses '1,5' as the number 15 and a bare time of day as a timestamp.
These rules are stricter, so casting a column to its inferred type never turns a value into null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.numbers import NUMERIC_PATTERN
from pantrylens.functions.sql import array_of, quoted, rewrite_columns, select_columns
from pantrylens.operators.cells import aggregate_cells, explode_vector

# In order of precedence: a column gets the first type that is compatible with all of its values.
CANDIDATE_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")

# Values of every candidate type start with one of these characters, so most strings skip the regexes.
TYPED_VALUE_FIRST_CHARS = "0123456789+-.INtTfF \t\n\v\f\r"

INTEGER_PATTERN = r"\A[+-]?\d++\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d++)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the column types of an all-string DataFrame.

    Returns one row (position, column_name, n_filled, inferred_type) per column.
    """
    cells_df = explode_vector(df, array_of(map(quoted, df.columns))).filter(
        "value IS NOT NULL"
    )
    column_stats_df = aggregate_cells(
        cells_df.select(
            "position", _compatible_types_bitmask(F.col("value")).alias("fits")
        ),
        df.columns,
        F.count("fits").alias("n_filled"),
        F.bit_and("fits").alias("fits"),
    )
    compatible_types = [
        F.when(F.col("fits").bitwiseAND(_type_bitmask(dtype)) != 0, dtype)
        for dtype in CANDIDATE_TYPES
    ]
    return column_stats_df.select(
        "position",
        F.col("feature").alias("column_name"),
        "n_filled",
        F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
    )


def with_inferred_types(
    df: DataFrame, columns: Sequence[str] | None = None, narrow_integers: bool = True
) -> DataFrame:
    """Cast string columns (all by default) to their inferred types, scanning those columns once.

    If `narrow_integers` is False, integer columns are cast to bigint even when they fit in an int.
    """
    strings_df = df if columns is None else select_columns(df, columns)
    if not strings_df.columns:
        return df
    inferred_df = infer_types(strings_df).filter("inferred_type != 'string'")
    column_types = dict(inferred_df.select("column_name", "inferred_type").collect())
    if not narrow_integers:
        column_types |= {
            name: "bigint" for name, dtype in column_types.items() if dtype == "int"
        }
    return rewrite_columns(
        df,
        {
            name: f"CAST({quoted(name)} AS {dtype})"
            for name, dtype in column_types.items()
        },
    )


def _type_bitmask(*dtypes: str) -> int:
    return sum(1 << CANDIDATE_TYPES.index(dtype) for dtype in dtypes)


def _compatible_types_bitmask(text: Column) -> Column:
    """Return a bitmask of the candidate types that a string can be cast to, one bit per type."""
    integer_bitmask = (
        F.when(
            text.try_cast("double").between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(text.try_cast("bigint").isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    is_date = text.rlike(DATE_PATTERN) & text.try_cast("date").isNotNull()
    is_timestamp = (
        text.rlike(TIMESTAMP_PATTERN) & text.try_cast("timestamp").isNotNull()
    )
    return (
        F.when(~F.lit(TYPED_VALUE_FIRST_CHARS).contains(text.substr(1, 1)), 0)
        .when(text.rlike(INTEGER_PATTERN), integer_bitmask)
        .when(text.rlike(NUMERIC_PATTERN), _type_bitmask("double"))
        .when(text.rlike(BOOLEAN_PATTERN), _type_bitmask("boolean"))
        .when(is_date, _type_bitmask("date", "timestamp"))
        .when(is_timestamp, _type_bitmask("timestamp"))
        .otherwise(0)
    )
