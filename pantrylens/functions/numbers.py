"""Numeric parsing for columns that contain numbers, numeric strings or malformed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from pantrylens.catalogue import require_columns
from pantrylens.functions.sql import array_of, quoted

# Matches a decimal with optional sign and exponent, NaN or Infinity. Allows surrounding whitespace.
NUMERIC_PATTERN = (
    r"\A\s*+([+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|Infinity)|NaN)\s*+\z"
)

ASSEMBLED_FROM = "assembled_from"


def doubles_sql(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Build SQL to cast each feature to double. Unparsable text becomes null, even in ANSI mode."""
    if not features:
        raise ValueError("at least one feature column is needed")
    require_columns(df.columns, features)
    column_types = {field.name: field.dataType for field in df.schema}

    def cast_to_double(name: str) -> str:
        if isinstance(column_types[name], DoubleType):
            return quoted(name)
        if isinstance(column_types[name], NumericType):
            return f"CAST({quoted(name)} AS DOUBLE)"
        return f"try_cast(CAST({quoted(name)} AS STRING) AS DOUBLE)"

    return {name: cast_to_double(name) for name in features}


def to_double_array(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the features as an array of doubles, falling back to a `mark_assembled` column."""
    if set(df.columns).isdisjoint(features):
        for field in df.schema:
            if field.metadata.get(ASSEMBLED_FROM) == list(features):
                return F.col(quoted(field.name))
    return array_of(doubles_sql(df, features).values())


def mark_assembled(
    vector: Column, features: Sequence[str], name: str = "features"
) -> Column:
    """Store feature names in an array column's metadata so it can replace the source columns."""
    return vector.alias(name, metadata={ASSEMBLED_FROM: list(features)})


def has_numeric_value(
    df: DataFrame, features: Sequence[str], nan_is_missing: bool = True
) -> Column:
    """Check whether any feature in the row is numeric, short-circuiting on the first match."""
    expressions = list(doubles_sql(df, features).values())
    if nan_is_missing:
        expressions = [f"nanvl({expr}, NULL)" for expr in expressions]
    return F.expr(f"coalesce({', '.join(expressions)}) IS NOT NULL")


def has_unparsable_text(df: DataFrame, features: Sequence[str]) -> Column:
    """Check whether any feature in the row is non-null but cannot be parsed as a number."""
    conditions = [
        f"({quoted(name)} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in doubles_sql(df, features).items()
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    return F.array_contains(array_of(conditions), True) if conditions else F.lit(False)


def count_numeric_values(df: DataFrame, features: Sequence[str]) -> Column:
    """Count the numeric feature values in each row, excluding NaN."""
    return F.size(
        F.filter(to_double_array(df, features), lambda x: x.isNotNull() & ~F.isnan(x))
    )


def amount(value: Column) -> Column:
    """Parse a value as a double, returning null for NaN and unparsable text."""
    return F.nanvl(value.cast("string").try_cast("double"), F.lit(None))


def parse_integer(value: Column) -> Column:
    """Parse a value as a bigint, returning null unless it is a whole number."""
    text = value.cast("string")
    number = text.try_cast("double")
    return F.coalesce(
        text.try_cast("bigint"), F.when(number % 1 == 0, number.try_cast("bigint"))
    )


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def hash_to_uniform(key: str, seed: int) -> Column:
    """Hash a unique key to a uniform value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / 2**53


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Check whether a row is in a hash-based sample with inclusion probability `fraction`."""
    return hash_to_uniform(key, seed) < fraction
