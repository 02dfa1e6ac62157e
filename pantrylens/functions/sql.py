"""Expression helpers for wide DataFrames.

Expressions that repeat for every nutrient are built as SQL strings. Spark parses each in one call,
whereas the equivalent `Column` tree would take dozens of calls from Python into the JVM.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling hyphens, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a double as SQL without losing precision. Supports non-finite values."""
    text = repr(float(value))
    return f"{text}D" if math.isfinite(value) else f"CAST('{text}' AS DOUBLE)"


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(expressions)})")


def struct_type(fields: Mapping[str, str]) -> str:
    """Build the DDL string for a struct with the given field names and types."""
    return f"struct<{', '.join(f'{quoted(name)}: {data_type}' for name, data_type in fields.items())}>"


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values per row across columns of any type."""
    return F.size(
        F.array_remove(array_of(f"{quoted(name)} IS NULL" for name in columns), True)
    )


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Embed a short list in the query plan as a constant array."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup(values: Iterable[object], index: Column | str, element_type: str) -> Column:
    """Return the element of a short list at zero-based `index`, or null if out of bounds."""
    return F.get(constant_array(values, element_type), index)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once per row, however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters on it.

    Spark pushes a filter below a plain projection and then computes the value in both places. It
    does not push a filter below the generator that produces the value.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def filter_wide_table(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a condition over many columns without triggering constraint propagation.

    For a plain filter, Spark infers a constraint for every combination of its columns that another
    step renames or casts, which effectively hangs at a hundred columns. A generator that emits zero
    or one row avoids this.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.select("*", filter_generator.alias("_kept")).drop("_kept")


def rewrite_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions in one projection, preserving column order."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quoted, columns))
