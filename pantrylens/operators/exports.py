"""Surrogate key generation and line validation for export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import EXPORT_COLUMNS, FIRST_NUTRIENT_POSITION, KEY
from pantrylens.functions.numbers import NUMERIC_PATTERN
from pantrylens.functions.sql import array_of, with_column_no_pushdown
from pantrylens.functions.text import is_blank
from pantrylens.sources.delimited import TSV_OPTIONS

# Matches an entire double-quoted field, which may contain tabs and escaped (doubled) quotes.
QUOTED_FIELD_PATTERN = r'"(?<![^\t]")(?:[^"]++|"")*+"(?![^\t])'


def with_surrogate_keys(df: DataFrame, load_number: int) -> DataFrame:
    """Prepend a surrogate key of 24 hex digits: 8 for the load number and 16 for the row ID.

    Keys are unique without a shuffle, but they depend on the input partitioning. Write the
    result once and read the keys back from the output.
    """
    if KEY in df.columns:
        raise ValueError(f"the rows already have a column {KEY}")
    row_id = F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0")
    return df.select(F.concat(F.lit(f"{load_number:08x}"), row_id).alias(KEY), "*")


def faulty_lines(
    lines: DataFrame,
    width: int = len(EXPORT_COLUMNS),
    first_nutrient: int = FIRST_NUTRIENT_POSITION,
) -> DataFrame:
    """Return rows whose `line` the permissive reader would skip, pad, truncate or not fully parse.

    Adds `problem` (the first match of 'blank', 'short', 'long' or 'bad_number'), `n_fields` and
    `n_bad_numbers`. A header line is reported as faulty, since column names are not numeric.
    """
    line = F.col("line")
    unquoted = F.regexp_replace(line, QUOTED_FIELD_PATTERN, "")
    n_tabs = F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit("\t")))
    schema = ", ".join(f"field_{position} string" for position in range(width))
    truncated_line = F.substring_index(line, "\t", int(TSV_OPTIONS["maxColumns"]) - 1)
    parsed = lines.withColumn(
        "_fields", F.from_csv(truncated_line, schema, TSV_OPTIONS)
    )
    nutrients = array_of(
        f"_fields.field_{position}" for position in range(first_nutrient, width)
    )
    n_bad_numbers = F.size(
        F.filter(nutrients, lambda text: ~text.rlike(NUMERIC_PATTERN))
    )
    counts = F.struct(
        F.when(is_blank(line), 0).otherwise(n_tabs + 1).alias("n_fields"),
        F.when(is_blank(line), 0).otherwise(n_bad_numbers).alias("n_bad_numbers"),
    )
    n_fields = F.col("_counts.n_fields")
    problem = (
        F.when(n_fields == 0, "blank")
        .when(n_fields < width, "short")
        .when(n_fields > width, "long")
        .when(F.col("_counts.n_bad_numbers") > 0, "bad_number")
    )
    return (
        with_column_no_pushdown(parsed, "_counts", counts)
        .select(*lines.columns, problem.alias("problem"), "_counts.*")
        .filter("problem IS NOT NULL")
    )
