"""Unpivot a wide table to long format, with one row per cell.

Per-column statistics are defined once over the cells and grouped by column position. This keeps
query plans small regardless of table width, and partial aggregation still runs before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.numbers import to_double_array
from pantrylens.functions.sql import lookup


def explode_vector(
    table: DataFrame, vector: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into rows of `position` and `value`, retaining the `keep` columns."""
    # Build the array in a separate projection, since it would not use codegen inside the generator.
    vectors = table.select(*keep, vector.alias("_vector"))
    return vectors.select(
        *keep, F.posexplode_outer("_vector").alias("position", "value")
    )


def feature_cells(
    table: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `features` to one row per cell, with its `position` and its `value` as a double."""
    return explode_vector(table, to_double_array(table, features), keep)


def feature_name(features: Sequence[str]) -> Column:
    """Return a `feature` column that maps each cell's `position` to its feature name."""
    return lookup(features, "position", "string").alias("feature")


def aggregate_cells(
    cells: DataFrame, features: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row (position, feature, ...) per feature.

    A feature with no cells gets 0 for non-nullable aggregates (counts) and null for all other
    aggregates.
    """
    results = cells.groupBy("position").agg(*aggregates)
    positions = results.sparkSession.range(0, len(features), numPartitions=1)
    metric_cols = [
        (
            field.name
            if field.nullable
            else F.coalesce(field.name, F.lit(0)).alias(field.name)
        )
        for field in results.schema
        if field.name != "position"
    ]
    return (
        positions.selectExpr("int(id) AS position")
        .join(F.broadcast(results), "position", "left")
        .select("position", feature_name(features), *metric_cols)
    )
