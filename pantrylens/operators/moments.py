"""Per-feature count, mean, standard deviation, min and max that can be merged across batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.operators.cells import aggregate_cells


def sample_std(value: Column) -> Column:
    """Build a sample standard deviation aggregate that is exactly 0 if all values are equal."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_samp(value))


def cell_moments(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row of statistics (position, feature, n, mean, std, min, max) per feature."""
    value = F.col("value")
    return aggregate_cells(
        cells,
        features,
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_std(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge the `cell_moments` of disjoint batches. Features with no values are omitted.

    The variance combines the within-batch and between-batch variance. Unlike a running sum of
    squares, this is numerically stable when the mean is much larger than the standard deviation.
    """
    n, mean = F.col("n"), F.col("mean")
    feature_window = Window.partitionBy("position", "feature")
    overall_mean = F.sum(n * mean).over(feature_window) / F.sum(n).over(feature_window)
    squared_deviations = (n - 1) * F.col("std") ** 2 + n * (
        mean - F.col("overall")
    ) ** 2
    std = F.when(F.min("min") == F.max("max"), 0.0).otherwise(
        F.sqrt(F.try_divide(F.sum(squared_deviations), F.sum(n) - 1))
    )
    return (
        moments.filter(n > 0)
        .withColumn("overall", overall_mean)
        .groupBy("position", "feature")
        .agg(
            F.sum(n).alias("n"),
            F.min("overall").alias("mean"),
            std.alias("std"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )
