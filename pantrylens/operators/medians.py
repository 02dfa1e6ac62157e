"""Compute medians and quantiles for many columns at once from (position, value) cells.

Every result is an actual value from its column, never interpolated. The lower median of n values
is the ceil(n/2)-th smallest. Nulls and NaN do not count as values.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.functions.numbers import is_finite
from pantrylens.functions.sql import constant_array, lookup
from pantrylens.operators.cells import aggregate_cells

# The rank error of a quantile sketch is at most n / accuracy.
SKETCH_ACCURACY = 2000
TAIL_AND_QUARTILE_PERCENTS = (1, 25, 50, 75, 99)

# A single task merges all sketches for a feature, so cap the number of tasks that read the input.
MAX_SKETCHING_TASKS = 16_384

# Bucket counts for the initial histogram (per power of two) and for each refinement pass.
BUCKETS_PER_OCTAVE = 1024
BUCKETS_PER_REFINEMENT = 65_536

# The binary exponent of every finite double is smaller than this in magnitude.
EXPONENT_LIMIT = 1100


class Median(NamedTuple):
    """A column's value count and median. The median is None if the column has no values."""

    n: int
    value: float | None


class _Bracket(NamedTuple):
    """A search interval whose target is the `rank`-th smallest of `size` values in [low, high]."""

    low: float
    high: float
    rank: int
    size: int
    searched: int

    @property
    def value(self) -> float | None:
        """The target value, or None if the bracket needs further refinement."""
        if self.low == self.high or self.rank == 1:
            return self.low
        return self.high if self.rank == self.size else None


def exact_medians(
    get_cells: Callable[[Sequence[str]], DataFrame], features: Sequence[str]
) -> dict[str, Median]:
    """Compute the exact lower median of each feature without sorting any column.

    The first pass builds a histogram per feature and finds the bucket containing the median rank.
    Amounts have few digits, so that bucket usually holds one distinct value. Otherwise, up to three
    more passes refine it. Histograms are bounded in size and aggregated map-side, so neither large
    inputs nor skewed values overload a task.

    `get_cells` returns the cells for the given features. Later passes request only unresolved
    features, so other columns are pruned, and never depend on zeros. For a table with no missing
    values, `get_cells` may omit all zeros, provided it emits one sentinel cell of 0 per row at the
    position after the last feature.
    """
    cells = get_cells(features).filter("value IS NOT NULL AND NOT isnan(value)")
    brackets = _find_brackets(cells, features, _magnitude_bucket(F.col("value")))
    counts = {name: bracket.searched for name, bracket in brackets.items()}
    while unresolved := {
        name: bracket for name, bracket in brackets.items() if bracket.value is None
    }:
        brackets |= _refine_brackets(get_cells(list(unresolved)), unresolved)
    return {
        name: (
            Median(counts[name], brackets[name].value)
            if name in counts
            else Median(0, None)
        )
        for name in features
    }


def approximate_medians(
    cells: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate medians in a single pass, returning rows of (`by` columns, feature, n, median).

    `cells` must have no missing values. Most amounts are 0, so only nonzero values are sketched.
    The first feature provides the row count for all features. Each feature's zero count is derived
    from it and used to offset the rank looked up in the sketch.
    """
    value = F.col("value")
    nonzero = F.when(value != 0, value)
    probabilities = constant_array(
        (step / accuracy for step in range(accuracy + 1)), "double"
    )
    sketch = F.struct(
        F.count_if(value < 0).alias("negative"),
        F.count(nonzero).alias("size"),
        F.percentile_approx(nonzero, probabilities, 2 * accuracy).alias("quantiles"),
    )
    sketches = (
        cells.filter("value != 0 OR position = 0")
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy(*by, "position")
        .agg(F.count("*").alias("seen"), sketch.alias("sketch"))
    )
    sketch_by_position = F.map_from_entries(
        F.collect_list(F.struct("position", "sketch"))
    )
    groups = sketches.groupBy(*by).agg(
        F.coalesce(F.max("seen"), F.lit(0)).alias("n"),
        sketch_by_position.alias("sketches"),
    )

    def estimate_median(feature: Column, position: Column) -> Column:
        feature_sketch = F.col("sketches")[position]
        median_rank = F.expr("(n + 1) div 2")
        rank_without_zeros = median_rank - (F.col("n") - feature_sketch["size"])
        sketch_rank = F.when(
            median_rank <= feature_sketch["negative"], median_rank
        ).when(rank_without_zeros > feature_sketch["negative"], rank_without_zeros)
        quantile_index = F.rint(
            (sketch_rank - 0.5) / feature_sketch["size"] * accuracy
        ).cast("int")
        median = F.coalesce(
            F.get(feature_sketch["quantiles"], quantile_index),
            F.when(median_rank > 0, 0.0),
        )
        return F.struct(feature.alias("feature"), "n", median.alias("median"))

    return groups.select(
        *by, F.inline(F.transform(constant_array(features, "string"), estimate_median))
    )


def approximate_quantiles(
    cells: DataFrame,
    features: Sequence[str],
    percents: Sequence[int] = TAIL_AND_QUARTILE_PERCENTS,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate quantiles of each feature's finite values, as rows (feature, percent, n, amount)."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = aggregate_cells(
        cells.filter(is_finite(F.col("value"))).coalesce(MAX_SKETCHING_TASKS),
        features,
        F.count("value").alias("n"),
        F.percentile_approx("value", probabilities, accuracy).alias("amounts"),
    )
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(percents))).alias("index", "percent")
    )
    return exploded.select(
        "feature", "percent", "n", F.get("amounts", "index").alias("amount")
    )


def _magnitude_bucket(value: Column) -> Column:
    """Map a value to a non-decreasing log-scale bucket. Zero and infinity get their own buckets."""
    biased_exponent = (
        F.least(F.log2(F.abs(value)), F.lit(EXPONENT_LIMIT)) + EXPONENT_LIMIT
    )
    return F.when(value == 0, 0).otherwise(
        F.floor(F.signum(value) * biased_exponent * BUCKETS_PER_OCTAVE)
    )


def _refine_brackets(
    cells: DataFrame, brackets: Mapping[str, _Bracket]
) -> dict[str, _Bracket]:
    """Narrow each bracket using a histogram of only the values inside it."""
    low = lookup((bracket.low for bracket in brackets.values()), "position", "double")
    high = lookup((bracket.high for bracket in brackets.values()), "position", "double")
    rank = lookup((bracket.rank for bracket in brackets.values()), "position", "bigint")
    value = F.col("value")
    bucket = F.floor((value - low) / (high - low) * BUCKETS_PER_REFINEMENT)
    return _find_brackets(
        cells.filter(value.between(low, high)), list(brackets), bucket, rank
    )


def _find_brackets(
    cells: DataFrame,
    features: Sequence[str],
    bucket: Column,
    rank: Column | None = None,
) -> dict[str, _Bracket]:
    """Find the bucket containing `rank` (the median by default) for each feature with cells."""
    histogram = cells.groupBy("position", bucket.alias("bucket")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    cumulative_window = Window.partitionBy("position").orderBy("bucket")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # For sparse input, copy the sentinel row count to each feature as its bucket of omitted zeros.
    is_sentinel = F.col("position") == len(features)
    target_positions = F.when(
        is_sentinel, F.sequence(F.lit(0), F.lit(len(features) - 1))
    )
    histogram = histogram.withColumn(
        "rows", F.when(is_sentinel, F.col("size"))
    ).withColumn("position", F.explode(target_positions.otherwise(F.array("position"))))
    n_nonzero = F.sum("size").over(full_window) - F.col("rows")
    cumulative_counts = histogram.withColumn(
        "size", F.coalesce(F.col("rows") - n_nonzero, "size")
    ).select(
        "*",
        F.sum("size").over(full_window).alias("searched"),
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("below"),
    )
    target_rank = F.expr("(searched + 1) div 2") if rank is None else rank
    target_buckets = cumulative_counts.withColumn(
        "rank", target_rank - F.col("below")
    ).filter("rank BETWEEN 1 AND size")
    return {
        features[position]: _Bracket(*bracket)
        for position, *bracket in target_buckets.select(
            "position", *_Bracket._fields
        ).collect()
    }
