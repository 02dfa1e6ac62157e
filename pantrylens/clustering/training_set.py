"""Training data cached on the executors and standardized for iterative fitting."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.clustering.blocks import Block, VectorBlocks, cached_blocks
from pantrylens.clustering.geometry import split_by_set
from pantrylens.clustering.model import Scaler, require_valid_features
from pantrylens.errors import EmptyInputError
from pantrylens.functions.vectors import Summarize


@dataclass(frozen=True)
class TrainingSet:
    """Cached blocks of unscaled vectors and the transform that standardizes them."""

    blocks: VectorBlocks
    scaler: Scaler
    to_points: Callable[[np.ndarray], np.ndarray]

    def total(self, summarize: Summarize) -> np.ndarray:
        """Apply `summarize` to each standardized block and sum the results in one pass."""
        to_points = self.to_points
        return self.blocks.total(lambda values: summarize(to_points(values)))

    def totals(
        self,
        summarize: Callable[[np.ndarray, Sequence[np.ndarray]], np.ndarray],
        centre_sets: Sequence[np.ndarray],
    ) -> list[np.ndarray]:
        """Aggregate per-centre summaries for multiple sets of centres in one pass."""
        return split_by_set(
            self.total(lambda points: summarize(points, centre_sets)), centre_sets
        )


@contextmanager
def standardized(table: DataFrame, features: Sequence[str]) -> Iterator[TrainingSet]:
    """Cache the features and fit a scaler on them. Raises if any value is not a finite number.

    The scaler and all centres fitted from the result are bitwise identical for any row order and
    partitioning. Floating-point sums are normally order-dependent, so points are snapped to a grid
    on which sums are exact. The grid step is below n_rows * 1e-15 standard deviations.
    """
    with cached_blocks(table, features) as blocks:
        n_rows, scaler = _fit_scaler(blocks, features)
        # The sum of a column's absolute z-scores is bounded by the row count.
        yield TrainingSet(
            blocks,
            scaler,
            lambda values: _snap_to_grid(scaler.standardize(values), n_rows),
        )


@contextmanager
def scaled_by(table: DataFrame, scaler: Scaler) -> Iterator[TrainingSet]:
    """Yield a cached training set that uses an already fitted scaler."""
    with cached_blocks(table, scaler.inputs) as blocks:
        yield TrainingSet(blocks, scaler, scaler.standardize)


def _snap_to_grid(values: np.ndarray, bound: float) -> np.ndarray:
    """Round values to the finest binary grid on which all sums up to `bound` are exact."""
    shift = 3.0 * 2.0 ** math.ceil(math.log2(bound))
    snapped = values + shift
    snapped -= shift
    return snapped


def _fit_scaler(blocks: VectorBlocks, features: Sequence[str]) -> tuple[int, Scaler]:
    """Return the row count and a fitted scaler that is independent of row order.

    Values are min-max normalized to [0, 1]. The values and their squares are then split into coarse
    and fine parts, each on its own grid, so that the sums are exact and keep full precision.
    """
    n_rows, mins, maxs = _compute_feature_ranges(blocks, features)
    ranges = maxs - mins

    def compute_exact_sums(normalized: np.ndarray) -> list[np.ndarray]:
        coarse = _snap_to_grid(normalized, n_rows)
        fine = _snap_to_grid(normalized - coarse, n_rows * n_rows * 2.0**-50)
        return [coarse.sum(axis=0), fine.sum(axis=0)]

    def compute_power_sums(values: np.ndarray) -> np.ndarray:
        normalized = (values - mins) / np.where(ranges == 0, 1.0, ranges)
        return np.array(
            [
                compute_exact_sums(normalized),
                compute_exact_sums(normalized * normalized),
            ]
        )

    sums, sums_of_squares = blocks.total(compute_power_sums).sum(axis=1)
    variances = np.maximum(sums_of_squares - sums * sums / n_rows, 0) / max(
        n_rows - 1, 1
    )
    return n_rows, Scaler(
        tuple(features), mins + ranges * sums / n_rows, ranges * np.sqrt(variances)
    )


def _compute_feature_ranges(
    blocks: VectorBlocks, features: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and the minimum and maximum of each feature."""
    positions = np.arange(len(features))

    def compute_block_ranges(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for _, values in partition:
            stats = [
                np.full_like(positions, len(values)),
                values.min(axis=0),
                values.max(axis=0),
            ]
            yield pa.record_batch(
                [positions, *stats], names=["position", "n", "low", "high"]
            )

    block_ranges_df = blocks.scan(
        compute_block_ranges, "position bigint, n bigint, low double, high double"
    )
    ranges = (
        block_ranges_df.groupBy("position")
        .agg(F.sum("n"), F.min("low"), F.max("high"))
        .collect()
    )
    if not ranges:
        raise EmptyInputError("there are no rows to train on")
    _, counts, mins, maxs = np.array(sorted(ranges)).T
    require_valid_features(features, ~np.isfinite([mins, maxs]).all(axis=0))
    return int(counts[0]), mins, maxs
