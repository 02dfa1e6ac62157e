"""Per-cluster statistics for computing silhouette scores without pairwise distances."""

import math
from dataclasses import astuple, dataclass

import numpy as np

from pantrylens.clustering.geometry import (
    assign_clusters,
    squared_distances,
    squared_norms,
)


@dataclass(frozen=True, eq=False)
class Clusters:
    """Summary statistics of a clustered dataset. Each array has one entry per cluster.

    A cluster's cost is the sum of squared distances from its rows to its centre. Its spread is the
    mean squared distance from its rows to their mean.
    """

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def from_residuals(cls, centres: np.ndarray, residuals: np.ndarray) -> "Clusters":
        """Build the statistics from `geometry.residual_sums` aggregated over the whole dataset."""
        offset_sums = residuals[:, :-2]
        costs = residuals[:, -2]
        sizes = residuals[:, -1]
        divisors = np.maximum(sizes, 1)
        mean_offsets = offset_sums / divisors[:, None]
        spreads = np.maximum(costs / divisors - squared_norms(mean_offsets), 0)
        return cls(
            centres, sizes.astype(np.int64), costs, centres + mean_offsets, spreads
        )

    @property
    def wssse(self) -> float:
        """The sum of squared distances from all rows to their nearest centre."""
        return math.fsum(self.costs)

    @property
    def n_rows(self) -> int:
        """The total row count across all clusters."""
        return int(self.sizes.sum())

    @property
    def mean_cost(self) -> float | None:
        """`wssse` per row, or None if there are no rows."""
        return self.wssse / self.n_rows if self.n_rows else None

    @property
    def n_used(self) -> int:
        """The number of non-empty clusters."""
        return int(np.count_nonzero(self.sizes))

    def reordered(self, order: np.ndarray) -> "Clusters":
        """Return a copy with the clusters in the given order."""
        return Clusters(*(values[order] for values in astuple(self)))

    def silhouettes(self, points: np.ndarray) -> dict[str, np.ndarray]:
        """Compute `cluster`, `neighbour_cluster` and `silhouette` for each point.

        Requires at least two non-empty clusters. The mean squared distance from a point to a
        cluster's rows equals its squared distance to the cluster mean plus the cluster's spread.
        """
        labels = assign_clusters(points, self.centres)
        row_indices = np.arange(len(points))
        distances = squared_distances(points, self.means) + self.spreads
        cluster_sizes = self.sizes[labels]
        intra_dist = (
            distances[row_indices, labels]
            * cluster_sizes
            / np.maximum(cluster_sizes - 1, 1)
        )
        distances[row_indices, labels] = np.inf
        distances[:, self.sizes == 0] = np.inf
        neighbours = distances.argmin(axis=1).astype(np.int32)
        inter_dist = distances[row_indices, neighbours]
        scores = np.zeros(len(points))
        is_scored = (cluster_sizes > 1) & (intra_dist != inter_dist)
        np.divide(
            inter_dist - intra_dist,
            np.maximum(intra_dist, inter_dist),
            out=scores,
            where=is_scored,
        )
        return {
            "cluster": labels,
            "neighbour_cluster": neighbours,
            "silhouette": scores,
        }
