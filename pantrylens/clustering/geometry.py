"""NumPy operations on one block of standardized points. All distances are squared Euclidean."""

from collections.abc import Sequence

import numpy as np

# Well above the relative error of a float64 dot product, and well below any meaningful margin.
NEAR_TIE_TOLERANCE = 1e-11


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the (n_points, n_centres) distance matrix, computed from coordinate differences."""
    return np.stack([squared_norms(points - centre) for centre in centres], axis=1)


def assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    return assign_clusters_per_set(points, [centres])[0]


def assign_clusters_per_set(
    points: np.ndarray, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Assign each point to its nearest centre, for several sets of centres at once.

    A single matrix product assigns nearly all points. Its rounding error depends on the block
    shape, so near ties are recomputed from coordinate differences to ensure that identical points
    get identical labels. Points for which the product overflows use the same fallback.
    """
    all_centres = np.vstack(centre_sets)
    centre_norms = squared_norms(all_centres)
    all_scores = centre_norms[:, None] - (2 * all_centres) @ points.T
    margin = NEAR_TIE_TOLERANCE * (squared_norms(points) + centre_norms.max())
    all_labels = []
    for centres, scores in zip(
        centre_sets, split_by_set(all_scores, centre_sets), strict=True
    ):
        with np.errstate(invalid="ignore"):
            is_candidate = scores <= scores.min(axis=0) + margin
        labels = is_candidate.argmax(axis=0).astype(np.int32)
        is_ambiguous = is_candidate.sum(axis=0, dtype=np.int32) != 1
        if is_ambiguous.any():
            labels[is_ambiguous] = squared_distances(
                points[is_ambiguous], centres
            ).argmin(axis=1)
        all_labels.append(labels)
    return all_labels


def split_by_set(
    matrix: np.ndarray, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Split a matrix with one row per centre into one matrix per set of centres."""
    return np.split(matrix, np.cumsum([len(centres) for centres in centre_sets])[:-1])


def sums_by_label(values: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum the rows of `values` for each of `k` labels, with the row count as the last column."""
    return _sum_by_membership(_membership_matrix(labels, k), values)


def cluster_sums(points: np.ndarray, centre_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sum and count of the points assigned to each centre of each set."""
    labels = assign_clusters_per_set(points, centre_sets)
    return _sum_by_membership(
        np.vstack([*map(_membership_matrix, labels, map(len, centre_sets))]), points
    )


def residual_sums(points: np.ndarray, centre_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the residual sum, distance sum and point count for each centre of each set."""
    sums = []
    for centres, labels in zip(
        centre_sets, assign_clusters_per_set(points, centre_sets), strict=True
    ):
        residuals = points - centres[labels]
        costs = np.bincount(labels, squared_norms(residuals), minlength=len(centres))
        sums.append(
            np.insert(sums_by_label(residuals, labels, len(centres)), -1, costs, axis=1)
        )
    return np.vstack(sums)


def _membership_matrix(labels: np.ndarray, k: int) -> np.ndarray:
    return labels == np.arange(k, dtype=np.int32)[:, None]


def _sum_by_membership(membership: np.ndarray, values: np.ndarray) -> np.ndarray:
    weights = membership.astype(np.float64)
    return np.column_stack([weights @ values, weights.sum(axis=1)])
