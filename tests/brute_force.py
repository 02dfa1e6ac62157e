"""Naive single-machine reference implementations used to verify the Spark jobs."""

import csv
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def to_number(cell):
    """Parse a cell as a float, returning None if it is null or non-numeric."""
    try:
        return float(cell)
    except (TypeError, ValueError):
        return None


def export_rows(data_dir):
    """Return the export header and data rows, padded or truncated to the header's width."""
    lines = read_table(data_dir, "export_lines").to_pylist()
    header = next(row["line"] for row in lines if row["line_no"] == 0).split("\t")
    data_lines = [
        row["line"] for row in lines if row["line_no"] and row["line"].strip(" \t\v\f")
    ]
    rows = [
        next(csv.reader([line], delimiter="\t")) + [""] * len(header)
        for line in data_lines
    ]
    return header, [[cell or None for cell in row[: len(header)]] for row in rows]


def nutrient_matrix(table):
    """Return an Arrow table's nutrient names and value matrix, with NaN for missing values."""
    names = [name for name in table.column_names if name.endswith("_100g")]
    columns = [[to_number(cell) for cell in table[name].to_pylist()] for name in names]
    return names, np.array(columns, dtype=float).T


def zero_fill(values):
    return np.where(np.isnan(values), 0.0, values)


def repair(filled):
    medians = np.sort(filled, axis=0)[(len(filled) - 1) // 2]
    return np.where((filled < 0) | (filled > 1000), medians, filled)


def moments(values):
    is_constant = values.min(axis=0) == values.max(axis=0)
    return values.mean(axis=0), np.where(is_constant, 0.0, values.std(axis=0, ddof=1))


def standardize(values, means=None, stds=None):
    means, stds = (
        moments(values) if means is None else (np.array(means), np.array(stds))
    )
    return (values - means) / np.where(stds == 0, np.inf, stds)


def squared_distances(points, centres):
    return np.stack(
        [((points - centre) ** 2).sum(axis=1) for centre in np.array(centres)], axis=1
    )


def cost(points, centres):
    return squared_distances(points, centres).min(axis=1).sum()


def update_centres(points, centres):
    """Run one k-means iteration, leaving the centres of empty clusters unchanged."""
    labels = squared_distances(points, centres).argmin(axis=1)
    return np.array(
        [
            points[labels == cluster].mean(axis=0) if cluster in labels else centre
            for cluster, centre in enumerate(centres)
        ]
    )


def has_converged(points, centres):
    """Return whether one more iteration would lower the cost by less than 1%."""
    return (
        cost(points, update_centres(points, centres))
        >= 0.99 * cost(points, centres) - 1e-9
    )


def labels_have_converged(points, labels):
    """Return whether reassigning points to the nearest cluster mean lowers the cost by under 1%."""
    clusters, indices = np.unique(labels, return_inverse=True)
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in clusters])
    return cost(points, means) >= 0.99 * ((points - means[indices]) ** 2).sum() - 1e-9


def silhouettes(points, labels):
    """Compute each point's silhouette score from pairwise squared distances."""
    sq_norms = (points**2).sum(axis=1)
    sq_distances = np.maximum(sq_norms[:, None] + sq_norms - 2 * points @ points.T, 0)
    _, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = sq_distances @ np.eye(len(sizes))[cluster_indices]
    scores = []
    for row, cluster in zip(distance_sums, cluster_indices, strict=True):
        intra_dist = row[cluster] / max(sizes[cluster] - 1, 1)
        inter_dist = np.delete(row / sizes, cluster).min()
        is_neutral = sizes[cluster] == 1 or intra_dist == inter_dist
        scores.append(
            0.0
            if is_neutral
            else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return np.array(scores)


def is_within_rank_tolerance(values, estimate, quantile):
    """Return whether `estimate` is in `values` with a rank within n / 1000 + 1 of the target."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    target = len(values) * quantile
    tolerance = len(values) / 1000 + 1
    return (
        min_rank <= max_rank
        and min_rank <= target + tolerance
        and max_rank >= target - tolerance
    )


def max_label_agreement(labels, previous_labels, k):
    """Return the maximum number of unchanged labels over all permutations of the cluster IDs."""
    return max(
        (np.array(mapping)[labels] == previous_labels).sum()
        for mapping in permutations(range(k))
    )
