"""No-random-access aggregation (Fagin, Lotem and Naor, 2001) for inner products.

A negative query weight breaks the monotonicity that the algorithm requires. Each dimension
therefore has two sorted lists, for the component and its negation, and a query uses the one with a
positive weight. Queries scan the same lists as a batch, so each step is a matrix product.
"""

from typing import NamedTuple

import numpy as np

# Fractions of the list length at which score bounds are recomputed. Bounds converge slowly in the
# middle of a list, where values are dense, and quickly at both ends.
CHECKPOINTS = (1 / 64, 1 / 4, 3 / 4, 15 / 16, 63 / 64, 255 / 256, 1)


class TopKResult(NamedTuple):
    """Each query's top-k object indices, their scores and the scan depth needed to find them."""

    objects: np.ndarray
    scores: np.ndarray
    depths: np.ndarray


class SortedLists:
    """`objects[d, j]` is the object with the `d`-th highest value, `values[d, j]`, in list `j`."""

    def __init__(self, vectors: np.ndarray) -> None:
        columns = np.hstack([vectors, -vectors])
        self.objects = np.argsort(-columns, axis=0, kind="stable")
        self.values = np.take_along_axis(columns, self.objects, axis=0)

    def top(self, queries: np.ndarray, k: int) -> TopKResult:
        """Return each query's top `k` objects by inner product, breaking ties by lowest index."""
        n_objects, n_lists = self.values.shape
        k = min(k, n_objects)
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        # An unseen object's value is bounded by the list's minimum and the last value read.
        lower_bounds = np.tile(self.values[-1], (n_objects, 1))
        unseen = np.ones((n_objects, n_lists), bool)
        top_indices = np.empty((len(queries), k), int)
        depths = np.empty(len(queries), int)
        pending, depth = np.arange(len(queries)), 0

        def scan_to(end: int) -> None:
            seen = self.objects[depth:end], np.arange(n_lists)
            lower_bounds[seen], unseen[seen] = self.values[depth:end], False

        for end in sorted(
            {max(int(fraction * n_objects), 1) for fraction in CHECKPOINTS}
        ):
            scan_to(end)
            depth = end
            upper_bounds = np.where(unseen, self.values[depth - 1], lower_bounds)
            min_scores, max_scores = (
                _scores_with_tiebreak(weights[pending], bound)
                for bound in (lower_bounds, upper_bounds)
            )
            candidates = np.argpartition(min_scores, n_objects - k, axis=1)[
                :, n_objects - k :
            ]
            threshold = np.take_along_axis(min_scores, candidates[:, :1], axis=1)
            resolved = np.count_nonzero(max_scores >= threshold, axis=1) == k
            top_indices[pending[resolved]], depths[pending[resolved]] = (
                candidates[resolved],
                depth,
            )
            if not len(pending := pending[~resolved]):
                break

        # The top-k sets are final. Scan the remaining values to compute their exact scores.
        scan_to(n_objects)
        return TopKResult(
            top_indices,
            (lower_bounds[top_indices] * weights[:, None]).sum(axis=2),
            depths,
        )


def select_exact_dtype(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents all bounds for these integer vectors exactly."""
    max_abs = [
        np.abs(matrix.astype(float)).max(axis=0) for matrix in (vectors, queries)
    ]
    return float if (max_abs[0] @ max_abs[1] + 1) * len(vectors) < 2.0**52 else object


def _scores_with_tiebreak(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute weighted sums, made unique by encoding the object index as a tie-breaker."""
    scores = (weights * len(values)) @ values.T
    scores -= np.arange(len(values)).astype(values.dtype)
    return scores
