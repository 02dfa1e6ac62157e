"""Euclidean k-means that fits multiple models in shared passes over the data.

Each iteration is one Spark job: tasks sum the rows assigned to each centre, an aggregation merges
the partial sums, and only the centres are collected to the driver. This is used instead of MLlib's
estimator, which fits one model per pass, does not accept initial centres, and produces labels that
depend on the partitioning.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pantrylens.catalogue import CLUSTER_COUNT, SEED
from pantrylens.clustering.geometry import (
    cluster_sums,
    assign_clusters,
    residual_sums,
    squared_distances,
    squared_norms,
    sums_by_label,
)
from pantrylens.clustering.model import ClusterModel
from pantrylens.clustering.seeding import build_sketches
from pantrylens.clustering.shapes import Clusters
from pantrylens.clustering.training_set import TrainingSet

# Fitting stops after this many iterations, or once no centre moves farther than the tolerance.
MAX_ITERATIONS = 20
TOLERANCE = 1e-4


class Trial(NamedTuple):
    """Hyperparameters for one model to fit."""

    k: int = CLUSTER_COUNT
    seed: int = SEED


@dataclass(frozen=True)
class Fit:
    """A fitted model and its training-set cluster statistics, computed from the final centres."""

    model: ClusterModel
    clusters: Clusters
    iterations: int

    def renumbered(self, new_ids: Sequence[int]) -> "Fit":
        """Return a copy of this fit with cluster i relabelled as `new_ids[i]`."""
        clusters = self.clusters.reordered(np.argsort(new_ids))
        return Fit(
            ClusterModel(self.model.scaler, clusters.centres), clusters, self.iterations
        )


class IterationResult(NamedTuple):
    """Metrics for one iteration. The cost is measured before the centres are updated."""

    number: int
    cost: float
    n_changed: int
    n_empty: int


@dataclass
class _FitState:
    """Mutable state of an in-progress fit.

    Empty clusters are reinitialized from `spares` if given, and otherwise keep their centres.
    """

    centres: np.ndarray
    spares: np.ndarray | None = None
    iterations: int = 0
    last_move: float = np.inf

    def advance(self, sums: np.ndarray, sizes: np.ndarray) -> None:
        new_centres = self.centres.copy()
        new_centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        if self.spares is not None:
            for empty_cluster in np.flatnonzero(sizes == 0):
                new_centres[empty_cluster] = self.spares[
                    squared_distances(self.spares, new_centres).min(1).argmax()
                ]
        self.last_move = float(np.sqrt(squared_norms(new_centres - self.centres).max()))
        self.centres = new_centres
        self.iterations += 1


def fit_many(
    training_set: TrainingSet,
    trials: Iterable[Trial],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> dict[Trial, Fit]:
    """Fit every trial. A model has fewer than k centres only if there are fewer distinct vectors.

    Trials share passes over the data, so the slowest to converge determines the number of scans.
    """
    trials = list(dict.fromkeys(trials))
    if not trials or any(trial.k < 1 or trial.seed < 0 for trial in trials):
        raise ValueError(
            "give one or more trials, each with a positive k and no negative seed"
        )
    sketches = build_sketches(
        training_set, {seed for _, seed in trials}, max(k for k, _ in trials)
    )
    states = [
        _FitState(sketches[seed].starting_centres(k, seed), sketches[seed].candidates)
        for k, seed in trials
    ]
    return dict(
        zip(
            trials,
            _run_until_converged(training_set, states, max_iterations, tolerance),
            strict=True,
        )
    )


def fit(
    training_set: TrainingSet,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> Fit:
    """Fit one model."""
    (result,) = fit_many(
        training_set, [Trial(k, seed)], max_iterations, tolerance
    ).values()
    return result


def fit_from_centres(
    training_set: TrainingSet,
    centres: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> Fit:
    """Warm-start a fit from `centres`, preserving cluster ids. Empty clusters keep their centres."""
    (result,) = _run_until_converged(
        training_set, [_FitState(centres)], max_iterations, tolerance
    )
    return result


def trace_iterations(
    training_set: TrainingSet, centres: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> Iterator[IterationResult]:
    """Iterate from the given centres until no row changes cluster, yielding metrics for each step.

    Previous labels are recomputed from the previous centres, so no per-row state is stored.
    """
    state, previous_centres = _FitState(centres), None
    while state.iterations < max_iterations:
        totals = _compute_iteration_stats(training_set, state.centres, previous_centres)
        costs, changes, sizes = totals[:, -3:].T
        previous_centres = state.centres
        state.advance(totals[:, :-3], sizes)
        yield IterationResult(
            state.iterations,
            float(costs.sum()),
            int(changes.sum()),
            int(sum(sizes == 0)),
        )
        if not changes.any():
            return


def mean_silhouettes(
    training_set: TrainingSet, fits: Sequence[Fit]
) -> list[float | None]:
    """Compute the mean silhouette of each fit in a single pass.

    The score is None for a fit with fewer than two non-empty clusters.
    """
    stats_by_fit = {
        i: result.clusters
        for i, result in enumerate(fits)
        if result.clusters.n_used > 1
    }

    def compute_contributions(points: np.ndarray) -> np.ndarray:
        contributions = np.zeros(len(fits))
        for i, stats in stats_by_fit.items():
            contributions[i] = (
                stats.silhouettes(points)["silhouette"].sum() / stats.n_rows
            )
        return contributions

    means = training_set.total(compute_contributions).tolist()
    return [mean if i in stats_by_fit else None for i, mean in enumerate(means)]


def _run_until_converged(
    training_set: TrainingSet,
    states: Sequence[_FitState],
    max_iterations: int,
    tolerance: float,
) -> list[Fit]:
    for _ in range(max_iterations):
        active_states = [state for state in states if state.last_move > tolerance]
        if not active_states:
            break
        totals = training_set.totals(
            cluster_sums, [state.centres for state in active_states]
        )
        for state, sums in zip(active_states, totals, strict=True):
            state.advance(sums[:, :-1], sums[:, -1])
    residuals = training_set.totals(residual_sums, [state.centres for state in states])
    return [
        Fit(
            ClusterModel(training_set.scaler, state.centres),
            Clusters.from_residuals(state.centres, sums),
            state.iterations,
        )
        for state, sums in zip(states, residuals, strict=True)
    ]


def _compute_iteration_stats(
    training_set: TrainingSet, centres: np.ndarray, previous_centres: np.ndarray | None
) -> np.ndarray:
    """Return each cluster's vector sum, cost, newly assigned row count and total row count."""

    def summarize(points: np.ndarray) -> np.ndarray:
        labels = assign_clusters(points, centres)
        changed = labels != (
            -1
            if previous_centres is None
            else assign_clusters(points, previous_centres)
        )
        costs = squared_norms(points - centres[labels])
        return sums_by_label(
            np.column_stack([points, costs, changed]), labels, len(centres)
        )

    return training_set.total(summarize)
