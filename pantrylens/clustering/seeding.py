"""K-means initialization based on "Scalable K-Means++" (Bahmani et al., 2012).

Two passes sample candidate vectors, favouring those far from existing candidates. A third pass
assigns every row to its nearest candidate. This summarizes the dataset as a few weighted points
per centre, which are then clustered in memory. Fits with the same seed share candidates, and all
seeds are processed in the same passes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pantrylens.clustering.blocks import Block
from pantrylens.clustering.geometry import cluster_sums, assign_clusters, squared_norms
from pantrylens.clustering.training_set import TrainingSet
from pantrylens.errors import EmptyInputError
from pantrylens.functions.vectors import to_matrix, to_vectors
from pantrylens.operators.ordering import top_per_group

SAMPLING_ROUNDS = 2
CANDIDATES_PER_CENTRE = 8
INIT_ATTEMPTS = 16
LOCAL_ITERATIONS = 30


@dataclass(frozen=True, eq=False)
class Sketch:
    """Distinct candidate vectors, with the count and mean of the rows assigned to each."""

    candidates: np.ndarray
    weights: np.ndarray
    means: np.ndarray

    def starting_centres(self, k: int, seed: int) -> np.ndarray:
        """Return the best centres from several cheap, local k-means++ fits on the weighted means.

        Returns fewer than `k` centres only if there are fewer than `k` candidates.
        """
        if len(self.means) <= k:
            return self.means
        rng = np.random.default_rng([seed, k])
        return min(
            (self._settle(self._pick(k, rng)) for _ in range(INIT_ATTEMPTS)),
            key=self._cost,
        )

    def _pick(self, k: int, rng: np.random.Generator) -> np.ndarray:
        centres = []
        min_sq_distances = np.inf
        sampling_weights = self.weights
        while len(centres) < k and sampling_weights.any():
            centres.append(
                self.means[
                    rng.choice(
                        len(sampling_weights),
                        p=sampling_weights / sampling_weights.sum(),
                    )
                ]
            )
            min_sq_distances = np.minimum(
                min_sq_distances, squared_norms(self.means - centres[-1])
            )
            sampling_weights = self.weights * min_sq_distances
        return np.array(centres)

    def _settle(self, centres: np.ndarray) -> np.ndarray:
        previous_labels = None
        for _ in range(LOCAL_ITERATIONS):
            labels = assign_clusters(self.means, centres)
            if np.array_equal(labels, previous_labels):
                break
            member_weights = self.weights * (labels == np.arange(len(centres))[:, None])
            cluster_weights = member_weights.sum(axis=1, keepdims=True)
            np.divide(
                member_weights @ self.means,
                cluster_weights,
                out=centres,
                where=cluster_weights > 0,
            )
            previous_labels = labels
        return centres

    def _cost(self, centres: np.ndarray) -> float:
        return self.weights @ squared_norms(
            self.means - centres[assign_clusters(self.means, centres)]
        )


def build_sketches(
    training_set: TrainingSet, seeds: set[int], max_k: int
) -> dict[int, Sketch]:
    """Build a sketch of the training set for each seed, sized for up to `max_k` centres."""
    candidates = {
        seed: np.empty((0, training_set.blocks.width)) for seed in sorted(seeds)
    }
    for round_index in range(SAMPLING_ROUNDS):
        sampled = _sample_candidates(
            training_set, candidates, round_index, CANDIDATES_PER_CENTRE * max_k
        )
        candidates = {
            seed: np.unique(np.vstack([existing, sampled[seed]]), axis=0)
            for seed, existing in candidates.items()
        }
    sketches = {}
    totals = training_set.totals(cluster_sums, list(candidates.values()))
    for seed, sums in zip(candidates, totals, strict=True):
        has_rows = sums[:, -1] > 0
        weights = sums[has_rows, -1]
        sketches[seed] = Sketch(
            candidates[seed][has_rows], weights, sums[has_rows, :-1] / weights[:, None]
        )
    return sketches


def _sample_candidates(
    training_set: TrainingSet,
    candidates: Mapping[int, np.ndarray],
    round_index: int,
    n: int,
) -> dict[int, np.ndarray]:
    """Sample up to `n` distinct vectors for each seed.

    Each vector is weighted by its squared distance to the nearest candidate or the origin. Its
    weight and hash determine a priority, and the highest priorities are selected, so the sample
    has a fixed size and is independent of row order.
    """
    n_features = training_set.blocks.width
    to_points = training_set.to_points
    centres_by_seed = {
        seed: np.vstack([np.zeros(n_features), existing])
        for seed, existing in candidates.items()
    }

    def sample_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        empty_reservoir = (
            np.empty(0, np.int64),
            np.empty(0),
            np.empty((0, n_features)),
        )
        reservoirs = dict.fromkeys(centres_by_seed, empty_reservoir)
        for fingerprints, values in blocks:
            points = to_points(values)
            for seed, centres in centres_by_seed.items():
                sq_distances = squared_norms(
                    points - centres[assign_clusters(points, centres)]
                )
                priorities = sq_distances / -np.log(
                    _hash_to_uniform(fingerprints, seed, round_index)
                )
                block_sample = _select_top_priority(fingerprints, priorities, points, n)
                merged = map(
                    np.concatenate, zip(reservoirs[seed], block_sample, strict=True)
                )
                reservoirs[seed] = _select_top_priority(*merged, n)
        for seed, (fingerprints, priorities, points) in reservoirs.items():
            columns = [
                np.full(len(points), seed),
                fingerprints,
                priorities,
                to_vectors(points),
            ]
            yield pa.record_batch(
                columns, names=["seed", "fingerprint", "priority", "point"]
            )

    partition_samples_df = training_set.blocks.scan(
        sample_partition,
        "seed bigint, fingerprint bigint, priority double, point array<double>",
    ).dropDuplicates(["seed", "fingerprint"])
    sampled = top_per_group(
        partition_samples_df, "seed", [F.desc("priority"), "fingerprint"], n
    ).toArrow()
    if sampled.num_rows == 0:
        raise EmptyInputError("there are no rows to train on")
    points = to_matrix(sampled["point"].combine_chunks(), n_features)
    return {
        seed: points[sampled["seed"].to_numpy() == seed] for seed in centres_by_seed
    }


def _select_top_priority(
    fingerprints: np.ndarray, priorities: np.ndarray, points: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the top `n` distinct vectors by priority, breaking ties by smallest fingerprint."""
    _, unique_indices = np.unique(fingerprints, return_index=True)
    top_indices = unique_indices[
        np.argsort(-priorities[unique_indices], kind="stable")[:n]
    ]
    return fingerprints[top_indices], priorities[top_indices], points[top_indices]


def _hash_to_uniform(
    fingerprints: np.ndarray, seed: int, round_index: int
) -> np.ndarray:
    """Map each fingerprint to the open interval (0, 1) using multiply-shift hashing."""
    multiplier, offset = np.random.default_rng([seed, round_index]).integers(
        2**64, size=2, dtype=np.uint64
    )
    hashes = fingerprints.view(np.uint64) * (multiplier | np.uint64(1)) + offset
    return ((hashes >> np.uint64(12)) + 0.5) / 2.0**52
