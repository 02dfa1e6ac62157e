"""Model selection: choose k by silhouette score and the initialization seed by cost."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import CLUSTER_COUNT, CLUSTER_COUNTS_TO_TRY, SEED
from pantrylens.clustering.evaluation import compute_cluster_stats
from pantrylens.clustering.kmeans import Fit, Trial, fit_many, mean_silhouettes
from pantrylens.clustering.model import ClusterModel
from pantrylens.clustering.training_set import TrainingSet, standardized
from pantrylens.functions.numbers import is_sampled
from pantrylens.sources.tables import create_local_dataframe

RESTARTS = 5
HOLDOUT_FRACTION = 0.2
TRIAL_SCHEMA = (
    "k int, seed int, cluster int, centre array<double>, n_rows bigint, wssse double, "
    "silhouette double, is_best boolean"
)


@dataclass(frozen=True)
class SelectionResult:
    """The results of several trials on one training set, and the best trial."""

    fits: dict[Trial, Fit]
    silhouettes: dict[Trial, float | None]
    best: Trial

    @property
    def best_model(self) -> ClusterModel:
        """The model of the best trial, including its scaler."""
        return self.fits[self.best].model

    @property
    def elbow(self) -> Trial:
        """The trial whose cost lies farthest below the line from the first trial to the last."""
        trials = sorted(self.fits)
        k_values = [trial.k for trial in trials]
        costs = [self.fits[trial].clusters.wssse for trial in trials]
        baseline = np.interp(
            k_values, [k_values[0], k_values[-1]], [costs[0], costs[-1]]
        )
        return trials[np.argmax(baseline - costs)]

    def curves(self, spark: SparkSession) -> DataFrame:
        """Return the elbow and silhouette curves as one (k, wssse, silhouette) row per trial."""
        rows = [
            (trial.k, fit.clusters.wssse, self.silhouettes.get(trial))
            for trial, fit in self.fits.items()
        ]
        return create_local_dataframe(
            spark, rows, "k int, wssse double, silhouette double"
        )

    def clusters(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial and cluster, with trial-level metrics repeated on each row."""
        rows = []
        for trial, fit in self.fits.items():
            metrics = (
                fit.clusters.wssse,
                self.silhouettes.get(trial),
                trial == self.best,
            )
            for cluster, centre in enumerate(fit.model.centres):
                rows.append(
                    (*trial, cluster, centre, fit.clusters.sizes[cluster], *metrics)
                )
        return create_local_dataframe(spark, rows, TRIAL_SCHEMA)


def sweep_cluster_counts(
    training_set: TrainingSet,
    cluster_counts: Iterable[int] = CLUSTER_COUNTS_TO_TRY,
    seed: int = SEED,
) -> SelectionResult:
    """Fit each k and select the highest mean silhouette score, breaking ties by smallest k."""
    fits = fit_many(training_set, [Trial(k, seed) for k in sorted(cluster_counts)])
    silhouettes = dict(
        zip(fits, mean_silhouettes(training_set, list(fits.values())), strict=True)
    )
    scored_trials = [trial for trial, score in silhouettes.items() if score is not None]
    return SelectionResult(
        fits, silhouettes, max(scored_trials, key=silhouettes.get, default=min(fits))
    )


def try_restarts(
    training_set: TrainingSet, seeds: Iterable[int], k: int = CLUSTER_COUNT
) -> SelectionResult:
    """Fit once per seed and select the lowest cost, breaking ties by smallest seed."""
    fits = fit_many(training_set, [Trial(k, seed) for seed in sorted(seeds)])
    return SelectionResult(
        fits, {}, min(fits, key=lambda trial: fits[trial].clusters.wssse)
    )


def holdout_costs(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    cluster_counts: Iterable[int] = CLUSTER_COUNTS_TO_TRY,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit each k on a random training split and compute its training and holdout costs.

    Returns (k, n_train, n_holdout, train_cost, holdout_cost) per k, with costs as mean squared
    distances. If only the training cost keeps falling, additional clusters are overfitting.
    """
    is_holdout = is_sampled(key, fraction, seed)
    with standardized(df.filter(~is_holdout), features) as training_set:
        fits = fit_many(training_set, [Trial(k, seed) for k in cluster_counts])
    holdout_stats = compute_cluster_stats(
        df.filter(is_holdout), [fit.model for fit in fits.values()]
    )
    rows = [
        (
            trial.k,
            fit.clusters.n_rows,
            holdout.n_rows,
            fit.clusters.mean_cost,
            holdout.mean_cost,
        )
        for (trial, fit), holdout in zip(fits.items(), holdout_stats, strict=True)
    ]
    schema = "k int, n_train bigint, n_holdout bigint, train_cost double, holdout_cost double"
    return create_local_dataframe(df.sparkSession, rows, schema)
