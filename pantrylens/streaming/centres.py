"""Incremental k-means updates from a stream of product versions, one day at a time.

Each version is assigned to the nearest centre as of the start of its day. Each centre is then
updated to the weighted mean of itself and its versions, and its weight increases by their count.
"""

from dataclasses import dataclass, replace
from datetime import date
from itertools import chain, groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pantrylens.clustering.geometry import cluster_sums
from pantrylens.clustering.model import ClusterModel, Scaler
from pantrylens.functions.vectors import collect_sums, sum_vectors_per_partition
from pantrylens.operators.documents import decode_usable_versions
from pantrylens.sources.models import load_model
from pantrylens.sources.rules import read_rules
from pantrylens.sources.store import StoredTable
from pantrylens.sources.tables import create_local_dataframe
from pantrylens.streaming.days import DailyRows, start_daily_stream, parts_after
from pantrylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_deduplicated_version_stream,
)

STARTING_WEIGHT = 100.0

# Low-volume days share a commit, because committing costs more than reprocessing them.
VERSIONS_PER_COMMIT = 50_000

HISTORY_COLUMNS = (
    "day date, cluster int, opening array<double>, centre array<double>, weight double, "
    "n_versions bigint"
)


@dataclass(frozen=True, eq=False)
class _Day:
    """A day's opening centres and the cluster state after the versions processed so far."""

    day: date
    opening: np.ndarray
    centres: np.ndarray
    weights: np.ndarray
    n_versions: np.ndarray

    def followed_by(self, day: date) -> "_Day":
        """Return the state rolled forward to the start of a later day."""
        return replace(self, day=day, opening=self.centres)

    def after(self, versions: DataFrame, scaler: Scaler) -> "_Day":
        """Return the state updated with additional versions from the same day."""
        opening = self.opening
        k, n_features = opening.shape
        partial_sums = sum_vectors_per_partition(
            versions,
            F.col("features"),
            n_features,
            lambda values: cluster_sums(scaler.standardize(values), [opening]),
        )
        totals = collect_sums(partial_sums, (k, n_features + 1))
        sums, counts = totals[:, :-1], totals[:, -1]
        weights = self.weights + counts
        centres = (
            self.centres + (sums - counts[:, None] * self.centres) / weights[:, None]
        )
        return _Day(
            self.day,
            opening,
            centres,
            weights,
            self.n_versions + counts.astype(np.int64),
        )

    def rows(self) -> list[tuple]:
        """Return one history table row per cluster."""
        columns = zip(
            self.opening, self.centres, self.weights, self.n_versions, strict=True
        )
        return [(self.day, cluster, *values) for cluster, values in enumerate(columns)]


def latest_centres(spark: SparkSession, model: str, history: str) -> DataFrame:
    """Return the latest day's history rows, or the model's centres if there is no history yet."""
    initial_state = _initial_day_state(load_model(spark, model), STARTING_WEIGHT)
    *_, latest_state = (
        initial_state,
        *_load_day_states(StoredTable(spark, history)).values(),
    )
    return create_local_dataframe(spark, latest_state.rows(), HISTORY_COLUMNS)


def follow_centres(
    spark: SparkSession,
    documents: str,
    rules: str,
    model: str,
    history: str,
    checkpoint: str,
    starting_weight: float = STARTING_WEIGHT,
    own_bounds: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update a model's centres from the versions received each day, without retraining.

    Files may arrive out of order. A version always counts towards its own day: if that day was
    already processed, it is resumed from its stored opening centres and later days are recomputed.

    Args:
        documents: Path to the product version feed. Redelivered versions are deduplicated.
        rules: Path to the table of per-nutrient replacement rules.
        model: Directory of the initial model. Its scaler is reused unchanged.
        history: Path to the table of centres and weights, with one row per day and cluster.
        checkpoint: Checkpoint directory for the streaming query.
        starting_weight: Initial weight of each centre, as a number of versions.
        own_bounds: Use each nutrient's range from the rules instead of 0 to 1000.
    """
    if starting_weight <= 0:
        raise ValueError("the starting weight must be positive")
    initial_model = load_model(spark, model)
    history_table = StoredTable(spark, history)
    staging = DailyRows(spark, history_table.folder.child("versions"))

    def process_days() -> None:
        _update_centre_history(
            staging,
            history_table,
            _initial_day_state(initial_model, starting_weight),
            initial_model.scaler,
        )
        staging.tidy()

    new_versions = read_deduplicated_version_stream(spark, documents, pace)
    valid_versions = decode_usable_versions(
        new_versions, read_rules(spark, rules, own_bounds), initial_model.inputs
    )
    stream = valid_versions.select(F.to_date("received_at").alias("day"), "features")
    return start_daily_stream(stream, staging.add, process_days, checkpoint, pace)


def _update_centre_history(
    staging: DailyRows, history: StoredTable, state: _Day, scaler: Scaler
) -> None:
    """Apply the staged versions to the history, periodically committing the processed days.

    A stored day's version count identifies the parts already applied. Updating a day invalidates
    all later stored days, so the next commit drops their old rows.
    """
    stored_states = _load_day_states(history)
    parts_by_day = staging.days()
    day_states, n_uncommitted = [], 0
    for day, parts in parts_by_day.items():
        stored = stored_states.get(day)
        pending = stored and parts_after(
            parts, stored.n_versions.sum() - state.n_versions.sum()
        )
        state, pending = (
            (state.followed_by(day), parts) if pending is None else (stored, pending)
        )
        if pending:
            stored_states.clear()
            state = state.after(staging.read(pending), scaler)
            n_uncommitted += sum(part.rows for part in pending)
        day_states.append(state)
        if n_uncommitted >= (
            VERSIONS_PER_COMMIT if len(day_states) < len(parts_by_day) else 1
        ):
            rows = chain.from_iterable(day_state.rows() for day_state in day_states)
            history.replace(
                create_local_dataframe(history.spark, rows, HISTORY_COLUMNS)
            )
            n_uncommitted = 0


def _initial_day_state(start: ClusterModel, weight: float) -> _Day:
    weights = np.full(start.k, float(weight))
    counts = np.zeros(start.k, np.int64)
    return _Day(date.min, start.centres, start.centres, weights, counts)


def _load_day_states(history: StoredTable) -> dict[date, _Day]:
    rows = sorted(history.read().collect()) if history.exists() else []
    return {
        day: _Day(
            day, *map(np.array, zip(*(row[2:] for row in cluster_rows), strict=True))
        )
        for day, cluster_rows in groupby(rows, key=lambda row: row.day)
    }
