"""Streaming scoring with drift detection and automatic retraining.

Drift is measured by the normalized cost (`misfit`): the mean squared distance from incoming
versions to their centres, divided by the number of features with non-zero training variance. It is
below 1 on a model's own training data, because a single centre at the mean would already reach 1.
"""

from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass, replace
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pantrylens.catalogue import KEY, SEED
from pantrylens.clustering.model import ClusterModel
from pantrylens.clustering.scoring import nearest_centre
from pantrylens.operators.cleaning import clean_vectors
from pantrylens.operators.documents import (
    VERSION_ORDER,
    decode_versions,
    filter_malformed_versions,
)
from pantrylens.operators.merging import newest_per_key, upsert
from pantrylens.plans.training import retrain
from pantrylens.sources.collections import read_collection
from pantrylens.sources.files import Folder
from pantrylens.sources.labels import LabelStore
from pantrylens.sources.models import load_model, save_model
from pantrylens.sources.rules import read_rules
from pantrylens.sources.store import Batch, StoredTable, open_quarantine
from pantrylens.sources.tables import create_local_dataframe
from pantrylens.streaming.days import DailyRows, start_daily_stream, parts_after
from pantrylens.streaming.labels import versions_to_label_writes
from pantrylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_deduplicated_version_stream,
)

MAX_COST_RATIO = 2.0
MIN_VERSIONS = 100

LABELLED_FILE = "labelled.json"
LOG_SCHEMA = (
    "day date, generation int, baseline double, judged_until date, n_versions bigint, "
    "misfit double, retrained boolean"
)


@dataclass(frozen=True)
class Status:
    """A fit log row: a completed day and the model generation that is active after it.

    `n_versions` and `misfit` cover all days since the last drift check, as low-volume days are
    evaluated together. `baseline` is 1, or the retrained model's cost on those days if higher.
    """

    day: date = date.min
    generation: int = 0
    baseline: float = 1.0
    judged_until: date | None = None
    n_versions: int = 0
    misfit: float = 0.0
    retrained: bool = False

    def after(
        self, day: date, count: int, total_cost: float, limit: float, min_versions: int
    ) -> "Status":
        """Return the status after a day with `count` versions, checking for drift when due."""
        n_pending = 0 if self.judged_until == self.day else self.n_versions
        mean_cost = (n_pending * self.misfit + total_cost) / (n_pending + count)
        status = replace(
            self,
            day=day,
            n_versions=n_pending + count,
            misfit=mean_cost,
            retrained=False,
        )
        if status.n_versions < min_versions:
            return status
        has_drifted = mean_cost > limit * self.baseline
        generation = self.generation + int(has_drifted)
        return replace(
            status, judged_until=day, retrained=has_drifted, generation=generation
        )


class RetrainingWorkspace:
    """Directory holding every model generation and the state needed for retraining."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        keep_latest = partial(newest_per_key, keys=[KEY], order=VERSION_ORDER)
        self.versions = DailyRows(spark, self.folder.child("versions"))
        self.edits = StoredTable(spark, self.folder.child("edits"), keep_latest)
        self.log = StoredTable(spark, self.folder.child("fit_log"))
        self.quarantine = open_quarantine(
            spark, self.folder.child("quarantine"), ["update_id"]
        )

    def model_folder(self, generation: int) -> str:
        """Return the directory of the given model generation."""
        return self.folder.child(f"models/{generation}")

    def status(self) -> Status:
        """Return the latest fit log entry, or the initial status if there is none."""
        rows = (
            self.log.read().orderBy(F.desc("day")).take(1) if self.log.exists() else []
        )
        return Status(*rows[0]) if rows else Status()

    def file_batch(self, versions: DataFrame, batch: Batch) -> None:
        """Quarantine a batch's malformed versions and stage the valid ones by date received."""
        self.quarantine.append(filter_malformed_versions(versions), batch)
        day = F.to_date("received_at").alias("day")
        valid_versions = versions.filter("features IS NOT NULL").select(
            day, KEY, *VERSION_ORDER, "features"
        )
        self.versions.add(valid_versions, batch)

    def misfits(
        self, days: Iterable[date], model: ClusterModel
    ) -> list[tuple[date, int, float]]:
        """Return (day, version count, total normalized cost) for the given days, in date order."""
        parts_by_day = self.versions.days()
        if not (parts := [part for day in days for part in parts_by_day[day]]):
            return []
        by_day = _score_versions(self.versions.read(parts), model).groupBy("day")
        return sorted(by_day.agg(F.count("*"), F.sum("misfit")).collect())

    def label_until(
        self, last_day: date, model: ClusterModel, labels: LabelStore
    ) -> None:
        """Label all unlabelled versions up to and including `last_day`. This is idempotent."""
        offsets = (
            self.folder.read_json(LABELLED_FILE)
            if self.folder.holds(LABELLED_FILE)
            else {}
        )
        pending = []
        for day, parts in self.versions.days().items():
            if day <= last_day:
                new_parts = parts_after(parts, offsets.get(str(day), 0))
                pending += parts if new_parts is None else new_parts
                offsets[str(day)] = sum(part.rows for part in parts)
        if pending:
            versions = self.versions.read(pending)
            self.edits.append(versions.drop("day"))
            labels.note_scorer(model.digest)
            labels.append(versions_to_label_writes(_score_versions(versions, model)))
            self.folder.write_json(LABELLED_FILE, offsets, replace=True)


def follow_and_retrain(
    spark: SparkSession,
    documents: str,
    collection: str,
    rules: str,
    model: str,
    store: str,
    workshop: str,
    checkpoint: str,
    max_misfit: float = MAX_COST_RATIO,
    min_versions: int = MIN_VERSIONS,
    own_bounds: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Label incoming documents, retraining the model and relabelling the catalogue on drift.

    Drift is evaluated per UTC date received, once a later day has data, so it is independent of
    batch size. A version that arrives after its day was evaluated is labelled, but the day is not
    re-evaluated. New cluster IDs are aligned with the stored labels. The fit log identifies the
    active model and is written last, so an interrupted retraining is rerun on restart.

    Args:
        documents: Path to the product version feed. Redelivered versions are deduplicated.
        collection: Path to the snapshot of raw products from before the feed began.
        rules: Path to the table of per-nutrient replacement rules.
        model: Directory of the initial model.
        store: Directory of the label store.
        workshop: Workspace directory for the models, fit log, edits and malformed documents.
        checkpoint: Checkpoint directory for the streaming query.
        max_misfit: Retrain when the normalized cost exceeds the baseline by this factor.
        min_versions: Minimum versions per drift check. Smaller days are pooled with later ones.
        own_bounds: Use each nutrient's range from the rules instead of 0 to 1000.
    """
    cleaning_rules = read_rules(spark, rules, own_bounds)
    initial_model = load_model(spark, model)
    inputs = initial_model.inputs
    workspace = RetrainingWorkspace(spark, workshop)
    label_store = LabelStore(spark, store)
    if not workspace.log.exists():
        save_model(spark, initial_model, workspace.model_folder(0))

    def retrain_model(generation: int) -> ClusterModel:
        cleaned = clean_vectors(
            read_collection(spark, collection), inputs, rules=cleaning_rules
        )
        products = upsert(cleaned, workspace.edits.read().select(KEY, "features"), KEY)
        folder = workspace.model_folder(generation)
        return retrain(
            products, inputs, folder, label_store, initial_model.k, SEED
        ).model

    check_drift = partial(Status.after, limit=max_misfit, min_versions=min_versions)
    stream = decode_versions(
        read_deduplicated_version_stream(spark, documents, pace), cleaning_rules, inputs
    )
    process_days = partial(
        _process_staged_days, workspace, label_store, check_drift, retrain_model
    )
    return start_daily_stream(
        stream, workspace.file_batch, process_days, checkpoint, pace
    )


def _process_staged_days(
    shop: RetrainingWorkspace,
    labels: LabelStore,
    judge: Callable[[Status, date, int, float], Status],
    next_model: Callable[[int], ClusterModel],
) -> None:
    """Label the staged days in order, retraining after each day on which drift is detected."""
    status, completed_days = shop.status(), list(shop.versions.days())[:-1]
    while True:
        active_model = load_model(shop.spark, shop.model_folder(status.generation))
        entries = []
        for metrics in shop.misfits(
            (day for day in completed_days if day > status.day), active_model
        ):
            last_evaluated, status = status.judged_until or date.min, judge(
                status, *metrics
            )
            entries.append(status)
            if status.retrained:
                break
        has_drifted = bool(entries) and status.retrained
        shop.label_until(status.day if has_drifted else date.max, active_model, labels)
        if has_drifted:
            evaluation_days = (
                day for day in completed_days if last_evaluated < day <= status.day
            )
            retrained_metrics = shop.misfits(
                evaluation_days, next_model(status.generation)
            )
            total_cost = sum(day_cost for *_, day_cost in retrained_metrics)
            entries[-1] = status = replace(
                status, baseline=max(1.0, total_cost / status.n_versions)
            )
        if entries:
            shop.log.append(
                create_local_dataframe(shop.spark, map(astuple, entries), LOG_SCHEMA)
            )
        if not has_drifted:
            break
    shop.versions.tidy()


def _score_versions(valid_versions: DataFrame, model: ClusterModel) -> DataFrame:
    n_varying_features = max(int(np.count_nonzero(model.scaler.stds)), 1)
    normalized_cost = F.col("fit.sq_distance") / n_varying_features
    scored = valid_versions.withColumn("fit", nearest_centre(model, F.col("features")))
    return scored.select(
        "day", KEY, *VERSION_ORDER, "fit.cluster", normalized_cost.alias("misfit")
    )
