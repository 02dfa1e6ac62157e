"""The label store, which holds each product's latest cluster label and its provenance."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY
from pantrylens.operators.merging import shuffle_join, newest_per_key, semi_join
from pantrylens.sources.collections import (
    ConnectorCollection,
    is_database,
    open_collection,
    read_collection,
)
from pantrylens.sources.store import COMMIT_ORDER, Batch, StoredTable
from pantrylens.sources.workspace import materialize, new_folder

# Ordering columns for last-write-wins deduplication per product. They are all null for imported
# labels, so any write takes precedence over an import.
WRITE_ORDER = ("written_at", "source_id", "position")

CATALOGUE_SOURCE = "catalogue"

# The number of store resets is tracked as the batch number of a stream with this name.
STARTS = "starts"
SCORER_FILE = "progress/scorer.json"


def to_label_writes(
    labels_df: DataFrame,
    source: str,
    written_at: Column | None = None,
    source_id: Column | None = None,
    position: Column | None = None,
    counted: bool = False,
) -> DataFrame:
    """Convert rows with `_id` and `cluster` to the label store's write schema.

    `source` is the type of input that produced a write, `source_id` identifies that input, and
    `position` is the offset within it. `counted` writes increment the product's `n_writes`, so
    they must be applied exactly once. All other writes are idempotent.
    """
    return labels_df.select(
        KEY,
        F.col("cluster").cast("int"),
        F.lit(source).alias("source"),
        F.lit(written_at).cast("timestamp_ntz").alias("written_at"),
        F.lit(source_id).cast("bigint").alias("source_id"),
        F.lit(position).cast("int").alias("position"),
        F.lit(int(counted)).cast("bigint").alias("n_writes"),
    )


class LabelStore(StoredTable):
    """A table with one row per product. Batch and streaming jobs may write to it, one at a time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, merge=_latest_labels, key=KEY)

    def start_from(self, labels_df: DataFrame, source: str = "import") -> int:
        """Overwrite the store with labels (_id, cluster), one per product, and return the count."""
        return self.replace(
            to_label_writes(labels_df, source), Batch(STARTS, self._starts() + 1)
        )

    def note_scorer(self, model_digest: str) -> int:
        """Record the model that is about to write labels and return the number of model changes."""
        state = (
            self.folder.read_json(SCORER_FILE)
            if self.folder.holds(SCORER_FILE)
            else {"changes": 0}
        )
        if state.get("digest") != model_digest:
            state = {"digest": model_digest, "changes": state["changes"] + 1}
            self.folder.write_json(SCORER_FILE, state, replace=True)
        return state["changes"]

    def progress(self, job_name: str, model_digest: str) -> StoredTable:
        """Return the table that tracks the progress of a job scoring with this model.

        Progress resets after every `start_from`, and whenever another model has scored in between.
        """
        generation = f"{self._starts()}-{self.note_scorer(model_digest)}"
        return StoredTable(
            self.spark, self.folder.child(f"progress/{generation}/{job_name}")
        )

    def relabel(self, labels_df: DataFrame) -> int:
        """Upsert labels (_id, cluster) computed from the catalogue and return the input row count.

        They replace stored labels regardless of age, and only changed labels are written. Each
        product keeps its `WRITE_ORDER` values, so older writes that arrive late are still ignored.
        """
        base, observation = self.version(), Observation()
        if base.number == 0:
            return self.start_from(labels_df, CATALOGUE_SOURCE)
        stored_df = self.read(base).withColumnRenamed("cluster", "stored")
        joined_df = shuffle_join(
            labels_df.select(KEY, "cluster"), stored_df, KEY, "left"
        )
        changed_df = joined_df.observe(observation, F.count("*").alias("n")).filter(
            "NOT cluster <=> stored"
        )
        self.append(
            to_label_writes(changed_df, CATALOGUE_SOURCE, *map(F.col, WRITE_ORDER)),
            base=base,
        )
        return observation.get["n"]

    def label_missing(
        self, products_df: DataFrame, assign_labels: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Apply `assign_labels` to unlabelled products and append only their labels.

        The anti join uses only the keys, so a few missing labels do not shuffle full product rows.
        """
        base = self.version()
        if base.number:
            missing_keys_df = shuffle_join(
                products_df.select(KEY), self.read(base).select(KEY), KEY, "left_anti"
            )
            products_df = semi_join(
                products_df, materialize(missing_keys_df, "unlabelled"), KEY
            )
        return self.append(
            to_label_writes(assign_labels(products_df), CATALOGUE_SOURCE), base=base
        )

    def labels(self) -> DataFrame:
        """Return the stored labels as rows (_id, cluster)."""
        return self.read().select(KEY, "cluster")

    def _starts(self) -> int:
        return self.version().last_batches.get(STARTS, 0)


@dataclass(frozen=True)
class DatabaseLabels:
    """A database collection of documents (_id, cluster), written to like a `LabelStore`.

    It stores no write-order metadata, so a job upserts the latest label per product from its whole
    feed. After a restart, the job reprocesses the feed from the start and sends the same documents.
    """

    collection: ConnectorCollection

    def append(self, writes: DataFrame) -> int:
        """Upsert the latest write for each product and return the document count."""
        return self.relabel(newest_per_key(writes, [KEY], WRITE_ORDER))

    def relabel(self, labels_df: DataFrame) -> int:
        """Upsert labels, one per product, and return the count."""
        return self.collection.upsert(labels_df.select(KEY, "cluster"))

    def progress(self, job_name: str, model_digest: str) -> StoredTable:
        """Return a new progress table for a single run."""
        spark = self.collection.spark
        return StoredTable(spark, new_folder(spark, f"{job_name}-{model_digest}"))


def open_labels(spark: SparkSession, location: str) -> LabelStore | DatabaseLabels:
    """Open a label sink: a store for a directory path, or a collection for a connection URI."""
    if is_database(location):
        return DatabaseLabels(open_collection(spark, location))
    return LabelStore(spark, location)


def read_labels(spark: SparkSession, location: str) -> DataFrame:
    """Read rows (_id, cluster) from a label store, a database collection or a plain table."""
    if not is_database(location):
        store = LabelStore(spark, location)
        if (version := store.version()).is_keyed and version.kind == store.kind:
            return store.labels()
    return read_collection(spark, location).select(KEY, "cluster")


def _latest_labels(writes: DataFrame) -> DataFrame:
    return newest_per_key(
        writes, [KEY], [*WRITE_ORDER, COMMIT_ORDER], summed=["n_writes"]
    )
