"""Streaming jobs that keep the label store up to date.

Each micro-batch appends its labels without rewriting the store. Every label carries the timestamp
of its source record, so a late-arriving label does not overwrite a newer one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pantrylens.clustering.scoring import predict_cluster
from pantrylens.operators.documents import decode_versions, filter_malformed_versions
from pantrylens.operators.posts import decode_posts, rejected_posts
from pantrylens.plans.predictions import posts_to_label_writes
from pantrylens.plans.scoring import (
    RECORD_KEYS,
    records_to_label_writes,
    rejected_records,
    score_records,
)
from pantrylens.sources.labels import LabelStore, to_label_writes
from pantrylens.sources.models import load_model
from pantrylens.sources.rules import read_rules
from pantrylens.sources.store import Batch, open_quarantine
from pantrylens.sources.tables import (
    DOCUMENT_FEED_SCHEMA,
    POST_FEED_SCHEMA,
    SLICE_FEED_SCHEMA,
    ensure_min_partitions,
)
from pantrylens.sources.workspace import cached
from pantrylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_feed_stream,
    start_stream,
)


def follow_fetches(
    spark: SparkSession,
    fetches: str,
    model: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Label the records in incoming JSON slices. A product's latest fetch takes precedence.

    Args:
        fetches: Path to the feed of fetched slices.
        model: Model directory.
        store: Directory of the label store.
        quarantine: Path to the table of rejected fetches and records, with rejection reasons.
        checkpoint: Checkpoint directory for the streaming query.
    """
    scoring_model = load_model(spark, model)
    label_store = LabelStore(spark, store)
    quarantine_table = open_quarantine(spark, quarantine, RECORD_KEYS)
    label_store.note_scorer(scoring_model.digest)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            score_records(ensure_min_partitions(batch_df), scoring_model)
        ) as scored:
            quarantine_table.append(rejected_records(scored), batch)
            label_store.append(records_to_label_writes(scored), batch)

    stream = read_feed_stream(spark, fetches, SLICE_FEED_SCHEMA, pace)
    return start_stream(stream, write_batch, checkpoint, pace, cache=False)


def follow_posts(
    spark: SparkSession,
    posts: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Store uploaded labels and count writes per product, deduplicating posts by `post_id`.

    Args:
        posts: Path to the upload feed.
        store: Directory of the label store.
        quarantine: Path to the table of rejected posts, with rejection reasons.
        checkpoint: Checkpoint directory for the streaming query.
    """
    label_store = LabelStore(spark, store)
    quarantine_table = open_quarantine(spark, quarantine, ["post_id"])

    def write_batch(decoded: DataFrame, batch: Batch) -> None:
        quarantine_table.append(rejected_posts(decoded), batch)
        label_store.append(posts_to_label_writes(decoded, counted=True), batch)

    new_posts = deduplicate_stream(
        read_feed_stream(spark, posts, POST_FEED_SCHEMA, pace), ["post_id"]
    )
    return start_stream(decode_posts(new_posts), write_batch, checkpoint, pace)


def follow_documents(
    spark: SparkSession,
    documents: str,
    rules: str,
    model: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    own_bounds: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean and label incoming documents. A product's latest valid version takes precedence.

    A redelivered version writes the same label again, so this stream can be stateless.

    Args:
        documents: Path to the product version feed.
        rules: Path to the table of per-nutrient replacement rules.
        model: Model directory.
        store: Directory of the label store.
        quarantine: Path to the table of malformed documents.
        checkpoint: Checkpoint directory for the streaming query.
        own_bounds: Use each nutrient's range from the rules instead of 0 to 1000.
    """
    scoring_model = load_model(spark, model)
    label_store = LabelStore(spark, store)
    quarantine_table = open_quarantine(spark, quarantine, ["update_id"])
    label_store.note_scorer(scoring_model.digest)

    def write_batch(scored: DataFrame, batch: Batch) -> None:
        quarantine_table.append(filter_malformed_versions(scored), batch)
        label_store.append(versions_to_label_writes(scored), batch)

    feed = read_feed_stream(spark, documents, DOCUMENT_FEED_SCHEMA, pace)
    versions = decode_versions(
        feed, read_rules(spark, rules, own_bounds), scoring_model.inputs
    )
    stream = versions.withColumn(
        "cluster", predict_cluster(scoring_model, F.col("features"))
    ).drop("features")
    return start_stream(stream, write_batch, checkpoint, pace)


def versions_to_label_writes(scored: DataFrame) -> DataFrame:
    """Convert scored document versions to label store writes, skipping unlabelled rows."""
    labelled = scored.filter("cluster IS NOT NULL")
    return to_label_writes(
        labelled, "document", F.col("modified_at"), F.col("update_id")
    )
