"""Jobs that import, upsert and export cluster labels."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY
from pantrylens.operators.merging import newest_per_key
from pantrylens.operators.posts import (
    accepted_predictions,
    decode_posts,
    rejected_posts,
)
from pantrylens.operators.slicing import LABELS_PER_PAYLOAD, build_label_payloads
from pantrylens.plans.reporting import Report, report
from pantrylens.plans.scoring import (
    RECORD_KEYS,
    records_to_label_writes,
    rejected_records,
    score_records,
)
from pantrylens.sources.collections import named_collection
from pantrylens.sources.labels import (
    LabelStore,
    to_label_writes,
    open_labels,
    read_labels,
)
from pantrylens.sources.models import load_model
from pantrylens.sources.store import StoredTable, open_quarantine
from pantrylens.sources.tables import (
    POST_FEED_SCHEMA,
    SLICE_FEED_SCHEMA,
    read_feed,
    write_and_count,
)
from pantrylens.sources.workspace import cached

PAYLOAD_SCHEMA = "payload_no bigint, labels array<struct<_id: string, cluster: int>>"
LATEST_WRITES = "winners"


def import_labels(spark: SparkSession, labels: str, store: str) -> Report:
    """Initialize a label store from existing labels.

    Args:
        labels: A table or collection with one row (_id, cluster) per product.
        store: Directory of the label store. Existing contents are overwritten.
    """
    return report(
        "import", labels=LabelStore(spark, store).start_from(read_labels(spark, labels))
    )


def store_posts(spark: SparkSession, posts: str, store: str, quarantine: str) -> Report:
    """Upsert uploaded labels into the label store, rejecting any post with an invalid element.

    The latest label for each product takes precedence, so the job is idempotent. Only new labels
    are written, in a single commit, so the cost is independent of the store's size.

    Args:
        posts: Location of the label upload feed.
        store: Directory of the label store, or a MongoDB connection string.
        quarantine: Output table for rejected posts, with the rejection reason.
    """
    with cached(decode_posts(read_feed(spark, posts, POST_FEED_SCHEMA))) as decoded_df:
        rejected_count = open_quarantine(spark, quarantine, ["post_id"]).append(
            rejected_posts(decoded_df)
        )
        product_count = open_labels(spark, store).append(
            posts_to_label_writes(decoded_df)
        )
    return report("posts", posts_refused=rejected_count, products_named=product_count)


def upsert_labels(
    spark: SparkSession,
    posts: str,
    fetches: str,
    model: str,
    connection: str,
    database: str,
    collection: str,
    journal: str,
) -> Report:
    """Upsert each product's latest label, uploaded or scored from a slice, into a collection.

    Uploads take precedence over slices when timestamps tie. One document (_id, cluster) is
    upserted per product in the feeds, and other documents are left unchanged. The job is
    idempotent: a rerun upserts the same documents.

    Args:
        posts: Location of the label upload feed.
        fetches: Location of the feed of fetched slices.
        model: Directory of the saved model.
        connection: A MongoDB connection string, or a directory to use in place of a server.
        database: Target database name.
        collection: Target collection name.
        journal: Output directory for the `refused_posts`, `refused_records` and `winners` tables.
    """
    post_quarantine = open_quarantine(
        spark, posixpath.join(journal, "refused_posts"), ["post_id"]
    )
    record_quarantine = open_quarantine(
        spark, posixpath.join(journal, "refused_records"), RECORD_KEYS
    )
    latest_writes_table = StoredTable(spark, posixpath.join(journal, LATEST_WRITES))
    scored_df = score_records(
        read_feed(spark, fetches, SLICE_FEED_SCHEMA), load_model(spark, model)
    )
    with cached(
        decode_posts(read_feed(spark, posts, POST_FEED_SCHEMA))
    ) as decoded_df, cached(scored_df):
        quarantined_count = post_quarantine.append(rejected_posts(decoded_df))
        quarantined_count += record_quarantine.append(rejected_records(scored_df))
        writes_df = posts_to_label_writes(decoded_df).unionByName(
            records_to_label_writes(scored_df)
        )
        flagged_df = writes_df.withColumn("is_post", F.col("source") == "post")
        latest_df = newest_per_key(
            flagged_df, [KEY], ["written_at", "is_post", "source_id", "position"]
        )
        latest_writes_table.replace(latest_df.drop("is_post", "n_writes"))
    target = named_collection(spark, connection, database, collection)
    upserted_count = target.upsert(latest_writes_table.read().select(KEY, "cluster"))
    return report("upsert", documents_sent=upserted_count, set_aside=quarantined_count)


def export_payloads(
    spark: SparkSession, store: str, payloads: str, size: int = LABELS_PER_PAYLOAD
) -> Report:
    """Write the labels, in key order, as numbered JSON payloads.

    Each line of the output is an object with `payload_no` and the JSON array `labels`.

    Args:
        store: A label store, or a plain table of labels.
        payloads: Output directory. Must not already exist.
        size: Number of labels per payload. The last payload may contain fewer.
    """
    payloads_df = build_label_payloads(read_labels(spark, store), size)
    return report(
        "export",
        payloads=write_and_count(payloads_df, lambda writer: writer.json(payloads)),
    )


def read_payloads(spark: SparkSession, payloads: str) -> DataFrame:
    """Read the output of `export_payloads` as rows (payload_no, n_labels, body) ready to post."""
    return spark.read.json(payloads, schema=PAYLOAD_SCHEMA).select(
        "payload_no",
        F.size("labels").alias("n_labels"),
        F.to_json("labels").alias("body"),
    )


def posts_to_label_writes(decoded_df: DataFrame, counted: bool = False) -> DataFrame:
    """Convert the predictions in accepted posts to label store writes."""
    order_cols = F.col("received_at"), F.col("post_id"), F.col("position")
    return to_label_writes(
        accepted_predictions(decoded_df), "post", *order_cols, counted=counted
    )
