"""Incremental streaming aggregates. Each batch adds its totals without rereading earlier data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pantrylens.catalogue import KEY
from pantrylens.clustering.scoring import predict_cluster
from pantrylens.operators.cells import explode_vector
from pantrylens.operators.documents import decode_usable_versions
from pantrylens.operators.merging import sum_per_key
from pantrylens.operators.moments import cell_moments, merge_moments
from pantrylens.operators.words import split_lines, tokenize
from pantrylens.sources.models import load_model
from pantrylens.sources.rules import read_rules
from pantrylens.sources.store import Batch, StoredTable
from pantrylens.sources.tables import (
    DOCUMENT_FEED_SCHEMA,
    TEXT_FEED_SCHEMA,
    ensure_min_partitions,
)
from pantrylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_feed_stream,
    read_deduplicated_version_stream,
    start_stream,
)

LATE_AFTER_HOURS = 24


def open_moments_table(spark: SparkSession, location: str) -> StoredTable:
    """Open the `follow_moments` table: (position, feature, n, mean, std, min, max)."""
    return StoredTable(spark, location, merge=merge_moments)


def open_daily_counts_table(spark: SparkSession, location: str) -> StoredTable:
    """Open the `follow_daily_counts` table: (day, cluster, n_versions, n_products, n_late)."""
    count_columns = ["n_versions", "n_products", "n_late"]
    merge = partial(sum_per_key, keys=["day", "cluster"], summed=count_columns)
    return StoredTable(spark, location, merge)


def open_word_counts_table(spark: SparkSession, location: str) -> StoredTable:
    """Open the `follow_words` table: (word, count)."""
    return StoredTable(
        spark, location, partial(sum_per_key, keys=["word"], summed=["count"])
    )


def follow_moments(
    spark: SparkSession,
    documents: str,
    rules: str,
    moments: str,
    checkpoint: str,
    own_bounds: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each cleaned nutrient's count, mean, standard deviation and range over all versions.

    Args:
        documents: Path to the product version feed. Redelivered versions are deduplicated.
        rules: Path to the table of per-nutrient replacement rules.
        moments: Path to the statistics table, updated with every batch.
        checkpoint: Checkpoint directory for the streaming query.
        own_bounds: Use each nutrient's range from the rules instead of 0 to 1000.
    """
    cleaning_rules = read_rules(spark, rules, own_bounds)
    table = open_moments_table(spark, moments)

    def write_batch(versions: DataFrame, batch: Batch) -> None:
        table.upsert(
            cell_moments(
                explode_vector(versions, F.col("features")), list(cleaning_rules)
            ),
            batch,
        )

    new_versions = read_deduplicated_version_stream(spark, documents, pace)
    stream = decode_usable_versions(
        new_versions, cleaning_rules, list(cleaning_rules)
    ).select("features")
    return start_stream(stream, write_batch, checkpoint, pace)


def follow_daily_counts(
    spark: SparkSession,
    documents: str,
    rules: str,
    model: str,
    counts: str,
    checkpoint: str,
    own_bounds: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count versions, distinct products and late arrivals by modification date and cluster.

    There is no watermark: a version counts towards its modification date, however late it arrives.

    Args:
        documents: Path to the product version feed. Redelivered versions are deduplicated.
        rules: Path to the table of per-nutrient replacement rules.
        model: Model directory.
        counts: Path to the daily counts table, updated with every batch.
        checkpoint: Checkpoint directory for the streaming query.
        own_bounds: Use each nutrient's range from the rules instead of 0 to 1000.
    """
    scoring_model = load_model(spark, model)
    feed = read_feed_stream(spark, documents, DOCUMENT_FEED_SCHEMA, pace)
    versions = decode_usable_versions(
        feed, read_rules(spark, rules, own_bounds), scoring_model.inputs
    )
    # Explode each row into a version key and a product key. Deduplicating these per day and
    # cluster turns both distinct counts into plain sums.
    entity_keys = F.create_map(
        F.lit("version"),
        F.col("update_id").cast("string"),
        F.lit("product"),
        F.col(KEY),
    )
    exploded = versions.select(
        F.to_date("modified_at").alias("day"),
        predict_cluster(scoring_model, F.col("features")),
        F.expr(f"received_at > modified_at + INTERVAL {LATE_AFTER_HOURS} HOURS").alias(
            "is_late"
        ),
        entity_keys.alias("subjects"),
    ).select(
        "day", "cluster", "is_late", F.explode("subjects").alias("kind", "subject")
    )
    is_version = F.col("kind") == "version"
    increments = deduplicate_stream(
        exploded, ["day", "cluster", "kind", "subject"]
    ).select(
        "day",
        "cluster",
        is_version.cast("bigint").alias("n_versions"),
        (~is_version).cast("bigint").alias("n_products"),
        (is_version & F.col("is_late")).cast("bigint").alias("n_late"),
    )
    return start_stream(
        increments, open_daily_counts_table(spark, counts).upsert, checkpoint, pace
    )


def follow_words(
    spark: SparkSession,
    texts: str,
    counts: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain running word counts over all texts.

    Args:
        texts: Path to the feed of whole texts, as Parquet files with a `text` column.
        counts: Path to the word counts table, updated with every batch.
        checkpoint: Checkpoint directory for the streaming query.
    """
    table = open_word_counts_table(spark, counts)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        words = tokenize(split_lines(ensure_min_partitions(batch_df), "text"))
        table.append(words.withColumn("count", F.lit(1)), batch)

    stream = read_feed_stream(spark, texts, TEXT_FEED_SCHEMA, pace)
    return start_stream(stream, write_batch, checkpoint, pace, cache=False)
