"""Jobs that score products with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY
from pantrylens.clustering.model import ClusterModel
from pantrylens.clustering.scoring import predict_cluster, label, predict
from pantrylens.operators.cleaning import clean_vectors
from pantrylens.operators.fetches import FETCH_COLUMNS, decode_fetches
from pantrylens.operators.merging import anti_join
from pantrylens.operators.schemas import with_inferred_types
from pantrylens.plans.reporting import Report, report
from pantrylens.sources.collections import read_collection
from pantrylens.sources.delimited import feature_schema, process_tsv
from pantrylens.sources.labels import LabelStore, to_label_writes, open_labels
from pantrylens.sources.mart import Mart
from pantrylens.sources.models import load_model
from pantrylens.sources.rules import read_optional_rules
from pantrylens.sources.store import Batch, StoredTable, open_quarantine
from pantrylens.sources.tables import SLICE_FEED_SCHEMA, read_feed
from pantrylens.sources.workspace import cached

RECORD_KEYS = ("payload_id", "position")
SLICES_PER_STEP = 5


def predict_files(spark: SparkSession, files: str, model: str, output: str) -> Report:
    """Score cleaned TSV files and write the predictions with all input columns.

    The key remains a string. Types of other non-feature columns are inferred from all their values.

    Args:
        files: TSV files whose header includes every model input.
        model: Model directory.
        output: Output table directory. Overwrites any existing table.
    """
    cluster_model = load_model(spark, model)

    def write_predictions(df: DataFrame) -> int:
        extra_columns = [
            name for name in df.columns if name not in (KEY, *cluster_model.inputs)
        ]
        predictions_df = predict(
            with_inferred_types(df, extra_columns, narrow_integers=False), cluster_model
        )
        return StoredTable(spark, output).replace(predictions_df)

    schema = feature_schema(spark, files, cluster_model.inputs)
    return report(
        "predict", rows_labelled=process_tsv(spark, files, write_predictions, schema)
    )


def refresh_labels(
    spark: SparkSession,
    collection: str,
    model: str,
    store: str,
    rules: str | None = None,
) -> Report:
    """Clean the raw collection, score every valid product and upsert the labels.

    Existing labels for dropped or unknown products are preserved. Safe to rerun after a failure.

    Args:
        collection: Raw product collection.
        model: Model directory.
        store: Label store directory or MongoDB connection string.
        rules: Table of per-nutrient bounds and fill values to use instead of median imputation.
    """
    raw_df = read_collection(spark, collection)
    cluster_model = load_model(spark, model)
    products_df = clean_vectors(
        raw_df, cluster_model.inputs, rules=read_optional_rules(spark, rules)
    )
    label_store = open_labels(spark, store)
    if isinstance(label_store, LabelStore):
        label_store.note_scorer(cluster_model.digest)
    n_labelled = label_store.relabel(label(products_df, cluster_model, KEY))
    n_read = raw_df.count()
    return report(
        "refresh",
        rows_read=n_read,
        rows_dropped=n_read - n_labelled,
        rows_labelled=n_labelled,
    )


def score_unlabelled(
    spark: SparkSession,
    collection: str,
    model: str,
    store: str,
    rules: str | None = None,
) -> Report:
    """Backfill missing product labels without changing existing ones.

    Medians are computed over the full collection, but only unlabelled products are scored.

    Args:
        collection: Raw product collection.
        model: Model directory.
        store: Label store directory.
        rules: Table of per-nutrient bounds and fill values to use instead of median imputation.
    """
    raw_df = read_collection(spark, collection)
    cluster_model = load_model(spark, model)
    products_df = clean_vectors(
        raw_df, cluster_model.inputs, rules=read_optional_rules(spark, rules)
    )
    n_added = LabelStore(spark, store).label_missing(
        products_df, lambda df: label(df, cluster_model, KEY)
    )
    return report("unlabelled", labels_added=n_added)


def score_mart(
    spark: SparkSession,
    mart: str,
    model: str,
    store: str,
    slices_per_step: int = SLICES_PER_STEP,
) -> Report:
    """Score the published mart slices in batches, then upsert all labels at once.

    Labels are committed after each batch, so a restart only reads the unfinished slices.

    Args:
        mart: Mart snapshot directory.
        model: Model directory.
        store: Label store directory or MongoDB connection string.
        slices_per_step: Number of slices to score per commit.
    """
    cluster_model = load_model(spark, model)
    label_store = open_labels(spark, store)
    snapshot = Mart(spark, mart).snapshot()
    run_id = f"mart-{snapshot.name}"
    checkpoint = label_store.progress(run_id, cluster_model.digest)
    last_committed_slice = checkpoint.version().last_batches.get(run_id, -1)
    pending_slices = [
        index for index in snapshot.slices() if index > last_committed_slice
    ]
    for start in range(0, len(pending_slices), slices_per_step):
        batch = pending_slices[start : start + slices_per_step]
        n_rows = checkpoint.append(
            label(snapshot.fetch(batch), cluster_model, KEY), Batch(run_id, batch[-1])
        )
        report("mart step", last_slice=batch[-1], rows_done=n_rows)
    n_labelled = label_store.relabel(checkpoint.read()) if checkpoint.exists() else 0
    return report(
        "mart scoring", slices_done=len(pending_slices), rows_labelled=n_labelled
    )


def score_fetches(
    spark: SparkSession, fetches: str, model: str, store: str, quarantine: str
) -> Report:
    """Score fetched JSON slices and upsert each product's label from its latest fetch.

    Failed or empty fetches do not fail the job. Fetches are skipped if this model has scored them
    into this store and no other model has scored since. They are checkpointed only after their
    labels are written, so an interruption causes no data loss.

    Args:
        fetches: Feed of fetched slices.
        model: Model directory.
        store: Label store directory or MongoDB connection string.
        quarantine: Output table for invalid fetches and records, with the rejection reason.
    """
    cluster_model = load_model(spark, model)
    label_store = open_labels(spark, store)
    checkpoint = label_store.progress("fetches", cluster_model.digest)
    pending_df = read_feed(spark, fetches, SLICE_FEED_SCHEMA)
    if checkpoint.exists():
        pending_df = anti_join(pending_df, checkpoint.read(), "payload_id")
    with cached(score_records(pending_df, cluster_model)) as scored_df:
        n_rejected = open_quarantine(spark, quarantine, RECORD_KEYS).append(
            rejected_records(scored_df)
        )
        label_store.append(records_to_label_writes(scored_df))
        n_slices = checkpoint.append(
            scored_df.filter("coalesce(position, 0) = 0").select("payload_id")
        )
        n_rows = scored_df.filter("cluster IS NOT NULL").count()
    return report(
        "scoring", slices_done=n_slices, rows_done=n_rows, set_aside=n_rejected
    )


def score_records(fetches: DataFrame, model: ClusterModel) -> DataFrame:
    """Decode fetches and replace `features` with the predicted `cluster` (null if invalid)."""
    cluster = predict_cluster(
        model, F.when(F.col("reason").isNull(), F.col("features"))
    )
    return (
        decode_fetches(fetches, model.inputs)
        .withColumn("cluster", cluster)
        .drop("features")
    )


def rejected_records(scored_df: DataFrame) -> DataFrame:
    """Return the fetches and records that could not be scored, with the rejection reason."""
    detail_columns = ("position", KEY, "reason", "bad_input", "body")
    return scored_df.filter("reason IS NOT NULL").select(
        *FETCH_COLUMNS, *detail_columns
    )


def records_to_label_writes(scored_df: DataFrame) -> DataFrame:
    """Convert successfully scored records to label store writes."""
    order_columns = F.col("fetched_at"), F.col("payload_id"), F.col("position")
    return to_label_writes(
        scored_df.filter("cluster IS NOT NULL"), "slice", *order_columns
    )
