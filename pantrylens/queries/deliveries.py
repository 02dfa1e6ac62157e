"""Queries over the slices and label uploads exchanged between the mart and the scorer."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY, get_nutrient_columns
from pantrylens.functions.numbers import to_double_array
from pantrylens.operators import fetches, posts
from pantrylens.operators.slicing import SLICE_INDEX, slice_sizes
from pantrylens.plans import mart, predictions
from pantrylens.queries.dataset import Dataset
from pantrylens.sources.labels import read_labels
from pantrylens.sources.mart import Mart, read_json_records
from pantrylens.sources.tables import POST_FEED_SCHEMA, SLICE_FEED_SCHEMA

SHOWN_NUTRIENTS = ("energy_100g", "fat_100g", "sugars_100g")

# Covers the first slice, the last slice, a repeated fetch and an out-of-range index.
FETCHED_INDEXES = (0, 29, 0, 30)


def publish_mart_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned catalogue as JSON slices and summarize each written record."""
    dataset = Dataset(spark, data_dir)
    mart.publish_mart(spark, dataset.location("products_raw"), dataset.output("mart"))
    payloads_df = Mart(spark, dataset.output("mart")).snapshot().payloads()
    record = F.explode(F.from_json("body", "array<map<string, variant>>")).alias(
        "record"
    )
    return payloads_df.select(SLICE_INDEX, record).select(
        F.col("record")[KEY].cast("string").alias(KEY),
        SLICE_INDEX,
        F.size("record").alias("n_fields"),
        *(F.col("record")[name].cast("double").alias(name) for name in SHOWN_NUTRIENTS),
    )


def fetch_mart_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart once, fetch four slices sequentially and return each fetch's records."""
    dataset = Dataset(spark, data_dir)
    mart.publish_mart(spark, dataset.location("products_raw"), dataset.output("mart"))
    record_schema = Mart(spark, dataset.output("mart")).snapshot().record

    def fetch_records(fetch_no: int, index: int) -> DataFrame:
        mart.fetch_slice(
            spark, dataset.output("mart"), index, dataset.output(f"fetch-{fetch_no}")
        )
        records_df = read_json_records(
            spark, dataset.output(f"fetch-{fetch_no}"), record_schema
        )
        nutrients = to_double_array(
            records_df, get_nutrient_columns(records_df.columns)
        ).alias("nutrients")
        request_columns = F.lit(fetch_no).alias("fetch_no"), F.lit(index).alias(
            SLICE_INDEX
        )
        return records_df.select(*request_columns, KEY, nutrients)

    requests = enumerate(FETCHED_INDEXES, start=1)
    return reduce(
        DataFrame.union,
        (fetch_records(fetch_no, index) for fetch_no, index in requests),
    )


def slice_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product count and byte size per slice, to help tune the number of slices."""
    return slice_sizes(Dataset(spark, data_dir).clean_products())


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched record's feature vector for the compact model, or its invalid input."""
    dataset = Dataset(spark, data_dir)
    fetches_df = dataset.feed("slice_payloads", SLICE_FEED_SCHEMA)
    records_df = fetches.decode_fetches(fetches_df, dataset.models["compact"].inputs)
    return records_df.filter("position IS NOT NULL").select(
        "payload_id", "position", "features", "bad_input"
    )


def slice_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scoring run for missing or overlapping slices and report where to resume."""
    return fetches.audit_deliveries(
        Dataset(spark, data_dir).feed("slice_payloads", SLICE_FEED_SCHEMA)
    )


def posted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels from all accepted uploads, parsed with the prediction schema."""
    uploads_df = Dataset(spark, data_dir).feed("prediction_posts", POST_FEED_SCHEMA)
    return (
        posts.accepted_predictions(posts.decode_posts(uploads_df))
        .drop("received_at")
        .distinct()
    )


def store_posted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid uploads into the label store and return its contents."""
    dataset = Dataset(spark, data_dir)
    store_path = dataset.label_store()
    uploads_path = dataset.location("prediction_posts")
    predictions.store_posts(
        spark, uploads_path, store_path, dataset.output("quarantine")
    )
    return read_labels(spark, store_path)


def prediction_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label upload's validation status, with error details for rejected uploads."""
    return posts.audit_posts(
        Dataset(spark, data_dir).feed("prediction_posts", POST_FEED_SCHEMA)
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store's change log by replaying the uploads in order."""
    dataset = Dataset(spark, data_dir)
    uploads_df = dataset.feed("prediction_posts", POST_FEED_SCHEMA)
    return posts.build_change_log(uploads_df, dataset.table("products_clusters"))


def export_label_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored labels in key order and return the written JSON payloads."""
    dataset = Dataset(spark, data_dir)
    predictions.export_payloads(
        spark, dataset.location("products_clusters"), dataset.output("payloads")
    )
    return predictions.read_payloads(spark, dataset.output("payloads"))
