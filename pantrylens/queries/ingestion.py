"""Queries over exports, product documents and text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY, NUTRIENTS, get_nutrient_columns
from pantrylens.functions.numbers import amount, count_numeric_values, parse_integer
from pantrylens.functions.sql import count_non_null
from pantrylens.operators import documents, schemas, words
from pantrylens.operators.cleaning import select_from_position
from pantrylens.plans import ingest
from pantrylens.queries.dataset import Dataset, empty_result_on_empty_input
from pantrylens.sources.collections import read_collection
from pantrylens.sources.delimited import read_lines, read_tsv
from pantrylens.sources.tables import DOCUMENT_FEED_SCHEMA


@empty_result_on_empty_input(
    "_id string, product_name string, brands string, created_t bigint, fat_100g double, "
    "n_filled int"
)
def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports and return the stored documents with their non-null column counts."""
    dataset = Dataset(spark, data_dir)
    ingest.ingest_export(spark, dataset.export_files(), dataset.output("collection"))
    products_df = read_collection(spark, dataset.output("collection"))
    return products_df.select(
        KEY,
        F.col("product_name").cast("string"),
        F.col("brands").cast("string"),
        parse_integer(F.col("created_t")).alias("created_t"),
        amount(F.col("fat_100g")).alias("fat_100g"),
        count_non_null(products_df.columns[1:]).alias("n_filled"),
    )


@empty_result_on_empty_input(
    "position int, column_name string, n_filled bigint, inferred_type string"
)
def export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, non-null count and inferred type of each export column."""
    return schemas.infer_types(read_tsv(spark, Dataset(spark, data_dir).export_files()))


@empty_result_on_empty_input(", ".join(f"{name} string" for name in NUTRIENTS))
def export_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nutrient columns of the exports by position and infer their types."""
    export_df = read_tsv(spark, Dataset(spark, data_dir).export_files())
    return schemas.with_inferred_types(select_from_position(export_df))


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed export lines: blank, wrong field count or invalid numbers."""
    dataset = Dataset(spark, data_dir)
    ingest.audit_export(
        spark, dataset.location("export_lines"), dataset.output("quarantine")
    )
    return read_collection(spark, dataset.output("quarantine")).select(
        "line_id", "file_name", "line_no", "problem", "n_fields", "n_bad_numbers"
    )


def collection_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-level field of the product documents, with its frequency and JSON type."""
    return documents.infer_fields(
        Dataset(spark, data_dir).feed("product_docs", DOCUMENT_FEED_SCHEMA)
    )


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all nutrients, including unknown ones, from each product's latest document."""
    return documents.extract_latest_nutrients(
        Dataset(spark, data_dir).feed("product_docs", DOCUMENT_FEED_SCHEMA)
    )


def apply_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product documents into the raw collection, and summarize each stored product."""
    dataset = Dataset(spark, data_dir)
    ingest.apply_updates(
        spark,
        dataset.location("product_docs"),
        dataset.output("collection"),
        dataset.output("quarantine"),
        start_from=dataset.location("products_raw"),
    )
    products_df = read_collection(spark, dataset.output("collection"))
    return products_df.select(
        KEY,
        "update_id",
        "product_name",
        "brands",
        amount(F.col("fat_100g")).alias("fat_100g"),
        count_numeric_values(
            products_df, get_nutrient_columns(products_df.columns)
        ).alias("n_nutrients"),
    )


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the text files on whitespace, returning one row per word occurrence."""
    return words.tokenize(read_lines(spark, Dataset(spark, data_dir).text_files()))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each whitespace-separated word in the text files."""
    return words.count_words(read_lines(spark, Dataset(spark, data_dir).text_files()))
