"""Ingestion jobs for full loads and incremental updates of the raw collection."""

from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import KEY
from pantrylens.operators.documents import (
    to_product_rows,
    flag_malformed_versions,
    filter_malformed_versions,
    select_newer_versions,
    prepare_for_updates,
)
from pantrylens.operators.exports import faulty_lines, with_surrogate_keys
from pantrylens.operators.merging import upsert, anti_join
from pantrylens.operators.schemas import with_inferred_types
from pantrylens.plans.reporting import Report, report
from pantrylens.sources.collections import (
    StoredCollection,
    open_collection,
    read_collection,
)
from pantrylens.sources.delimited import find_lines, process_tsv
from pantrylens.sources.files import Folder
from pantrylens.sources.store import StoredTable, open_quarantine
from pantrylens.sources.tables import (
    DOCUMENT_FEED_SCHEMA,
    read_feed,
    ensure_min_partitions,
)
from pantrylens.sources.workspace import cached, materialize


def ingest_export(
    spark: SparkSession, export: str, collection: str, infer_types: bool = True
) -> Report:
    """Load a TSV export into the raw collection, overwriting its existing contents.

    Every line, including duplicates, becomes a document with a new `_id`.

    Args:
        export: A TSV file with a header row, or a directory of such files.
        collection: Target directory or MongoDB connection string.
        infer_types: Infer each column's type from all of its values, which strips leading zeros
            from barcodes. If disabled, all columns remain strings.
    """
    target = open_collection(spark, collection)

    def write_collection(df: DataFrame) -> int:
        if infer_types:
            df = with_inferred_types(df)
        # Database targets generate their own keys.
        if isinstance(target, StoredTable):
            df = with_surrogate_keys(df, load_number=target.version().number + 1)
        return target.replace(df)

    return report("ingest", rows_read=process_tsv(spark, export, write_collection))


def audit_export(spark: SparkSession, export: str, quarantine: str) -> Report:
    """Quarantine export lines that ingestion would skip, pad, truncate or leave partly unusable.

    Args:
        export: TSV files, or a Parquet table of their lines (file_name, line_no, line).
        quarantine: Output table for malformed lines, with their raw text and failure reason.
    """
    if Folder(spark, export).has_suffix(".parquet"):
        malformed_df = faulty_lines(ensure_min_partitions(spark.read.parquet(export)))
    else:
        malformed_df = find_lines(spark, export, faulty_lines)
    malformed_count = StoredTable(spark, quarantine).replace(
        malformed_df.filter("line_no != 0")
    )
    return report("audit", faulty_lines=malformed_count)


def apply_updates(
    spark: SparkSession,
    documents: str,
    collection: str,
    quarantine: str,
    start_from: str | None = None,
) -> Report:
    """Upsert new and updated product documents into the raw collection, replacing entire records.

    The collection tracks each product's version, so updates are idempotent and order-independent.
    A full write happens only on the initial load, or to widen nutrient columns that were ingested
    as integers. All other runs are incremental and write only newer documents.

    Args:
        documents: Location of the document version feed.
        collection: Directory of the collection.
        quarantine: Output table for malformed documents.
        start_from: Products to initialize the collection with, if it does not exist yet.
    """
    target = StoredCollection(spark, collection)
    base_version = target.version() if start_from else target.written_version()
    products_df = (
        target.read(base_version)
        if base_version.number
        else read_collection(spark, start_from)
    )
    with cached(
        flag_malformed_versions(read_feed(spark, documents, DOCUMENT_FEED_SCHEMA))
    ) as flagged_df:
        quarantined_count = _quarantine_versions(
            filter_malformed_versions(flagged_df), quarantine
        )
        newer_df = materialize(
            select_newer_versions(products_df, flagged_df), "updates"
        )
    prepared_df = prepare_for_updates(products_df)
    written_count = 0
    changes_df = to_product_rows(newer_df, prepared_df)
    if not base_version.number or not set(products_df.dtypes) <= set(
        prepared_df.dtypes
    ):
        written_count = target.replace(
            upsert(prepared_df, changes_df, KEY), base=base_version
        )
    elif not newer_df.isEmpty():
        written_count = target.append(changes_df, base=base_version)
    return report(
        "updates", products_written=written_count, malformed_documents=quarantined_count
    )


def _quarantine_versions(malformed_df: DataFrame, location: str) -> int:
    """Append the versions that are not already quarantined and return the number added."""
    quarantine = open_quarantine(malformed_df.sparkSession, location, ["update_id"])
    if not quarantine.exists():
        return quarantine.append(malformed_df)
    new_df = anti_join(malformed_df, quarantine.read(), "update_id")
    return 0 if new_df.isEmpty() else quarantine.append(new_df)
