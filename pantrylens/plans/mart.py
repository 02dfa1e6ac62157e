"""Jobs that clean the raw collection and publish the result for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import SLICE_COUNT, get_nutrient_columns
from pantrylens.operators.cleaning import (
    clean,
    compute_median_rules,
    select_by_suffix,
    widen_rule_bounds,
)
from pantrylens.plans.reporting import Report, report
from pantrylens.sources.collections import read_collection
from pantrylens.sources.delimited import write_tsv
from pantrylens.sources.mart import Mart
from pantrylens.sources.rules import read_optional_rules, write_rules
from pantrylens.sources.store import StoredTable
from pantrylens.sources.tables import write_and_count


def publish_mart(
    spark: SparkSession,
    collection: str,
    mart: str,
    slices: int = SLICE_COUNT,
    rules: str | None = None,
) -> Report:
    """Clean the full collection and publish it as disjoint slices of JSON records.

    Args:
        collection: Location of the raw product collection.
        mart: Directory of the snapshot. Any existing snapshot is replaced.
        slices: Number of slices.
        rules: Table of bounds and replacement values per nutrient, used instead of medians.
    """
    raw_df = read_collection(spark, collection)
    rows_read = raw_df.count()
    rows_published = Mart(spark, mart).publish(
        _clean_nutrients(raw_df, rules), rows_read, slices
    )
    return report(
        "mart", rows_read=rows_read, rows_published=rows_published, slices=slices
    )


def fetch_slice(spark: SparkSession, mart: str, index: int, records: str) -> Report:
    """Export one slice of the published mart as JSON records, without scanning other slices.

    Args:
        mart: Directory of the snapshot.
        index: Slice index. An index that is not in the snapshot produces no records.
        records: Output directory for the JSON Lines files. Must not already exist.
    """
    slice_df = Mart(spark, mart).snapshot().fetch([index])
    record_count = write_and_count(slice_df, lambda writer: writer.json(records))
    return report("fetch", slice_index=index, records=record_count)


def write_clean_table(
    spark: SparkSession, collection: str, features: str, rules: str | None = None
) -> Report:
    """Clean the full collection and write the key and nutrient columns of every usable product.

    Args:
        collection: Location of the raw product collection.
        features: Output directory for the cleaned table. Any existing table is overwritten.
        rules: Table of bounds and replacement values per nutrient, used instead of medians.
    """
    cleaned_df = _clean_nutrients(read_collection(spark, collection), rules)
    return report("clean", rows_kept=StoredTable(spark, features).replace(cleaned_df))


def write_training_files(
    spark: SparkSession, collection: str, training_files: str, rules: str | None = None
) -> Report:
    """Clean the full collection and write it as TSV files for model training.

    Args:
        collection: Location of the raw product collection.
        training_files: Output directory. Must not already exist.
        rules: Table of bounds and replacement values per nutrient, used instead of medians.
    """
    cleaned_df = _clean_nutrients(read_collection(spark, collection), rules)
    return report("training files", rows_kept=write_tsv(cleaned_df, training_files))


def freeze_rules(
    spark: SparkSession, collection: str, rules: str, widen: bool = False
) -> Report:
    """Save the collection's medians as rules so that streaming and batch jobs clean consistently.

    Args:
        collection: Location of the raw product collection.
        rules: Output directory for the rules table. Any existing table is overwritten.
        widen: Widen each nutrient's bounds where needed to cover its 1st to 99th percentiles.
    """
    raw_df = read_collection(spark, collection)
    cleaning_rules = compute_median_rules(raw_df, get_nutrient_columns(raw_df.columns))
    if widen:
        cleaning_rules = widen_rule_bounds(raw_df, cleaning_rules)
    return report("rules", nutrients=write_rules(spark, cleaning_rules, rules))


def _clean_nutrients(raw_df: DataFrame, rules: str | None) -> DataFrame:
    return clean(
        select_by_suffix(raw_df), read_optional_rules(raw_df.sparkSession, rules)
    )
