"""Hash-partition DataFrames into slices and batch rows into JSON arrays of bounded length."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY, SLICE_COUNT
from pantrylens.operators.ordering import with_row_number

SLICE_INDEX = "slice_index"
RECORDS_PER_PAGE = 250
RECORDS_PER_TASK = 500_000
LABELS_PER_PAYLOAD = 1000


def slice_index(key: str = KEY, slices: int = SLICE_COUNT) -> Column:
    """Return a row's slice index. It hashes only the key, so it is stable across snapshots."""
    if slices < 1:
        raise ValueError("there must be at least one slice")
    return F.pmod(F.xxhash64(key), F.lit(slices)).cast("int").alias(SLICE_INDEX)


def assign_slices(
    df: DataFrame, slices: int = SLICE_COUNT, key: str = KEY
) -> DataFrame:
    """Assign each row to one of `slices` disjoint, similarly sized slices, without a shuffle."""
    return df.select("*", slice_index(key, slices))


def slice_sizes(df: DataFrame, slices: int = SLICE_COUNT, key: str = KEY) -> DataFrame:
    """Return one row (slice_index, n_products, json_bytes) per non-empty slice.

    `json_bytes` is the size of the slice when serialized as a single JSON array.
    """
    record_sizes_df = df.select(
        key, F.octet_length(F.to_json(F.struct("*"))).alias("bytes")
    )
    return (
        assign_slices(record_sizes_df, slices, key)
        .groupBy(SLICE_INDEX)
        .agg(
            F.count("*").alias("n_products"),
            F.expr("sum(bytes + 1) + 1").alias("json_bytes"),
        )
    )


def paginate_slices(
    df: DataFrame,
    max_rows: int,
    slices: int = SLICE_COUNT,
    key: str = KEY,
    page_size: int = RECORDS_PER_PAGE,
) -> DataFrame:
    """Group rows into pages (slice_index, records) of about `page_size` records each.

    Rows are assigned to pages by hashing the unique key. The page count scales with `max_rows`,
    an upper bound on the row count, so page size does not grow with the input.
    """
    pages_per_slice = max(1, math.ceil(max_rows / (slices * page_size)))
    page = F.pmod(F.xxhash64(key), F.lit(slices * pages_per_slice))
    records_df = df.select(
        slice_index(key, slices), page.alias("page"), F.struct("*").alias("row")
    )
    # Shuffled rows are much smaller than their JSON output, so Spark would use too few partitions.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, max_rows // RECORDS_PER_TASK
    )
    return (
        records_df.repartition(num_partitions, SLICE_INDEX, "page")
        .groupBy(SLICE_INDEX, "page")
        .agg(F.collect_list("row").alias("records"))
        .drop("page")
    )


def build_label_payloads(
    labels_df: DataFrame, batch_size: int = LABELS_PER_PAYLOAD
) -> DataFrame:
    """Batch labels in key order into rows (payload_no, labels).

    Each payload contains `batch_size` labels, except the last, which may contain fewer.
    """
    if batch_size < 1:
        raise ValueError("a payload must hold at least one label")
    numbered_df = with_row_number(labels_df.select(KEY, "cluster"), [KEY], "number")
    return numbered_df.groupBy(
        F.expr(f"number div {batch_size}").alias("payload_no")
    ).agg(F.sort_array(F.collect_list(F.struct(KEY, "cluster"))).alias("labels"))
