"""Tests that salted joins match regular joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from pantrylens.llm.salting import salted_join
from tests.support import collect_sorted_rows, settings

NUM_ROWS = 6000
FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with one hot key on a third of the rows and some null keys."""
    join_key = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 != 1 THEN id DIV 4 END"
    )
    return spark.range(NUM_ROWS).select(join_key.alias("key"), "id")


def aggregate_by_key(df):
    return df.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("count")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_regular_join_regardless_of_key_counts(rows, how):
    summary_df = aggregate_by_key(rows).filter("key % 5 != 0")
    expected = collect_sorted_rows(
        rows.join(summary_df, "key", how).select("id", "key", "first")
    )
    for lookup_df in summary_df, summary_df.withColumn(
        "count", F.expr("IF(key = 7, 1000, 0)")
    ):
        assert (
            collect_sorted_rows(
                salted_join(rows, lookup_df, "key", how).select("id", "key", "first")
            )
            == expected
        )


def test_spreads_hot_key_across_partitions(spark, rows):
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = salted_join(rows, aggregate_by_key(rows), "key")
        partition_counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 10


def test_handles_empty_lookup_table(rows):
    empty_df = aggregate_by_key(rows.limit(0))
    assert salted_join(rows, empty_df, "key").count() == 0
    assert salted_join(rows, empty_df, "key", "left").count() == NUM_ROWS
