"""Read and write cleaning rules as a table with one row per nutrient."""

from pyspark.sql import SparkSession

from pantrylens.operators.cleaning import RepairRule, Rules
from pantrylens.sources.collections import read_collection
from pantrylens.sources.store import StoredTable
from pantrylens.sources.tables import create_local_dataframe

RULE_SCHEMA = (
    "feature string, lower_bound double, upper_bound double, replacement double"
)


def read_rules(spark: SparkSession, location: str, own_bounds: bool = False) -> Rules:
    """Read cleaning rules from a table, sorted by nutrient name.

    The default bounds apply unless `own_bounds` is set, because scoring data should be cleaned
    the same way as the model's training data.
    """
    rules = {}
    for row in sorted(
        read_collection(spark, location).collect(), key=lambda row: row.feature
    ):
        if row.feature in rules:
            raise ValueError(f"there are several rules for {row.feature}")
        bounds = (row.lower_bound, row.upper_bound) if own_bounds else ()
        rules[row.feature] = RepairRule(row.replacement, *bounds)
    if not rules:
        raise ValueError(f"{location} holds no rules")
    return rules


def read_optional_rules(spark: SparkSession, location: str | None) -> Rules | None:
    """Read a batch job's rules with per-rule bounds, if given. None means impute with medians."""
    return read_rules(spark, location, own_bounds=True) if location else None


def write_rules(spark: SparkSession, rules: Rules, location: str) -> int:
    """Overwrite the stored rules and return the number written."""
    rows = [
        (name, rule.lower, rule.upper, rule.replacement) for name, rule in rules.items()
    ]
    return StoredTable(spark, location).replace(
        create_local_dataframe(spark, rows, RULE_SCHEMA)
    )
