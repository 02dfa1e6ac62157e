"""Deduplicate, aggregate, join and upsert tables by key.

Per-key reductions use aggregates rather than windows, so rows are combined map-side before the
shuffle and a skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.sql import quoted, select_columns

MAX_BROADCAST_BYTES = 64 * 2**20

# Overhead per entry in a broadcast hash table, excluding the key itself.
BYTES_PER_ENTRY = 100


def newest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values. Nulls sort lowest.

    The columns in `summed` are instead summed over all rows for the key.
    """
    value_columns = [
        quoted(name) for name in rows.columns if name not in (*keys, *summed)
    ]
    latest = F.max_by(F.expr(f"struct({', '.join(value_columns)})"), F.struct(*order))
    sums = [F.sum(name).alias(name) for name in summed]
    aggregated = rows.groupBy(*keys).agg(latest.alias("_newest"), *sums)
    return select_columns(aggregated.select(*keys, "_newest.*", *summed), rows.columns)


def sum_per_key(
    rows: DataFrame, keys: Sequence[str], summed: Sequence[str]
) -> DataFrame:
    """Group by `keys` and sum the columns in `summed`."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in summed))


def shuffle_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join between two tables that both grow with the catalogue.

    Spark estimates two columns of a wide file at a hundredth of its size, even if one of them
    holds most of the text, and would otherwise choose a broadcast join based on that estimate.
    """
    return left.join(right.hint("merge"), key, how)


def try_broadcast_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Measure the keys of `rows` and return them with a broadcast hint, or None if too large."""
    key_bytes = F.octet_length(F.col(key).cast("string")) + BYTES_PER_ENTRY
    total_bytes = rows.agg(F.sum(key_bytes)).first()[0] or 0
    return F.broadcast(rows.select(key)) if total_bytes <= MAX_BROADCAST_BYTES else None


def semi_join(table: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `other`. Shuffles only if its keys are too large to broadcast."""
    return _filter_by_keys(table, other, key, "left_semi")


def anti_join(table: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is in `other`. Shuffles only if its keys are too large to broadcast."""
    return _filter_by_keys(table, other, key, "left_anti")


def upsert(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace entire rows by key and insert rows with new keys. `changes` must have unique keys."""
    return anti_join(table, changes, key).unionByName(changes)


def _filter_by_keys(
    table: DataFrame, other: DataFrame, key: str, how: str
) -> DataFrame:
    if (broadcast_keys := try_broadcast_keys(other, key)) is not None:
        return table.join(broadcast_keys, key, how)
    return shuffle_join(table, other.select(key), key, how)
