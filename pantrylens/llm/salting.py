"""Join rows to a per-key summary, using key salting to handle skew.

Adaptive query execution only splits a skewed join that reads directly from its shuffles, and only
once partitions reach hundreds of megabytes. Salting based on row counts has neither restriction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.tables import settle, get_shuffle_partitions

# Size each salt bucket at a fraction of an average task, so bucket collisions cause little skew.
SALTS_PER_TASK = 4


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join `df` to a `summary` that has one row per `key`, with that key's row count in `count`.

    `how` is 'inner' or 'left', and `strategy` is a join hint. The result equals the unsalted join,
    without `count`. Counts only affect load balancing: a hot key's rows are hashed across several
    salts, and its summary row is replicated for each. There are fewer than `SALTS_PER_TASK` hot
    keys per shuffle partition, which bounds the broadcast size.
    """
    summary = settle(summary, "summary")
    total_rows = summary.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = (
        total_rows // (SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)) + 1
    )
    n_salts = F.greatest(F.ceil(F.col("count") / rows_per_salt), F.lit(1)).cast("int")
    hot_keys = summary.filter(n_salts > 1).select(key, n_salts.alias("salt"))

    row_salt = F.coalesce(F.pmod(F.xxhash64(*df.columns), "salt").cast("int"), F.lit(0))
    salted_df = df.join(F.broadcast(hot_keys), key, "left").withColumn("salt", row_salt)
    salted_summary = summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("count")
    return salted_df.join(salted_summary.hint(strategy), [key, "salt"], how).drop(
        "salt"
    )
