"""Compare two cluster assignments of the same rows using their contingency table."""

from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY
from pantrylens.clustering.model import ClusterModel
from pantrylens.clustering.scoring import predict_cluster, model_inputs
from pantrylens.operators.cleaning import Rules, drop_empty_rows, build_repaired_vector
from pantrylens.operators.merging import shuffle_join
from pantrylens.sources.tables import create_local_dataframe


def count_label_transitions(df: DataFrame, before: Column, after: Column) -> DataFrame:
    """Count the rows for each (before, after) pair of labels. Both columns must be named.

    Returns the count as `n_rows`, and its fraction of all rows with that `before` label as `share`.
    """
    labels_df = df.select(before, after)
    counts_df = labels_df.groupBy(*labels_df.columns).agg(F.count("*").alias("n_rows"))
    group_size = F.sum("n_rows").over(Window.partitionBy(labels_df.columns[0]))
    return counts_df.withColumn("share", F.col("n_rows") / group_size)


def compute_migration_matrix(
    df: DataFrame, current: ClusterModel, candidate: ClusterModel
) -> DataFrame:
    """Count label transitions from `current_cluster` to `candidate_cluster`."""
    return count_label_transitions(
        df,
        predict_cluster(current, model_inputs(df, current)).alias("current_cluster"),
        predict_cluster(candidate, model_inputs(df, candidate)).alias(
            "candidate_cluster"
        ),
    )


def compare_cleaning_rules(
    raw_df: DataFrame, model: ClusterModel, current_rules: Rules, proposed_rules: Rules
) -> DataFrame:
    """Count transitions from `present_cluster` to `proposed_cluster` under new cleaning rules."""
    non_empty_df = drop_empty_rows(raw_df, list(current_rules))
    before, after = (
        predict_cluster(model, build_repaired_vector(non_empty_df, rules, model.inputs))
        for rules in (current_rules, proposed_rules)
    )
    return count_label_transitions(
        non_empty_df, before.alias("present_cluster"), after.alias("proposed_cluster")
    )


def compare_stored_labels(stored_df: DataFrame, predicted_df: DataFrame) -> DataFrame:
    """Count transitions from `stored_cluster` to `model_cluster` for products in both inputs."""
    joined_df = shuffle_join(
        stored_df.withColumnRenamed("cluster", "stored_cluster"), predicted_df, KEY
    )
    return count_label_transitions(
        joined_df, F.col("stored_cluster"), F.col("cluster").alias("model_cluster")
    )


def compute_adjusted_rand_index(
    df: DataFrame, models: Mapping[str, ClusterModel]
) -> DataFrame:
    """Return the adjusted Rand index of each model pair as (model_a, model_b, adjusted_rand).

    The index is 1 for identical clusterings, regardless of label numbering, and near 0 for chance
    agreement. Row pairs are counted from group sizes and never materialized.
    """
    pair_columns = ["model_a", "model_b"]

    def count_matching_pairs(*label_columns: str) -> Column:
        """Return a cell's contribution to the count of ordered row pairs with equal labels.

        Uses decimals because the count can overflow 64 bits.
        """
        group_size = F.sum("n").over(Window.partitionBy(*pair_columns, *label_columns))
        return F.col("n").cast("decimal(18, 0)") * (group_size - 1).cast(
            "decimal(18, 0)"
        )

    pair_counts_df = _build_contingency_table(df, models).select(
        *pair_columns,
        count_matching_pairs("a", "b").alias("both"),
        count_matching_pairs("a").alias("in_a"),
        count_matching_pairs("b").alias("in_b"),
        count_matching_pairs().alias("total"),
    )
    both, in_a, in_b, total = (
        F.sum(name) for name in ("both", "in_a", "in_b", "total")
    )
    expected = in_a.cast("double") * in_b.cast("double") / total.cast("double")
    ari = (both.cast("double") - expected) / (
        (in_a + in_b).cast("double") / 2 - expected
    )
    is_trivial = (in_a == in_b) & ((in_a == 0) | (in_a == total))
    return pair_counts_df.groupBy(*pair_columns).agg(
        F.when(is_trivial, 1.0).otherwise(ari).alias("adjusted_rand")
    )


def match_cluster_labels(
    new_labels_df: DataFrame, stored_df: DataFrame, k: int
) -> list[int]:
    """Map the `k` new clusters to ids so that the most products keep their stored label."""
    in_range_df = stored_df.filter(
        F.col("cluster").between(0, k - 1)
    ).withColumnRenamed("cluster", "old")
    counts_df = (
        shuffle_join(new_labels_df, in_range_df, KEY).groupBy("cluster", "old").count()
    )
    overlap = np.zeros((k, k))
    for new_label, old_label, count in counts_df.collect():
        overlap[new_label, old_label] = count
    return solve_linear_assignment(overlap)


def solve_linear_assignment(gains: np.ndarray) -> list[int]:
    """Assign a distinct column to each row of a square matrix, maximizing the total gain.

    Uses successive shortest paths: rows are added one at a time, each along the highest-gain
    augmenting path that ends in an unassigned column.
    """
    size = len(gains)
    assigned_rows = np.full(size, -1)
    for row in range(size):
        best_gains = gains[row].astype(np.float64)
        predecessors = np.full(size, -1)
        queue = list(np.flatnonzero(assigned_rows >= 0))
        while queue:
            column = queue.pop(0)
            path_gains = (
                best_gains[column]
                + gains[assigned_rows[column]]
                - gains[assigned_rows[column], column]
            )
            for next_column in np.flatnonzero(path_gains > best_gains):
                best_gains[next_column], predecessors[next_column] = (
                    path_gains[next_column],
                    column,
                )
                if assigned_rows[next_column] >= 0 and next_column not in queue:
                    queue.append(next_column)
        column = np.where(assigned_rows < 0, best_gains, -np.inf).argmax()
        while predecessors[column] >= 0:
            assigned_rows[column] = assigned_rows[predecessors[column]]
            column = predecessors[column]
        assigned_rows[column] = row
    return assigned_rows.argsort().tolist()


def _build_contingency_table(
    df: DataFrame, models: Mapping[str, ClusterModel]
) -> DataFrame:
    """Count the rows labelled (a, b) by each pair of models, as (model_a, model_b, a, b, n)."""
    names = sorted(models)
    if len(names) < 2:
        raise ValueError("agreement needs two or more models")
    labels = [
        predict_cluster(models[name], model_inputs(df, models[name])) for name in names
    ]
    counts_df = df.select(F.array(*labels).alias("labels")).groupBy("labels").count()
    # A zero-count placeholder row keeps every model pair in the result when the input is empty.
    placeholder_df = create_local_dataframe(
        df.sparkSession, [([0] * len(names), 0)], "labels array<int>, n bigint"
    )
    comparisons = [
        F.struct(
            F.lit(names[a]).alias("model_a"),
            F.lit(names[b]).alias("model_b"),
            F.col("labels")[a].alias("a"),
            F.col("labels")[b].alias("b"),
        )
        for a, b in combinations(range(len(names)), 2)
    ]
    return (
        counts_df.union(placeholder_df)
        .select(F.inline(F.array(*comparisons)), "count")
        .repartition("model_a", "model_b")
        .groupBy("model_a", "model_b", "a", "b")
        .agg(F.sum("count").alias("n"))
    )
