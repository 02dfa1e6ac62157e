"""Exploratory analysis of an export: summary statistics and cluster count selection."""

from pyspark.sql import DataFrame, SparkSession

from pantrylens.catalogue import CLUSTER_COUNTS_TO_TRY, FIRST_NUTRIENT_POSITION, SEED
from pantrylens.clustering.selection import sweep_cluster_counts
from pantrylens.clustering.training_set import standardized
from pantrylens.operators.cleaning import (
    drop_empty_rows,
    fill_missing,
    compute_median_rules,
    replace_outliers,
    select_from_position,
)
from pantrylens.operators.profiling import describe_repair
from pantrylens.plans.reporting import Report, report
from pantrylens.sources.delimited import process_tsv
from pantrylens.sources.store import StoredTable
from pantrylens.sources.workspace import materialize

STATISTICS = "statistics"
CURVES = "curves"
CLUSTERS = "clusters"


def explore_export(
    spark: SparkSession,
    export: str,
    output: str,
    first_nutrient: int = FIRST_NUTRIENT_POSITION,
    min_k: int = min(CLUSTER_COUNTS_TO_TRY),
    max_k: int = max(CLUSTER_COUNTS_TO_TRY),
    seed: int = SEED,
) -> Report:
    """Clean an export and fit a model for each k to compute the elbow and silhouette curves.

    Nutrient columns are selected by position. Rows containing only NaN are kept and zero-filled.

    Args:
        export: A TSV file with a header row, or a directory of such files.
        output: Output directory for three tables: `statistics` per column before and after outlier
            replacement, `curves` with cost and silhouette by k, and `clusters` for each k.
        first_nutrient: Zero-based index of the first nutrient column.
        min_k: Minimum number of clusters to try.
        max_k: Maximum number of clusters to try.
        seed: Random seed for centroid initialization.
    """

    def prepare_nutrients(df: DataFrame) -> DataFrame:
        nutrients_df = select_from_position(df, first_nutrient)
        non_empty_df = drop_empty_rows(
            nutrients_df, nutrients_df.columns, nan_is_missing=False
        )
        return materialize(fill_missing(non_empty_df, nutrients_df.columns), "filled")

    # Medians, statistics and training reuse this materialized table, so the TSV is parsed only once.
    filled_df = process_tsv(spark, export, prepare_nutrients)
    features = filled_df.columns
    rules = compute_median_rules(filled_df, features)
    StoredTable(spark, f"{output}/{STATISTICS}").replace(
        describe_repair(filled_df, rules)
    )
    with standardized(replace_outliers(filled_df, rules), features) as training_set:
        selection = sweep_cluster_counts(training_set, range(min_k, max_k + 1), seed)
    StoredTable(spark, f"{output}/{CURVES}").replace(selection.curves(spark))
    StoredTable(spark, f"{output}/{CLUSTERS}").replace(selection.clusters(spark))
    return report(
        "explore", k_by_silhouette=selection.best.k, k_by_elbow=selection.elbow.k
    )
