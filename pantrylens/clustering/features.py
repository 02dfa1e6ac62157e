"""Assemble and standardize feature vectors as DataFrame columns."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.clustering.model import Scaler, require_valid_features
from pantrylens.errors import EmptyInputError
from pantrylens.functions.numbers import mark_assembled, to_double_array, doubles_sql
from pantrylens.functions.sql import (
    double_literal,
    evaluate_once,
    lookup,
    rewrite_columns,
)
from pantrylens.functions.vectors import collect_sums, sum_vectors_per_partition
from pantrylens.operators.cells import feature_cells
from pantrylens.operators.moments import cell_moments
from pantrylens.sources.tables import create_local_dataframe


def assemble_features(
    df: DataFrame, features: Sequence[str], output_column: str = "features"
) -> DataFrame:
    """Add the features as one array of doubles. A null, NaN or unparsable value fails the job."""

    def validate_vector(vector: Column) -> Column:
        is_missing = F.transform(vector, lambda value: value.isNull() | F.isnan(value))
        invalid_feature = lookup(
            features, F.array_position(is_missing, True).cast("int") - 1, "string"
        )
        error = F.raise_error(
            F.concat(F.lit("no number in the feature "), invalid_feature)
        )
        return F.when(invalid_feature.isNull(), vector).otherwise(error)

    return df.select(
        "*",
        mark_assembled(
            evaluate_once(to_double_array(df, features), validate_vector),
            features,
            output_column,
        ),
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler with each feature's mean and sample standard deviation in a single pass."""
    n_rows, scaler = _count_and_fit(df, features)
    if n_rows == 0:
        raise EmptyInputError("there are no rows to fit a scaler on")
    return scaler


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each scaler input column with (value - mean) / std, or with 0 if its std is 0."""
    value_exprs = doubles_sql(df, scaler.inputs)
    z_score_exprs = {
        name: (
            f"({value_exprs[name]} - {double_literal(mean)}) / {double_literal(std)}"
            if std
            else "0D"
        )
        for name, mean, std in zip(
            scaler.inputs, scaler.means, scaler.stds, strict=True
        )
    }
    return rewrite_columns(df, z_score_exprs)


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return Pearson correlations as rows (feature_a, feature_b, correlation), with a before b.

    The first pass fits a scaler, and the second sums the z-score cross products with one matrix
    multiplication per block. The correlation is null for a constant feature or fewer than two rows.
    """
    width = len(features)
    n_rows, scaler = _count_and_fit(df, features)

    def compute_products_and_sums(values: np.ndarray) -> np.ndarray:
        z_scores = scaler.standardize(values)
        return np.vstack([z_scores.T @ z_scores, z_scores.sum(axis=0)])

    partial_sums = sum_vectors_per_partition(
        df, to_double_array(df, features), width, compute_products_and_sums
    )
    totals = collect_sums(partial_sums, (width + 1, width))
    # Correct for rounding error in the means, which leaves the z-score sums slightly off 0.
    covariances = totals[:-1] - np.outer(totals[-1], totals[-1]) / max(n_rows, 1)
    norms = np.sqrt(np.diag(covariances))

    def compute_coefficient(a: int, b: int) -> float | None:
        scale = norms[a] * norms[b]
        return max(-1.0, min(1.0, covariances[a, b] / scale)) if scale > 0 else None

    pairs = [
        (features[a], features[b], compute_coefficient(a, b))
        for a, b in combinations(range(width), 2)
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return create_local_dataframe(df.sparkSession, pairs, schema)


def _count_and_fit(df: DataFrame, features: Sequence[str]) -> tuple[int, Scaler]:
    """Return the row count and fitted scaler. For empty input, all features count as constant."""
    cells_df = feature_cells(df, features).fillna({"value": float("nan")})
    moments = (
        cell_moments(cells_df, features)
        .select("position", "n", "mean", "std")
        .collect()
    )
    _, counts, means, stds = np.array(sorted(moments), dtype=np.float64).T
    require_valid_features(features, (counts > 0) & ~np.isfinite(means + stds))
    return int(counts[0]), Scaler(
        tuple(features), np.nan_to_num(means), np.nan_to_num(stds)
    )
