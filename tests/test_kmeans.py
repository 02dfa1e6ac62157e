"""Tests for k-means training."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from pantrylens.clustering import kmeans, labelling
from pantrylens.clustering.geometry import assign_clusters, squared_distances
from pantrylens.clustering.kmeans import Trial
from pantrylens.clustering.seeding import Sketch
from pantrylens.clustering.selection import holdout_costs, sweep_cluster_counts
from pantrylens.clustering.training_set import scaled_by, standardized
from pantrylens.functions import vectors
from tests import brute_force as plain
from tests.support import make_model, matrix_table


def make_blobs(sizes, seed=0):
    """Return well-separated clusters of 3D points and each point's ground-truth label."""
    true_labels = np.repeat(np.arange(len(sizes)), sizes)
    centres = 100.0 * (np.outer(true_labels, [1, 2, 3]) % 5)
    return centres + np.random.default_rng(seed).normal(size=centres.shape), true_labels


def test_sweep_selects_true_k_and_recovers_clusters(spark):
    values, true_labels = make_blobs([1500, 600, 200, 100, 40])
    with standardized(*matrix_table(spark, values)) as training:
        selection = sweep_cluster_counts(training, range(2, 8))
    assert selection.best.k == 5
    model = selection.best_model
    predicted_labels = assign_clusters(model.scaler.standardize(values), model.centres)
    assert len(set(zip(true_labels, predicted_labels, strict=True))) == 5
    costs = [point.wssse for point in sorted(selection.curves(spark).collect())]
    assert costs[:4] == sorted(costs[:4], reverse=True)


def test_elbow_method_selects_true_k(spark):
    with standardized(*matrix_table(spark, make_blobs([100, 100, 100])[0])) as training:
        assert sweep_cluster_counts(training, range(1, 7)).elbow.k == 3


def test_single_oversized_partition_is_repartitioned(spark):
    df = spark.range(0, 100_000, numPartitions=1)
    with standardized(df, ["id"]) as training:
        assert (
            training.blocks.partitions > 1 or spark.sparkContext.defaultParallelism <= 2
        )
        assert training.scaler.means == pytest.approx([49_999.5])


def test_fit_is_unchanged_after_cache_eviction(spark):
    df, features = matrix_table(spark, make_blobs([300, 200, 100])[0])
    with standardized(df.repartition(5), features) as training:
        expected = kmeans.fit(training, k=3).model.to_record()
        jsc = spark.sparkContext._jsc
        assert jsc.getPersistentRDDs()
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        assert kmeans.fit(training, k=3).model.to_record() == expected


def test_holdout_cost_drops_sharply_at_true_k(spark):
    df, features = matrix_table(spark, make_blobs([300, 200, 100])[0])
    k2_result, k3_result = sorted(
        holdout_costs(df, features, "row_id", [2, 3]).collect()
    )
    assert k3_result.n_train + k3_result.n_holdout == 600
    assert 80 < k3_result.n_holdout < 160
    assert k3_result.holdout_cost == pytest.approx(k3_result.train_cost, rel=0.3)
    assert k3_result.holdout_cost < k2_result.holdout_cost / 100


def test_fit_is_bitwise_identical_across_row_order_and_partitioning(spark, monkeypatch):
    rng = np.random.default_rng(1)
    values = rng.lognormal(sigma=2, size=(3000, 12)) * (rng.random((3000, 12)) < 0.4)
    values[:1000] = values[0]
    df, features = matrix_table(spark, values)

    def fit_and_serialize(input_df, trials):
        with standardized(input_df, features) as training:
            return kmeans.fit_many(training, trials, max_iterations=4)[
                Trial()
            ].model.to_record()

    expected = fit_and_serialize(df.coalesce(1), [Trial()])
    monkeypatch.setattr(vectors, "FEW_TASKS", 0)
    assert (
        fit_and_serialize(df.orderBy(F.rand(7)).repartition(7), [Trial(3, 9), Trial()])
        == expected
    )


def test_scaler_is_accurate_for_tiny_large_offset_and_constant_columns(spark):
    noise = np.random.default_rng(2).random((200, 1))
    values = np.hstack(
        [1e-9 * noise, 1e6 + noise, np.full((200, 1), 0.1), -1e3 * (noise > 0.99)]
    )
    with standardized(*matrix_table(spark, values)) as training:
        assert_allclose(
            [training.scaler.means, training.scaler.stds],
            plain.moments(values),
            rtol=1e-12,
        )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_each_distinct_vector_gets_own_cluster_in_skewed_data(spark, distinct):
    values = [[0, 7]] * 2000 + [[1e-3 * number, 7] for number in range(1, distinct)]
    with standardized(*matrix_table(spark, values)) as training:
        fit = kmeans.fit(training, k=5)
    assert sorted(fit.clusters.sizes) == [1] * (distinct - 1) + [2000]
    assert fit.clusters.wssse == 0


def test_initially_empty_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        Sketch, "starting_centres", lambda *_: np.array([[0.0] * 3, [99.0] * 3])
    )
    with standardized(*matrix_table(spark, make_blobs([30, 20])[0])) as training:
        assert sorted(kmeans.fit(training, k=2).clusters.sizes) == [20, 30]


@pytest.mark.parametrize("value", ["NULL", "'NaN'", "'-Infinity'", "'traces'"])
def test_invalid_values_raise_error_with_column_name(spark, value):
    df = spark.sql(f"SELECT * FROM VALUES (1, '1'), (2, {value}) AS t(fine, spoilt)")
    with pytest.raises(ValueError, match="values: spoilt$"), standardized(
        df, df.columns
    ):
        pass


def test_empty_training_set_raises_and_releases_cache(spark):
    df, features = matrix_table(spark, [[1.0]])
    with pytest.raises(ValueError, match="no rows"), standardized(
        df.limit(0), features
    ):
        pass
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_warm_start_preserves_cluster_ids_and_unused_centres(spark):
    df, features = matrix_table(spark, [[0], [2], [4], [10], [12]])
    initial_model = make_model(features, [[5], [-50], [1]])
    with scaled_by(df, initial_model.scaler) as training:
        fit = kmeans.fit_from_centres(training, initial_model.centres)
        steps = list(kmeans.trace_iterations(training, initial_model.centres))
    assert_array_equal(fit.model.centres, [[11], [-50], [2]])
    assert (fit.iterations, list(fit.clusters.sizes)) == (3, [2, 0, 3])
    assert_allclose(steps, [(1, 77, 5, 1), (2, 11 + 116 / 9, 1, 1), (3, 10, 0, 1)])


def test_empty_sample_falls_back_to_fitting_one_row(spark):
    df, features = matrix_table(spark, [[1], [2], [5]])
    rows = labelling.labels_from_sample(df, features, "row_id", fraction=1e-9).collect()
    assert sum(row.in_sample for row in rows) == 1
    assert all(
        (row.sq_distance == 0) == row.in_sample and row.cluster == 0 for row in rows
    )


def test_assign_clusters_resolves_near_ties_exactly():
    rng = np.random.default_rng(3)
    centres = 1e6 + rng.integers(0, 3, (9, 4)).astype(float)
    centres[5] = centres[2]
    points = 1e6 + rng.integers(0, 5, (500, 4)) / 2 + rng.choice([0, 1e-7], (500, 4))
    assert_array_equal(
        assign_clusters(points, centres),
        squared_distances(points, centres).argmin(axis=1),
    )
