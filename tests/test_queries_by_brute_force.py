"""Check queries with no SQL equivalent against NumPy reference results on the sample tables."""

import json
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from pantrylens.clustering.kmeans import Trial, fit_many
from pantrylens.clustering.training_set import standardized
from pantrylens.functions.numbers import is_sampled
from pantrylens.queries import (
    clusters,
    deliveries,
    ingestion,
    labels,
    profiling,
    streams,
    training,
)
from tests import brute_force as plain


@pytest.fixture(scope="module")
def train(data_dir):
    """Return the feature names and values of the training table, sorted by `row_id`."""
    return plain.nutrient_matrix(
        plain.read_table(data_dir, "processed_products").sort_by("row_id")
    )


@pytest.fixture(scope="module")
def points(train):
    return plain.standardize(train[1])


@pytest.fixture(scope="module")
def raw(data_dir):
    """Return the sorted keys, nutrient names and raw values of products with nutrient data."""
    table = plain.read_table(data_dir, "products_raw").sort_by("_id")
    names, values = plain.nutrient_matrix(table)
    has_nutrients = ~np.isnan(values).all(axis=1)
    return table["_id"].to_numpy()[has_nutrients], names, values[has_nutrients]


@pytest.fixture(scope="module")
def models(data_dir):
    rows = plain.read_table(data_dir, "saved_models").to_pylist()
    return {row["model_name"]: row for row in rows}


@pytest.fixture(scope="module")
def stored(data_dir):
    return (
        plain.read_table(data_dir, "products_clusters")
        .to_pandas()
        .set_index("_id")
        .cluster
    )


@pytest.fixture(scope="module")
def by_rules(data_dir, models):
    """Return a function that selects and cleans the current model's inputs as streaming jobs do."""
    rules = (
        plain.read_table(data_dir, "nutrient_rules").to_pandas().set_index("feature")
    )
    input_cols = models["current"]["input_cols"]
    replacements = rules.replacement[input_cols].to_numpy()

    def clean(names, values):
        values = values[..., [names.index(name) for name in input_cols]]
        return np.where(
            (values < 0) | (values > 1000), replacements, plain.zero_fill(values)
        )

    return clean


@pytest.fixture(scope="module")
def versions(data_dir, models, by_rules):
    """Return the valid document versions, each with cleaned inputs for the current model."""
    input_cols = models["current"]["input_cols"]
    valid_versions = {}
    for row in plain.read_table(data_dir, "product_docs").to_pylist():
        try:
            doc = json.loads(row["doc"])
        except (TypeError, ValueError):
            continue
        values = np.array(
            [plain.to_number(str(doc.get(name))) for name in input_cols], dtype=float
        )
        if not np.isnan(values).all():
            valid_versions[row["update_id"]] = row | {
                "values": by_rules(input_cols, values)
            }
    return list(valid_versions.values())


def standardize_with_model(model, names, values):
    input_values = values[:, [names.index(name) for name in model["input_cols"]]]
    return plain.standardize(input_values, model["means"], model["stds"])


def extract_centres(result, features):
    return result.pivot(index="cluster", columns="feature", values="centre")[
        features
    ].to_numpy()


def compute_cluster_sizes(points, centres):
    return np.bincount(
        plain.squared_distances(points, centres).argmin(axis=1), minlength=len(centres)
    )


def check_trial(trial, points, k):
    trial = trial.sort_values("cluster")
    centres = np.stack(trial.centre)
    assert list(trial.cluster) == list(range(k))
    assert_array_equal(trial.n_rows, compute_cluster_sizes(points, centres))
    assert trial.n_rows.min() > 0
    assert_allclose(trial.wssse, plain.cost(points, centres), rtol=1e-8)
    assert plain.has_converged(points, centres)
    if "silhouette" in trial:
        scores = plain.silhouettes(
            points, plain.squared_distances(points, centres).argmin(axis=1)
        )
        assert_allclose(trial.silhouette, scores.mean(), rtol=1e-7)


def read_export_amounts(data_dir):
    _, rows = plain.export_rows(data_dir)
    return [[plain.to_number(cell) for cell in row[88:]] for row in rows]


def test_ingest_products(result_of, data_dir):
    header, rows = plain.export_rows(data_dir)
    expected = Counter()
    for row in rows:
        record = dict(zip(header, row, strict=True))
        fat = plain.to_number(record["fat_100g"])
        created = record["created_t"] and int(record["created_t"])
        non_null_count = len(row) - row.count(None)
        fat = None if fat is None or np.isnan(fat) else fat
        expected[
            record["product_name"], record["brands"], created, fat, non_null_count
        ] += 1
    result = result_of(ingestion.ingest_products).collect()
    assert Counter(row[1:] for row in result) == expected
    assert len({row["_id"] for row in result}) == len(rows)


def test_export_nutrients(result_of, data_dir):
    def count_normalized(rows):
        return Counter(str([plain.to_number(cell) for cell in row]) for row in rows)

    result = result_of(ingestion.export_nutrients)
    assert result.columns == plain.export_rows(data_dir)[0][88:]
    assert count_normalized(result.collect()) == count_normalized(
        read_export_amounts(data_dir)
    )


def test_publish_mart_slices(result_of, raw):
    keys, names, values = raw
    result = result_of(deliveries.publish_mart_slices).toPandas().sort_values("_id")
    col_indices = [names.index(name) for name in deliveries.SHOWN_NUTRIENTS]
    assert_array_equal(result["_id"], keys)
    assert_array_equal(
        result.iloc[:, 3:], plain.repair(plain.zero_fill(values))[:, col_indices]
    )
    assert set(result.n_fields) == {122}
    sizes = np.bincount(result.slice_index)
    expected_size = len(keys) / 30
    assert len(sizes) == 30
    assert np.abs(sizes - expected_size).max() <= 6 * expected_size**0.5 + 10


def test_slice_balance_report(result_of, raw):
    keys, names, values = raw
    records = [
        {"_id": key, **dict(zip(names, row, strict=True))}
        for key, row in zip(keys, plain.repair(plain.zero_fill(values)), strict=True)
    ]
    result = result_of(deliveries.slice_balance_report).toPandas()
    assert sorted(result.slice_index) == list(range(30))
    assert result.n_products.sum() == len(keys)
    # Python and Java serialize very small numbers differently.
    assert_allclose(
        result.json_bytes.sum(), len(json.dumps(records, separators=",:")), rtol=1e-3
    )


def test_suggest_nutrient_rules(result_of, raw):
    _, names, values = raw
    result = result_of(profiling.suggest_nutrient_rules).collect()
    assert sorted(row.feature for row in result) == sorted(names)
    for feature, lower, upper, replacement in result:
        column = values[:, names.index(feature)]
        finite = column[np.isfinite(column)]
        assert replacement == np.sort(plain.zero_fill(column))[(len(column) - 1) // 2]
        assert lower == 0 or (
            lower < 0 and plain.is_within_rank_tolerance(finite, lower, 0.01)
        )
        assert upper == 1000 or (
            upper > 1000 and plain.is_within_rank_tolerance(finite, upper, 0.99)
        )
        assert (
            max((finite < lower).sum(), (finite > upper).sum())
            <= 0.011 * len(finite) + 1
        )


def test_column_medians_approx(result_of, raw):
    keys, names, values = raw
    result = result_of(profiling.column_medians_approx).collect()
    assert sorted(row.feature for row in result) == sorted(names)
    for feature, n, median in result:
        assert n == len(keys)
        assert plain.is_within_rank_tolerance(
            plain.zero_fill(values[:, names.index(feature)]), median, 0.5
        )


def test_nutrient_quantiles_approx(result_of, raw):
    _, names, values = raw
    result = result_of(profiling.nutrient_quantiles_approx).collect()
    assert len({row[:2] for row in result}) == len(result) == 5 * len(names)
    for feature, percent, n, amount in result:
        column = values[:, names.index(feature)]
        finite = column[np.isfinite(column)]
        assert n == len(finite)
        assert (
            plain.is_within_rank_tolerance(finite, amount, percent / 100)
            if n
            else amount is None
        )


def test_column_cardinality_approx(result_of, data_dir):
    table = plain.read_table(data_dir, "products_raw")
    result = sorted(result_of(profiling.column_cardinality_approx).collect())
    assert [row[:2] for row in result] == list(enumerate(table.column_names))
    for _, name, n_non_null, n_distinct in result:
        exact_distinct = pc.count_distinct(table[name]).as_py()
        assert n_non_null == pc.count(table[name]).as_py()
        assert abs(n_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)
        assert (n_distinct == 0) == (n_non_null == 0)


def test_cluster_medians_approx(result_of, train, models):
    names, values = train
    model = models["current"]
    assignments = plain.squared_distances(
        standardize_with_model(model, *train), model["centres"]
    ).argmin(axis=1)
    result = result_of(clusters.cluster_medians_approx).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (c, f) for c in set(assignments) for f in names
    )
    for cluster, feature, n_rows, median in result:
        column = values[assignments == cluster, names.index(feature)]
        assert n_rows == len(column)
        assert plain.is_within_rank_tolerance(column, median, 0.5)


def test_train_cluster_model(result_of, train, points):
    names, values = train
    result = result_of(training.train_cluster_model).toPandas()
    first_cluster = result[result.cluster == 0].sort_values("position")
    centres = extract_centres(result, names)
    assert list(first_cluster.feature) == names
    assert_allclose(
        [first_cluster["mean"], first_cluster["std"]], plain.moments(values), rtol=1e-11
    )
    assert len(centres) == 5
    assert_array_equal(
        result.groupby("cluster").n_rows.max(), compute_cluster_sizes(points, centres)
    )
    assert plain.has_converged(points, centres)


def test_mllib_model_labels(result_of, points):
    result = result_of(training.mllib_model_labels).toPandas().sort_values("row_id")
    assert set(result.cluster) == set(range(5))
    assert plain.labels_have_converged(points, result.cluster.to_numpy())


def test_explore_cluster_counts(result_of, data_dir):
    non_empty_rows = [
        row for row in read_export_amounts(data_dir) if row.count(None) < len(row)
    ]
    points = plain.standardize(
        plain.repair(plain.zero_fill(np.array(non_empty_rows, dtype=float)))
    )
    result = result_of(training.explore_cluster_counts).toPandas()
    assert set(result.k) == set(range(2, 15))
    for k, trial in result.groupby("k"):
        check_trial(trial, points, k)


def test_select_model_by_silhouette(result_of, points):
    result = result_of(training.select_model_by_silhouette).toPandas()
    assert set(result.k) == set(range(2, 15))
    for k, trial in result.groupby("k"):
        check_trial(trial, points, k)
    assert_array_equal(
        result.is_best, result.k == result.groupby("k").silhouette.max().idxmax()
    )


def test_cluster_count_holdout_check(result_of, spark, data_dir, train):
    names, values = train
    df = spark.read.parquet(f"{data_dir}/processed_products.parquet")
    is_holdout = is_sampled("row_id", 0.2, 42)
    holdout_mask = np.ravel(df.orderBy("row_id").select(is_holdout).collect())
    with standardized(df.where(~is_holdout), names) as training_set:
        centres = fit_many(training_set, [Trial(14)])[Trial(14)].model.centres
    points = plain.standardize(values, *plain.moments(values[~holdout_mask]))
    costs = plain.squared_distances(points, centres).min(axis=1)
    result = sorted(result_of(training.cluster_count_holdout_check).collect())
    assert [row[:3] for row in result] == [
        (k, sum(~holdout_mask), sum(holdout_mask)) for k in range(2, 15)
    ]
    assert_allclose(
        result[-1][3:],
        [costs[~holdout_mask].mean(), costs[holdout_mask].mean()],
        rtol=1e-8,
    )


def test_kmeans_best_of_restarts(result_of, points):
    result = result_of(training.kmeans_best_of_restarts).toPandas()
    assert set(result.seed) == set(range(42, 47))
    for _, trial in result.groupby("seed"):
        check_trial(trial, points, 5)
    assert result.wssse.nunique() > 1
    assert_array_equal(
        result.is_best, result.seed == result.groupby("seed").wssse.max().idxmin()
    )


def test_kmeans_warm_start(result_of, train, models):
    model = models["current"]
    points = standardize_with_model(model, *train)
    centres = np.array(model["centres"])
    iterations, max_shift = 0, np.inf
    while iterations < 20 and max_shift > 1e-4:
        centres, prev_centres = plain.update_centres(points, centres), centres
        iterations = iterations + 1
        max_shift = np.linalg.norm(centres - prev_centres, axis=1).max()
    result = result_of(training.kmeans_warm_start).toPandas()
    assert_allclose(
        extract_centres(result, model["input_cols"]), centres, rtol=1e-9, atol=1e-12
    )
    assert_array_equal(
        result.groupby("cluster").n_rows.max(), compute_cluster_sizes(points, centres)
    )
    assert set(result["rounds"]) == {iterations}


def test_kmeans_convergence_trace(result_of, train, models):
    model = models["candidate"]
    points = standardize_with_model(model, *train)
    centres = np.array(model["centres"])
    expected, prev_assignments = [], -1
    while len(expected) < 20 and (not expected or expected[-1][2]):
        assignments = plain.squared_distances(points, centres).argmin(axis=1)
        n_changed = (assignments != prev_assignments).sum()
        n_empty = len(centres) - len(set(assignments))
        expected.append(
            (len(expected) + 1, plain.cost(points, centres), n_changed, n_empty)
        )
        centres = plain.update_centres(points, centres)
        prev_assignments = assignments
    result = sorted(result_of(training.kmeans_convergence_trace).collect())
    assert_allclose(result, expected, rtol=1e-9)


def test_kmeans_repeatable_fit(result_of, points):
    result = result_of(training.kmeans_repeatable_fit).toPandas().sort_values("row_id")
    assert list(result.cluster.unique()) == list(range(5))
    assert plain.labels_have_converged(points, result.cluster.to_numpy())


def test_kmeans_sample_fit(result_of, points):
    result = result_of(training.kmeans_sample_fit).toPandas().sort_values("row_id")
    in_sample = result.in_sample.to_numpy()
    assignments = result.cluster.to_numpy()
    assert abs(in_sample.sum() - len(points) / 10) <= 2 * len(points) ** 0.5
    centres = [
        points[in_sample & (assignments == cluster)].mean(axis=0)
        for cluster in range(5)
    ]
    assert_array_equal(
        assignments, plain.squared_distances(points, centres).argmin(axis=1)
    )
    assert_allclose(
        result.sq_distance,
        plain.squared_distances(points, centres).min(axis=1),
        atol=1e-7,
    )


def test_split_largest_cluster(result_of, train, models):
    points = standardize_with_model(models["current"], *train)
    assignments = plain.squared_distances(points, models["current"]["centres"]).argmin(
        axis=1
    )
    in_largest = assignments == np.bincount(assignments).argmax()
    result = result_of(training.split_largest_cluster).toPandas().sort_values("row_id")
    assert_array_equal(result.cluster, assignments)
    assert_array_equal(result.is_split, in_largest)
    assert_array_equal(result.subcluster.notna(), in_largest)
    assert set(result.subcluster.dropna()) == set(range(5))
    assert plain.labels_have_converged(
        points[in_largest], result.subcluster.to_numpy()[in_largest]
    )


def test_cluster_catalogue_end_to_end(result_of, data_dir):
    values = np.array(read_export_amounts(data_dir), dtype=float)
    points = plain.standardize(
        plain.repair(plain.zero_fill(values[~np.isnan(values).all(axis=1)]))
    )
    result = result_of(training.cluster_catalogue_end_to_end).toPandas()
    result = result.sort_values("cluster")
    centres = np.stack(result.centre)
    assert list(result.cluster) == list(range(5))
    assert_array_equal(result.n_products, compute_cluster_sizes(points, centres))
    assert (set(result.n_ingested), set(result.n_labelled)) == (
        {len(values)},
        {len(points)},
    )
    assert plain.has_converged(points, centres)


def test_retrain_and_relabel(result_of, raw, stored):
    keys, _, values = raw
    result = (
        result_of(labels.retrain_and_relabel).toPandas().set_index("_id").sort_index()
    )
    rescored = result[result.rescored]
    not_rescored = result[~result.rescored]
    assert_array_equal(rescored.index, keys)
    assert result.previous_cluster.dropna().to_dict() == stored.to_dict()
    assert_array_equal(not_rescored.cluster, not_rescored.previous_cluster)
    new_labels = rescored.cluster.to_numpy()
    old_labels = rescored.previous_cluster.to_numpy()
    assert plain.labels_have_converged(
        plain.standardize(plain.repair(plain.zero_fill(values))), new_labels
    )
    assert (new_labels == old_labels).sum() == plain.max_label_agreement(
        new_labels, old_labels, 5
    )


def test_stream_update_centres(result_of, models, versions):
    model = models["current"]
    centres = np.array(model["centres"])
    weights = np.full(5, 100.0)
    for day in sorted({row["received_at"].date() for row in versions}):
        values = np.array(
            [row["values"] for row in versions if row["received_at"].date() == day]
        )
        points = plain.standardize(values, model["means"], model["stds"])
        assignments = plain.squared_distances(points, centres).argmin(axis=1)
        for cluster in set(assignments):
            cluster_points = points[assignments == cluster]
            weighted_sum = weights[cluster] * centres[cluster] + cluster_points.sum(
                axis=0
            )
            weights[cluster] += len(cluster_points)
            centres[cluster] = weighted_sum / weights[cluster]
    result = result_of(streams.stream_update_centres).toPandas()
    assert_allclose(
        extract_centres(result, model["input_cols"]), centres, rtol=1e-9, atol=1e-12
    )
    assert_array_equal(result.groupby("cluster").n_versions.max(), weights - 100)


def first_model_degrades(model, versions):
    buffered_rows = []
    for day in sorted({row["received_at"].date() for row in versions})[:-1]:
        buffered_rows += [
            row["values"] for row in versions if row["received_at"].date() == day
        ]
        if len(buffered_rows) >= 100:
            points = plain.standardize(
                np.array(buffered_rows), model["means"], model["stds"]
            )
            cost_threshold = 2 * len(points) * np.count_nonzero(model["stds"])
            if plain.cost(points, model["centres"]) > cost_threshold:
                return True
            buffered_rows = []
    return False


def test_stream_retrain_on_drift(result_of, raw, models, stored, versions, by_rules):
    model, (keys, names, values) = models["current"], raw
    sorted_versions = sorted(
        versions, key=lambda row: (row["modified_at"], row["update_id"])
    )
    result = result_of(streams.stream_retrain_on_drift).toPandas().set_index("_id")
    has_drift = first_model_degrades(model, versions)
    assert set(result.n_retrainings > 0) == {has_drift}
    assert result.update_id.dropna().to_dict() == {
        row["_id"]: row["update_id"] for row in sorted_versions
    }

    scored = {row["_id"]: row["values"] for row in sorted_versions}
    if has_drift:
        scored = dict(zip(keys, by_rules(names, values), strict=True)) | scored
    assert sorted(result.index) == sorted({*scored, *stored.index})
    not_rescored = stored[~stored.index.isin(scored)]
    assert result.cluster.drop(list(scored)).to_dict() == not_rescored.to_dict()
    input_values = np.array(list(scored.values()))
    assignments = result.cluster[list(scored)].to_numpy()
    if has_drift:
        # The final model was fitted before the last versions arrived, so the match is approximate.
        points, cluster_ids = plain.standardize(input_values), np.unique(assignments)
        means = np.array(
            [points[assignments == cluster].mean(axis=0) for cluster in cluster_ids]
        )
        assert (
            cluster_ids[plain.squared_distances(points, means).argmin(axis=1)]
            == assignments
        ).mean() > 0.95
    else:
        points = plain.standardize(input_values, model["means"], model["stds"])
        assert_array_equal(
            assignments,
            plain.squared_distances(points, model["centres"]).argmin(axis=1),
        )


def test_fetch_mart_slice(result_of, raw):
    keys, _, values = raw
    cleaned = dict(zip(keys, plain.repair(plain.zero_fill(values)), strict=True))
    result = result_of(deliveries.fetch_mart_slice).toPandas()
    fetched = result.groupby(["fetch_no", "slice_index"])._id.agg(sorted).to_dict()
    assert list(fetched) == [(1, 0), (2, 29), (3, 0)]
    assert fetched[1, 0] == fetched[3, 0] and not set(fetched[1, 0]) & set(
        fetched[2, 29]
    )
    expected_size = len(keys) / 30
    assert all(
        abs(len(set(ids)) - expected_size) <= 6 * expected_size**0.5 + 10
        for ids in fetched.values()
    )
    assert not result.duplicated(["fetch_no", "_id"]).any()
    assert_array_equal(np.stack(result.nutrients), [cleaned[key] for key in result._id])


def test_retrain_into_model_folder(result_of, train, points, models):
    old_model = models["candidate"]
    result = (
        result_of(training.retrain_into_model_folder).toPandas().sort_values("row_id")
    )
    old_labels = plain.squared_distances(
        standardize_with_model(old_model, *train), old_model["centres"]
    ).argmin(axis=1)
    assert_array_equal(result.old_cluster, old_labels)
    assert set(result.cluster) == set(range(5))
    assert plain.labels_have_converged(points, result.cluster.to_numpy())
    means = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert result.sq_distance.sum() == pytest.approx(
        plain.cost(points, means), rel=0.01
    )
