"""Tests for saving and loading models in the native JSON and MLlib pipeline formats."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import functions as F

from pantrylens.clustering import evaluation, scoring
from pantrylens.clustering.mllib import fit_mllib
from pantrylens.errors import ModelFolderError
from pantrylens.plans.training import train_mllib_model, train_model
from pantrylens.sources.models import load_model, save_model
from tests.support import make_model, matrix_table, collect_sorted_rows

MODEL = make_model(["b-1", "a"], [[0.1, 1 / 3], [-1e-300, 2]], [1e-7, 5], [0, 2**0.5])


def test_save_fully_overwrites_existing_model(spark, at):
    save_model(spark, make_model(["x", "y", "z"], np.ones((8, 3))), at("model"))
    save_model(spark, MODEL, at("model"))
    assert load_model(spark, at("model")).to_record() == MODEL.to_record()
    assert [path.name for path in Path(at("model")).iterdir()] == ["model.json"]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "holds no model"),
        (json.dumps(MODEL.to_record())[:40], "incomplete"),
        (json.dumps({"input_cols": ["a"], "means": [0]}), "no stds, centres"),
        (json.dumps(MODEL.to_record() | {"means": [0]}), "one mean"),
        (json.dumps(MODEL.to_record() | {"stds": [1, -1]}), "not negative"),
        (json.dumps(MODEL.to_record() | {"centres": []}), "one or more centres"),
        (json.dumps(MODEL.to_record() | {"centres": [[1, None]]}), "must be finite"),
    ],
)
def test_load_raises_on_missing_or_invalid_model_file(
    spark, tmp_path, content, complaint
):
    # The corrupt files are synthetic test data.
    if content is not None:
        (tmp_path / "model.json").write_text(content)
    with pytest.raises(ModelFolderError, match=complaint):
        load_model(spark, str(tmp_path))


def test_load_raises_on_missing_mllib_stages(spark, tmp_path):
    (tmp_path / "stages").mkdir()
    with pytest.raises(ModelFolderError, match="incomplete"):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize("new_layout", ["json", "pipeline"])
@pytest.mark.parametrize("old_layout", ["json", "pipeline"])
def test_training_overwrites_model_of_either_layout(spark, at, old_layout, new_layout):
    df, features = matrix_table(spark, [[0], [1], [10], [11], [20], [21]])
    df.write.parquet(at("rows.parquet"))
    if old_layout == "json":
        save_model(spark, MODEL, at("model"))
    else:
        fit_mllib(df, features, k=2).save(at("model"))
    train = train_model if new_layout == "json" else train_mllib_model
    train(spark, at("rows.parquet"), at("model"), k=3)
    loaded = load_model(spark, at("model"))
    assert (loaded.k, loaded.inputs) == (3, ("x0",))
    if "pipeline" in (old_layout, new_layout):
        mllib_df = (
            PipelineModel.load(at("model")).transform(df).select("row_id", "cluster")
        )
        assert collect_sorted_rows(mllib_df) == collect_sorted_rows(
            scoring.label(df, loaded, "row_id")
        )


def test_saved_pipeline_preserves_precision_and_survives_failed_training(spark, at):
    save_model(spark, make_model(["x"], [[1], [2], [3]]), at("model"), as_pipeline=True)
    save_model(spark, MODEL, at("model"))
    matrix_table(spark, [[0], [np.nan]])[0].write.parquet(at("rows.parquet"))
    with pytest.raises(ValueError, match="x0"):
        train_model(spark, at("rows.parquet"), at("model"))
    assert not Path(at("model/model.json")).exists()
    assert load_model(spark, at("model")).to_record() == MODEL.to_record()


def test_loaded_mllib_model_matches_mllib_labels_cost_and_silhouette(spark, at):
    rng = np.random.default_rng(6)
    values = np.column_stack([rng.lognormal(size=(300, 3)), np.full(300, 4.0)])
    df, features = matrix_table(spark, values)
    pipeline_model = fit_mllib(df, features, k=3)
    pipeline_model.save(at("mllib"))
    mllib_df = pipeline_model.transform(df)
    models = {"m": load_model(spark, at("mllib"))}
    actual_df = scoring.label(df, models["m"], "row_id")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        mllib_df.select("row_id", "cluster")
    )
    silhouette = ClusteringEvaluator(
        featuresCol="scores", predictionCol="cluster"
    ).evaluate(mllib_df)
    assert evaluation.silhouette_scores(df, models).first().silhouette == pytest.approx(
        silhouette
    )
    cost = pipeline_model.stages[-1].summary.trainingCost
    assert evaluation.cluster_costs(df, models).first().wssse == pytest.approx(cost)


def test_mllib_trains_on_all_rows_with_bounded_partition_size(spark):
    features = [f"x{position}" for position in range(121)]
    zero_exprs = [f"0D AS {name}" for name in features[1:]]
    df = spark.range(80_000, numPartitions=1).selectExpr(
        "double(id % 20 = 0) AS x0", *zero_exprs
    )
    summary = fit_mllib(df, features, k=2).stages[-1].summary
    assert sorted(summary.clusterSizes) == [4_000, 76_000]
    partition_counts_df = summary.predictions.groupBy(F.spark_partition_id()).count()
    assert (
        partition_counts_df.agg(F.max("count")).first()[0] * 8 * len(features)
        <= 64 * 2**20
    )
