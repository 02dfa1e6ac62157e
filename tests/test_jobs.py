"""Tests for the mart, scoring jobs and end-to-end pipeline, including crash recovery."""

import gzip
import json
from pathlib import Path

import pytest

from pantrylens import cli
from pantrylens.clustering.scoring import label
from pantrylens.operators.slicing import assign_slices, paginate_slices
from pantrylens.plans import end_to_end, inspection, mart, scoring, training
from pantrylens.queries.labels_sql import LABEL_COVERAGE_AUDIT
from pantrylens.sources.collections import read_collection
from pantrylens.sources.labels import LabelStore, read_labels
from pantrylens.sources.mart import Mart, read_json_records
from pantrylens.sources.models import load_model, save_model
from pantrylens.sources.rules import RULE_SCHEMA
from pantrylens.sources.store import StoredTable
from pantrylens.sources.tables import SLICE_FEED_SCHEMA
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    append_parquet_file,
    timestamp_at_hour,
    label_store,
    make_model,
    collect_sorted_rows,
    stop_before_commit,
)

RAW_COLUMNS = "_id string, name string, `fat-total_100g` string, salt_100g double"
VALID_FAT_BY_ID = {f"p{number}": 10 * (number % 2) for number in range(40)}
EXPECTED_LABELS = {key: fat // 10 for key, fat in VALID_FAT_BY_ID.items()}


@pytest.fixture
def raw(at):
    rows = [(key, "x", str(fat), None) for key, fat in VALID_FAT_BY_ID.items()]
    return append_parquet_file(
        at("raw"), [*rows, ("empty", "x", "n/a", None)], RAW_COLUMNS
    )


@pytest.fixture
def model(spark, at):
    save_model(spark, make_model(["fat-total_100g"], [[0], [10]]), at("model"))
    return at("model")


@pytest.fixture
def export(at):
    lines = [
        f"{number}\t{100 * (number % 3) + number % 2}\t{number % 3}"
        for number in range(30)
    ]
    Path(at("export.tsv")).write_text(
        "\n".join(["code\tfat_100g\tsalt-b_100g", "30", *lines])
    )
    return at("export.tsv")


def test_slices_are_disjoint_complete_and_independently_readable(spark, raw, at):
    metrics = mart.publish_mart(spark, raw, at("mart"), slices=3)
    assert metrics == {"rows_read": 41, "rows_published": 40, "slices": 3}
    snapshot = Mart(spark, at("mart")).snapshot()
    fetched = {
        index: collect_sorted_rows(snapshot.fetch([index])) for index in range(4)
    }
    assert sorted(sum(fetched.values(), [])) == sorted(
        (key, fat, 0) for key, fat in VALID_FAT_BY_ID.items()
    )
    assert fetched[3] == []
    assigned_df = assign_slices(
        spark.read.parquet(raw).filter("_id != 'empty'"), slices=3
    )
    assert [
        row[0] for row in collect_sorted_rows(assigned_df.filter("slice_index = 1"))
    ] == [row[0] for row in fetched[1]]
    files_read = snapshot.fetch([1]).inputFiles()
    assert [Path(file).parent.name for file in files_read] == ["slice_index=1"]
    partition_dir = f"{snapshot.location}/slice_index=1"
    assert collect_sorted_rows(read_json_records(spark, partition_dir)) == fetched[1]
    (file,) = Path(partition_dir).glob("part-*")
    body = gzip.decompress(file.read_bytes()).decode()
    assert [*json.loads(body)[0]] == ["_id", "fat-total_100g", "salt_100g"]


def test_fetch_reads_only_requested_slice(spark, raw, at):
    mart.publish_mart(spark, raw, at("mart"), slices=2)
    snapshot = Mart(spark, at("mart")).snapshot()
    expected = collect_sorted_rows(snapshot.fetch([0]))
    for file in Path(snapshot.location).glob("slice_index=1/part-*"):
        # Simulate corruption in the slice that is not requested.
        file.write_text("[{")
    metrics = mart.fetch_slice(spark, at("mart"), 0, at("fetched"))
    assert metrics == {"slice_index": 0, "records": len(expected)}
    assert collect_sorted_rows(spark.read.json(at("fetched"))) == expected
    assert mart.fetch_slice(spark, at("mart"), -1, at("none"))["records"] == 0


def test_new_snapshot_is_visible_only_to_new_readers(spark, raw, model, at):
    mart.publish_mart(spark, raw, at("mart"))
    old_snapshot = Mart(spark, at("mart")).snapshot()
    mart.publish_mart(
        spark, append_parquet_file(at("none"), [], RAW_COLUMNS), at("mart")
    )
    assert Mart(spark, at("mart")).snapshot().fetch(range(30)).count() == 0
    assert old_snapshot.fetch(range(30)).count() == 40
    assert (
        scoring.score_mart(spark, at("mart"), model, at("store"))["rows_labelled"] == 0
    )


def test_page_size_is_bounded_for_large_tables(spark):
    df = spark.range(30_000).selectExpr("string(id) AS _id")
    pages_df = paginate_slices(df, 30_000, slices=3, page_size=100).selectExpr(
        "size(records) AS n"
    )
    assert pages_df.selectExpr("sum(n) = 30000 AND max(n) < 200").first()[0]


def test_mart_scoring_resumes_at_first_unfinished_slice(spark, raw, model, at):
    mart.publish_mart(spark, raw, at("mart"), slices=5)
    store = label_store(spark, at("store"), {"p0": 4, "kept": 4})
    with stop_before_commit(2), pytest.raises(SimulatedCrash):
        scoring.score_mart(spark, at("mart"), model, store, slices_per_step=2)
    metrics = scoring.score_mart(spark, at("mart"), model, store, slices_per_step=2)
    assert metrics == {"slices_done": 3, "rows_labelled": 40}
    assert dict(read_labels(spark, store).collect()) == EXPECTED_LABELS | {"kept": 4}


def test_mart_scoring_commits_incrementally_by_default(spark, raw, model, at):
    mart.publish_mart(spark, raw, at("mart"))
    with stop_before_commit(3), pytest.raises(SimulatedCrash):
        scoring.score_mart(spark, at("mart"), model, at("store"))
    remaining = (
        len(Mart(spark, at("mart")).snapshot().slices()) - 2 * scoring.SLICES_PER_STEP
    )
    metrics = scoring.score_mart(spark, at("mart"), model, at("store"))
    assert metrics == {"slices_done": remaining, "rows_labelled": 40}


def test_model_rollback_triggers_rescoring(spark, model, at):
    body = '[{"_id":"a","fat-total_100g":9}]'
    fetches = append_parquet_file(
        at("fetches"), [(1, 1, 0, timestamp_at_hour(1), 200, body)], SLICE_FEED_SCHEMA
    )
    save_model(spark, make_model(["fat-total_100g"], [[10], [0]]), at("other"))
    outcomes = []
    for model_dir in (model, at("other"), model, model):
        metrics = scoring.score_fetches(
            spark, fetches, model_dir, at("store"), at("refused")
        )
        outcomes.append(
            (metrics["slices_done"], read_labels(spark, at("store")).first().cluster)
        )
    assert outcomes == [(1, 1), (1, 0), (1, 1), (0, 1)]


@pytest.mark.parametrize("job", [scoring.refresh_labels, scoring.score_unlabelled])
def test_scoring_can_reuse_cleaning_rules_from_training(spark, raw, model, at, job):
    bounds = [("fat-total_100g", 5, 20, 9), ("salt_100g", 0, 1, 0)]
    job(
        spark,
        raw,
        model,
        at("store"),
        rules=append_parquet_file(at("rules"), bounds, RULE_SCHEMA),
    )
    assert dict(read_labels(spark, at("store")).collect()) == dict.fromkeys(
        VALID_FAT_BY_ID, 1
    )


def test_refresh_reports_row_counts_and_recovers_from_crash(spark, raw, model, at):
    store = label_store(spark, at("store"), {"p0": 4, "empty": 4})
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        scoring.refresh_labels(spark, raw, model, store)
    assert dict(read_labels(spark, store).collect()) == {"p0": 4, "empty": 4}
    metrics = scoring.refresh_labels(spark, raw, model, store)
    assert metrics == {"rows_read": 41, "rows_dropped": 1, "rows_labelled": 40}
    assert dict(read_labels(spark, store).collect()) == EXPECTED_LABELS | {"empty": 4}


def test_refresh_requires_all_model_input_columns(spark, raw, at):
    save_model(spark, make_model(["salt_100g", "iron_100g"], [[0, 0]]), at("model"))
    with pytest.raises(
        ValueError, match="the collection lacks these columns: iron_100g"
    ):
        scoring.refresh_labels(spark, raw, at("model"), at("store"))


def test_score_unlabelled_is_idempotent(spark, raw, model, at):
    store = label_store(spark, at("store"), {"p0": 4})
    added = [
        scoring.score_unlabelled(spark, raw, model, store)["labels_added"]
        for _ in range(2)
    ]
    assert added == [39, 0]
    assert [part.rows for part in LabelStore(spark, store).version().parts] == [
        1,
        39,
        0,
    ]
    assert dict(read_labels(spark, store).collect()) == EXPECTED_LABELS | {"p0": 4}


@pytest.mark.parametrize("lean", [0, 1])
def test_retrained_model_aligns_cluster_ids_with_stored_labels(spark, raw, at, lean):
    store = label_store(
        spark, at("store"), {"p0": lean, "p2": lean, "p1": lean, "p3": 9}
    )
    training.retrain_catalogue(spark, raw, at("new"), store, k=2)
    expected = {key: cluster ^ lean for key, cluster in EXPECTED_LABELS.items()}
    assert dict(read_labels(spark, store).collect()) == expected
    mart.write_clean_table(spark, raw, at("clean"))
    relabelled_df = label(
        read_collection(spark, at("clean")), load_model(spark, at("new")), "_id"
    )
    assert dict(relabelled_df.collect()) == expected


def test_retraining_can_create_new_label_store(spark, raw, at):
    metrics = training.retrain_catalogue(spark, raw, at("new"), at("store"), k=2)
    assert metrics["cluster_sizes"] == [20, 20]
    assert read_labels(spark, at("store")).count() == 40


def test_end_to_end_run_resumes_after_last_completed_stage(spark, export, at):
    def get_table_versions():
        names = (end_to_end.COLLECTION, end_to_end.FEATURES, end_to_end.LABELS)
        return [
            StoredTable(spark, at(f"run/{name}")).version().number for name in names
        ]

    with stop_before_commit(3), pytest.raises(SimulatedCrash):
        end_to_end.cluster_catalogue(spark, export, at("run"), k=3)
    metrics = end_to_end.cluster_catalogue(spark, export, at("run"), k=3)
    assert get_table_versions() == [1, 1, 1]
    assert (metrics["ingest"], metrics["score"]) == (
        {"rows_read": 31},
        {"rows_labelled": 30},
    )
    assert metrics["train"]["cluster_sizes"] == [10, 10, 10]
    end_to_end.cluster_catalogue(spark, export, at("run"), k=3)
    assert get_table_versions() == [2, 2, 2]
    assert read_labels(spark, at("run/labels")).count() == 30


def test_cli_runs_pipeline_from_export_to_predictions(spark, export, at, capsys):
    def run_cli(command, *flags, **options):
        args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *flags, *args])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    ingest_metrics = run_cli(
        "ingest", "--no-infer-types", export=export, collection=at("raw")
    )
    assert ingest_metrics == {"rows_read": 31}
    assert {dtype for _, dtype in read_collection(spark, at("raw")).dtypes} == {
        "string"
    }
    run_cli("write-training-files", collection=at("raw"), training_files=at("training"))
    assert (
        run_cli("train", table=at("training"), model=at("model"), k=3)["cluster_sizes"]
        == [10] * 3
    )
    run_cli("predict", files=at("training"), model=at("model"), output=at("out"))
    assert read_collection(spark, at("out")).columns == [
        "_id",
        "fat_100g",
        "salt-b_100g",
        "cluster",
    ]
    assert run_cli("describe-store", location=at("out"))["unused"] == []
    append_parquet_file(
        append_parquet_file(at("texts"), [("a",)], "text string"),
        [("a b",)],
        "text string",
    )
    stream_metrics = run_cli(
        "follow-words",
        texts=at("texts"),
        counts=at("n"),
        checkpoint=at("c"),
        max_files=1,
    )
    assert stream_metrics["last_batch"] == 1


def test_cli_exits_with_clear_message_on_usage_error(spark, at):
    with pytest.raises(SystemExit, match="pantrylens predict: .* holds no model"):
        cli.main(
            ["predict", "--files", at("x"), "--model", at("none"), "--output", at("y")]
        )


def test_inspection_writes_collection_and_cluster_reports(spark, raw, model, at):
    profile = inspection.profile_collection(spark, raw, at("reports"))
    assert profile == {
        "shape": 3,
        "quality": 2,
        "statistics": 4,
        "dropped": 1,
        "outliers": 0,
    }
    assert (
        inspection.describe_clusters(spark, raw, model, at("reports"))["anomalies"]
        == 40
    )
    assert collect_sorted_rows(read_collection(spark, at("reports/sizes"))) == [
        (0, 20, 0.5),
        (1, 20, 0.5),
    ]
    assert read_collection(spark, at("reports/silhouette")).first().silhouette == 1


def test_label_coverage_report_matches_reference_sql(spark, duck, data_dir, at):
    table_paths = (
        f"{data_dir}/products_raw.parquet",
        f"{data_dir}/products_clusters.parquet",
    )
    inspection.audit_labels(spark, *table_paths, at("reports"))
    coverage_df = read_collection(spark, at("reports/coverage"))
    assert_matches_sql(coverage_df, duck, LABEL_COVERAGE_AUDIT)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_job_parameters_are_exposed_as_cli_options(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    usage = capsys.readouterr().out
    job_code = cli.COMMANDS[command].__code__
    for name in set(job_code.co_varnames[1 : job_code.co_argcount]) - {"pace"}:
        assert f"--{name.replace('_', '-')}" in usage


def test_query_can_be_run_by_name(spark, data_dir, at):
    assert cli.run_query(spark, "table_shape", data_dir, at("out"))["rows"] == 3
    with pytest.raises(ValueError, match="choose from .*cluster_sizes"):
        cli.run_query(spark, "unknown", data_dir)
