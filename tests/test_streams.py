"""Multi-batch streaming tests covering late data, duplicate delivery and crash recovery.

The malformed documents and payloads are synthetic test data.
"""

import json
import os
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from pantrylens.clustering.scoring import label
from pantrylens.plans import ingest
from pantrylens.sources.collections import read_collection
from pantrylens.sources.labels import LabelStore
from pantrylens.sources.models import load_model, save_model
from pantrylens.sources.rules import RULE_SCHEMA
from pantrylens.sources.store import open_quarantine
from pantrylens.sources.tables import (
    DOCUMENT_FEED_SCHEMA,
    POST_FEED_SCHEMA,
    SLICE_FEED_SCHEMA,
    TEXT_FEED_SCHEMA,
)
from pantrylens.streaming import centres, days, exports, labels, retraining, statistics
from pantrylens.streaming.runner import STATE_STORE_SETTING, TriggerConfig
from tests.support import (
    SimulatedCrash,
    append_parquet_file,
    timestamp_at_hour,
    label_store,
    make_model,
    make_post_body,
    collect_sorted_rows,
    settings,
    stop_before_commit,
)

ONE_FILE_PER_BATCH = TriggerConfig(max_files=1)


def run_with_crash_and_restart(start_query, commit):
    """Crash a stream just before the given commit, then restart it and run to completion."""
    expect_crash = pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="stopped by"
    )
    with stop_before_commit(commit), expect_crash:
        start_query().awaitTermination()
    start_query().awaitTermination()


def version(update_id, doc_id, modified_hour, received_hour, amount):
    return (
        update_id,
        doc_id,
        timestamp_at_hour(modified_hour),
        timestamp_at_hour(received_hour),
        json.dumps({"x_100g": amount}),
    )


def read_stored_labels(spark, store_path, *columns):
    return collect_sorted_rows(
        LabelStore(spark, store_path).read().select("_id", "cluster", *columns)
    )


@pytest.fixture
def starter(spark, at):
    """Return a factory for callables that start a streaming job from the same checkpoint."""

    def bind_job(job, *paths, **options):
        return partial(
            job, spark, *paths, at("checkpoint"), pace=ONE_FILE_PER_BATCH, **options
        )

    return bind_job


@pytest.fixture
def model(spark, at):
    save_model(spark, make_model(["x_100g"], [[0], [10]]), at("model"))
    return at("model")


@pytest.fixture
def rules(at):
    return append_parquet_file(at("rules"), [("x_100g", 0, 1, 9)], RULE_SCHEMA)


@pytest.fixture
def store(spark, at):
    return label_store(spark, at("store"), {"a": 4, "kept": 4})


@pytest.fixture
def documents(at):
    first_batch = [
        version(1, "a", 30, 31, 1),
        version(2, "b", 1, 2, "5000"),
        version(3, "c", 1, 2, None),
    ]
    second_batch = [
        first_batch[0],
        version(4, "a", 2, 27, 8),
        version(5, "b", 3, 27, 7),
        (6, "a", timestamp_at_hour(40), timestamp_at_hour(41), '{"x_100g":'),
        version(7, "a", 41, 42, "n/a"),
    ]
    append_parquet_file(at("documents"), first_batch * 2, DOCUMENT_FEED_SCHEMA)
    return append_parquet_file(at("documents"), second_batch, DOCUMENT_FEED_SCHEMA)


def test_each_export_is_appended_once(spark, starter, at):
    Path(at("exports")).mkdir()
    for name in ("one", "two"):
        Path(at(f"exports/{name}.tsv")).write_text("code\tx_100g\n007\t1\n\n007\t1\n")
    header_file = at("exports/one.tsv")
    start_query = starter(
        exports.follow_exports, at("exports"), at("raw"), header_file=header_file
    )
    run_with_crash_and_restart(start_query, commit=3)
    rows_before = collect_sorted_rows(read_collection(spark, at("raw")))
    Path(at("exports/three.tsv")).write_text("code\tx_100g\n8\n")
    os.utime(at("exports/three.tsv"), (86_400, 86_400))
    start_query().awaitTermination()
    rows_after = collect_sorted_rows(read_collection(spark, at("raw")))
    assert rows_after[:4] == rows_before
    assert len({row[0] for row in rows_after}) == 5
    assert Counter(row[3] for row in rows_after) == {
        "one.tsv": 2,
        "two.tsv": 2,
        "three.tsv": 1,
    }
    assert rows_after[0][1:3] == ("007", "1")


def test_export_stream_handles_wide_rows_empty_files_and_special_file_names(
    spark, starter, at
):
    Path(at("exports")).mkdir()
    # The line with 600,000 extra fields is synthetic test data.
    lines_by_file = {
        "plain.tsv": "1\t2",
        "wide.tsv": "3\t4" + "\tx" * 600_000,
        "a [b]*%20ü.tsv": "5\t6",
    }
    for name, line in lines_by_file.items():
        Path(at(f"exports/{name}")).write_text(f"code\tx_100g\n{line}\n")
    Path(at("exports/empty.tsv")).touch()
    header_file = at("exports/plain.tsv")
    start_query = starter(
        exports.follow_exports, at("exports"), at("raw"), header_file=header_file
    )
    start_query().awaitTermination()
    actual_df = read_collection(spark, at("raw")).select("code", "x_100g", "file_name")
    assert collect_sorted_rows(actual_df) == [
        (*line.split("\t")[:2], name) for name, line in lines_by_file.items()
    ]


def test_batch_ingestion_updates_and_streamed_exports_share_a_collection(
    spark, starter, documents, at
):
    Path(at("exports")).mkdir()
    Path(at("exports/one.tsv")).write_text("code\tx_100g\n007\t3\n")
    ingest.ingest_export(spark, at("exports"), at("raw"), infer_types=False)
    ingest.apply_updates(spark, documents, at("raw"), at("refused"))
    start_query = starter(
        exports.follow_exports, at("exports"), at("raw"), header_file=at("exports")
    )
    start_query().awaitTermination()
    assert collect_sorted_rows(
        read_collection(spark, at("raw")).select("file_name", "update_id", "code")
    ) == [
        (None, None, "007"),
        (None, 3, None),
        (None, 5, None),
        (None, 7, None),
        ("one.tsv", None, "007"),
    ]


def test_late_slice_does_not_overwrite_newer_label(spark, starter, model, store, at):
    append_parquet_file(
        at("fetches"),
        [(2, 1, 0, timestamp_at_hour(2), 200, '[{"_id":"a","x_100g":9},{}]')],
        SLICE_FEED_SCHEMA,
    )
    late_payload = '[{"_id":"a","x_100g":1},{"_id":"b","x_100g":1}]'
    append_parquet_file(
        at("fetches"),
        [
            (3, 1, 1, timestamp_at_hour(1), 200, late_payload),
            (4, 1, 2, timestamp_at_hour(3), 200, "["),
        ],
        SLICE_FEED_SCHEMA,
    )
    start_query = starter(
        labels.follow_fetches, at("fetches"), model, store, at("refused")
    )
    run_with_crash_and_restart(start_query, commit=2)
    assert read_stored_labels(spark, store, "source_id") == [
        ("a", 1, 2),
        ("b", 0, 3),
        ("kept", 4, None),
    ]
    quarantine_df = open_quarantine(
        spark, at("refused"), ["payload_id", "position"]
    ).read()
    assert collect_sorted_rows(quarantine_df.select("payload_id", "reason")) == [
        (2, "no_id"),
        (4, "not_array"),
    ]


def test_posts_are_counted_once_when_committed_batch_is_replayed(
    spark, starter, store, at, monkeypatch
):
    first_batch = [
        (2, timestamp_at_hour(2), make_post_body(a=1, b=1)),
        (3, timestamp_at_hour(3), "[null]"),
    ]
    append_parquet_file(at("posts"), first_batch * 3, POST_FEED_SCHEMA)
    append_parquet_file(
        at("posts"),
        [*first_batch, (1, timestamp_at_hour(1), make_post_body(a=0))],
        POST_FEED_SCHEMA,
    )
    start_query = starter(labels.follow_posts, at("posts"), store, at("refused"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("pantrylens.streaming.runner.report", lambda *_, **__: 1 / 0)
        start_query().awaitTermination()
    assert read_stored_labels(spark, store, "n_writes")[0] == ("a", 1, 1)
    start_query().awaitTermination()
    expected = [("a", 1, 2, 2), ("b", 1, 2, 1), ("kept", 4, None, 0)]
    assert read_stored_labels(spark, store, "source_id", "n_writes") == expected
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_label_uses_latest_valid_version(
    spark, starter, documents, rules, model, store, at
):
    start_query = starter(
        labels.follow_documents, documents, rules, model, store, at("refused")
    )
    run_with_crash_and_restart(start_query, commit=4)
    assert read_stored_labels(spark, store, "source_id") == [
        ("a", 0, 1),
        ("b", 1, 5),
        ("kept", 4, None),
    ]
    quarantine_df = open_quarantine(spark, at("refused"), ["update_id"]).read()
    assert collect_sorted_rows(quarantine_df.select("update_id", "reason", "doc")) == [
        (6, "not_object", '{"x_100g":')
    ]


def test_running_moments(spark, starter, documents, rules, at):
    start_query = starter(statistics.follow_moments, documents, rules, at("moments"))
    run_with_crash_and_restart(start_query, commit=2)
    (row,) = statistics.open_moments_table(spark, at("moments")).read().collect()
    assert row[2:] == pytest.approx((4, 6.25, np.std([1, 9, 8, 7], ddof=1), 1, 9))


def test_daily_counts_use_utc_modification_date(
    spark, starter, documents, rules, model, at
):
    start_query = starter(
        statistics.follow_daily_counts, documents, rules, model, at("counts")
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        run_with_crash_and_restart(start_query, commit=2)
    assert collect_sorted_rows(
        statistics.open_daily_counts_table(spark, at("counts")).read()
    ) == [
        (date(2025, 3, 1), 1, 3, 2, 1),
        (date(2025, 3, 2), 0, 1, 1, 0),
    ]


@pytest.mark.parametrize(
    ("per_commit", "commit"), [(99, 2), (1, 5)], ids=["batches", "days"]
)
def test_day_spanning_multiple_batches_uses_start_of_day_centres(
    spark, starter, rules, model, at, monkeypatch, per_commit, commit
):
    monkeypatch.setattr(centres, "VERSIONS_PER_COMMIT", per_commit)
    append_parquet_file(
        at("documents"), [version(1, "a", 0, 1, 4)], DOCUMENT_FEED_SCHEMA
    )
    second_batch = [
        version(3, "a", 0, 25, 4.9),
        version(2, "a", 0, 2, 5.5),
        version(1, "a", 0, 1, 4),
    ]
    append_parquet_file(at("documents"), second_batch, DOCUMENT_FEED_SCHEMA)
    feed_path = append_parquet_file(at("documents"), second_batch, DOCUMENT_FEED_SCHEMA)
    start_query = starter(
        centres.follow_centres,
        feed_path,
        rules,
        model,
        at("history"),
        starting_weight=1,
    )
    run_with_crash_and_restart(start_query, commit)
    history_df = read_collection(spark, at("history"))
    daily_centres_df = history_df.selectExpr(
        "day(day)", "cluster", "centre[0]", "weight", "n_versions"
    )
    assert collect_sorted_rows(daily_centres_df) == [
        (1, 0, 2, 2, 1),
        (1, 1, 7.75, 2, 1),
        (2, 0, 2, 2, 1),
        (2, 1, pytest.approx(6.8), 3, 2),
    ]


def compute_expected_centres(versions):
    """Compute the test model's two centres after daily updates in date order, from weight 1."""
    positions, weights = np.array([0.0, 10.0]), np.ones(2)
    for day in sorted({row[3].date() for row in versions}):
        docs = [doc for *_, received_at, doc in versions if received_at.date() == day]
        values = np.array([json.loads(doc)["x_100g"] for doc in docs])
        assignments = np.abs(values[:, None] - positions).argmin(axis=1)
        weighted_sums = weights * positions + np.bincount(
            assignments, values, minlength=2
        )
        weights += np.bincount(assignments, minlength=2)
        positions = weighted_sums / weights
    return [
        pytest.approx(row) for row in zip(range(2), positions, weights - 1, strict=True)
    ]


def read_latest_centres(spark, model_path, history_path):
    latest_df = centres.latest_centres(spark, model_path, history_path)
    return collect_sorted_rows(
        latest_df.selectExpr("cluster", "centre[0]", "n_versions")
    )


def shuffled_versions(count):
    rng = np.random.default_rng(5)
    hours = rng.integers(0, 96, count).tolist()
    amounts = rng.uniform(3, 7, count).tolist()
    return [version(i, "a", 0, hours[i], amounts[i]) for i in range(count)]


@pytest.mark.parametrize(
    ("pace", "commit"),
    [(ONE_FILE_PER_BATCH, 3), (TriggerConfig(), 2)],
    ids=["files", "all"],
)
def test_centres_are_independent_of_file_order_and_batch_size(
    spark, rules, model, at, pace, commit
):
    versions = shuffled_versions(60)
    for offset in range(3):
        feed_path = append_parquet_file(
            at("documents"), versions[offset::3], DOCUMENT_FEED_SCHEMA
        )
    paths = feed_path, rules, model, at("history"), at("checkpoint")
    run_with_crash_and_restart(
        partial(centres.follow_centres, spark, *paths, 1, pace=pace), commit
    )
    assert read_latest_centres(spark, model, at("history")) == compute_expected_centres(
        versions
    )


def test_late_version_is_counted_on_its_received_date(
    spark, rules, model, at, monkeypatch
):
    monkeypatch.setattr(days, "MAX_PARTS", 2)
    versions = shuffled_versions(40)
    paths = (
        append_parquet_file(at("documents"), versions[:10], DOCUMENT_FEED_SCHEMA),
        rules,
        model,
        at("history"),
    )
    trigger = TriggerConfig(interval="50 milliseconds")
    query = centres.follow_centres(spark, *paths, at("checkpoint"), 1, pace=trigger)
    try:
        for end in (20, 30, 40):
            append_parquet_file(
                at("documents"), versions[end - 10 : end], DOCUMENT_FEED_SCHEMA
            )
            query.processAllAvailable()
            assert read_latest_centres(
                spark, model, at("history")
            ) == compute_expected_centres(versions[:end])
    finally:
        query.stop()


def test_stream_cleans_values_using_rule_bounds(spark, starter, documents, rules, at):
    start_query = starter(
        statistics.follow_moments, documents, rules, at("moments"), own_bounds=True
    )
    start_query().awaitTermination()
    (row,) = statistics.open_moments_table(spark, at("moments")).read().collect()
    assert row[2:4] == (4, np.mean([1, 9, 9, 9]))


def test_word_counts_update_as_files_arrive(spark, at):
    append_parquet_file(at("texts"), [("a b\n",), (None,)], TEXT_FEED_SCHEMA)
    trigger = TriggerConfig(interval="50 milliseconds")
    query = statistics.follow_words(
        spark, at("texts"), at("counts"), at("checkpoint"), trigger
    )
    table = statistics.open_word_counts_table(spark, at("counts"))
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]
        append_parquet_file(at("texts"), [("a b\n",), ("\nb",)], TEXT_FEED_SCHEMA)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read()) == [("", 1), ("a", 2), ("b", 3)]


@pytest.mark.parametrize(
    ("pace", "commit"),
    [(ONE_FILE_PER_BATCH, 12), (TriggerConfig(), 6)],
    ids=["files", "all"],
)
def test_drift_triggers_retraining_at_end_of_day(spark, rules, model, at, pace, commit):
    catalogue = {"lean": 0, "rich": 10} | {f"new{i}": 500 + i for i in range(4)}
    append_parquet_file(at("raw"), catalogue.items(), "_id string, x_100g double")
    store_path = label_store(
        spark, at("store"), {"lean": 0, "rich": 1, "new0": 1, "gone": 4}
    )
    rows_by_file = [
        [version(5, "d", 4, 75, 12), version(3, "c", 2, 25, 490)],
        [version(1, "a", 1, 1, 0.5), version(6, "e", 4, 75, 505)],
        [version(4, "lean", 3, 50, 510)],
        [version(2, "b", 1, 1, 1), version(7, "lean", 2, 75, 0)],
    ]
    for rows in rows_by_file:
        append_parquet_file(at("documents"), rows, DOCUMENT_FEED_SCHEMA)
    paths = (
        at("documents"),
        at("raw"),
        rules,
        model,
        store_path,
        at("workshop"),
        at("checkpoint"),
    )
    start_query = partial(
        retraining.follow_and_retrain, spark, *paths, min_versions=2, pace=pace
    )
    # The crash occurs at the fit log commit, after the catalogue has been relabelled.
    run_with_crash_and_restart(start_query, commit)
    workspace = retraining.RetrainingWorkspace(spark, at("workshop"))
    log_df = workspace.log.read().selectExpr(
        "day(day)", "generation", "day(judged_until)", "misfit"
    )
    assert collect_sorted_rows(log_df) == [
        (1, 0, 1, 0.625),
        (2, 0, 1, 480**2),
        (3, 1, 3, (480**2 + 500**2) / 2),
    ]
    low_cluster_ids = ["a", "b", "d", "rich"]
    high_cluster_ids = ["c", "e", "lean", "new0", "new1", "new2", "new3"]
    expected = (
        dict.fromkeys(low_cluster_ids, 0)
        | dict.fromkeys(high_cluster_ids, 1)
        | {"gone": 4}
    )
    assert dict(read_stored_labels(spark, store_path)) == expected
    relabelled_df = label(
        spark.read.parquet(at("raw")),
        load_model(spark, workspace.model_folder(1)),
        "_id",
    )
    assert dict(relabelled_df.collect())["rich"] == 0


def test_error_remaining_after_retraining_does_not_retrigger_retraining():
    retrained_status = retraining.Status(generation=1, baseline=30.0)
    day = date(2025, 3, 1)
    assert not retrained_status.after(
        day, 10, 10 * 50.0, limit=2, min_versions=5
    ).retrained
    assert (
        retrained_status.after(day, 10, 10 * 70.0, limit=2, min_versions=5).generation
        == 2
    )
