"""Tests for decoding, scoring and auditing fetched slices. Failed and malformed responses are synthetic."""

import pytest

from pantrylens.operators.fetches import audit_deliveries, decode_fetches
from pantrylens.plans.scoring import RECORD_KEYS, score_fetches
from pantrylens.sources.labels import read_labels
from pantrylens.sources.models import save_model
from pantrylens.sources.store import open_quarantine
from pantrylens.sources.tables import SLICE_FEED_SCHEMA, create_local_dataframe
from tests.support import (
    SimulatedCrash,
    append_parquet_file,
    timestamp_at_hour,
    label_store,
    make_model,
    collect_sorted_rows,
    stop_before_commit,
)

FETCHES = [
    (1, 1, 0, timestamp_at_hour(1), 500, '[{"_id":"a","x":10}]'),
    (2, 1, 0, timestamp_at_hour(1), 200, "[]"),
    (
        3,
        1,
        1,
        timestamp_at_hour(3),
        200,
        '[{"_id":"a","x":1},{"_id":"b","x":9},{"_id":"b","x":2}]',
    ),
    (
        4,
        1,
        2,
        timestamp_at_hour(2),
        200,
        '[{"_id":"a","x":9},{"_id":"c","x":9},{"x":1}]',
    ),
    (5, 2, 0, timestamp_at_hour(4), 200, '[{"_id":"c","x":"1"}]'),
    (6, 2, 1, timestamp_at_hour(4), None, None),
]
CLUSTER_BY_ID = {"a": 0, "b": 0, "c": 1, "kept": 4}


@pytest.fixture
def job(spark, at):
    save_model(spark, make_model(["x"], [[0], [10]]), at("model"))
    label_store(spark, at("store"), {"a": 4, "kept": 4})
    append_parquet_file(at("fetches"), FETCHES, SLICE_FEED_SCHEMA)
    return lambda: score_fetches(
        spark, at("fetches"), at("model"), at("store"), at("refused")
    )


def test_feature_vectors_are_assembled_by_name_from_numeric_fields_only(spark):
    expected_by_record = {
        '{"b-2":2,"extra":[{}],"a.1":1e0}': ([1, 2], None),
        '{"_id":5,"a.1":-0.25,"b-2":123456789012345678901234567890}': (
            [-0.25, 1.2345678901234568e29],
            None,
        ),
        '{"a.1":1}': (None, "b-2"),
        '{"A.1":1,"b-2":2}': (None, "a.1"),
        '{"a.1":null,"b-2":"2"}': (None, "a.1"),
        '{"a.1":1,"b-2":"NaN"}': (None, "b-2"),
        '{"a.1":1,"b-2":true}': (None, "b-2"),
        '{"b-2":{"a.1":1},"a.1":1}': (None, "b-2"),
        '[{"a.1":1,"b-2":2}]': (None, "a.1"),
        "null": (None, "a.1"),
    }
    bodies = [f"[{record}]" for record in expected_by_record] + [
        f"[{','.join(expected_by_record)}]"
    ]
    fetches = [
        (payload_id, 1, 0, timestamp_at_hour(0), 200, body)
        for payload_id, body in enumerate(bodies)
    ]
    decoded_df = decode_fetches(
        create_local_dataframe(spark, fetches, SLICE_FEED_SCHEMA), ["a.1", "b-2"]
    )
    actual_rows = (
        decoded_df.orderBy("payload_id", "position")
        .select("features", "bad_input")
        .collect()
    )
    assert actual_rows == [*expected_by_record.values()] * 2


def test_scoring_quarantines_failures_and_continues(spark, job, at):
    assert job() == {"slices_done": 6, "rows_done": 5, "set_aside": 4}
    assert dict(read_labels(spark, at("store")).collect()) == CLUSTER_BY_ID
    rejected_df = open_quarantine(spark, at("refused"), RECORD_KEYS).read()
    assert collect_sorted_rows(
        rejected_df.select("payload_id", "position", "reason", "bad_input", "body")
    ) == [
        (1, None, "failed_fetch", None, FETCHES[0][-1]),
        (4, 2, "no_id", None, None),
        (5, 0, "bad_input", "x", None),
        (6, None, "failed_fetch", None, None),
    ]


def test_rerun_scores_only_new_fetches(spark, job, at):
    job()
    assert job() == {"slices_done": 0, "rows_done": 0, "set_aside": 0}
    append_parquet_file(
        at("fetches"),
        [(7, 3, 0, timestamp_at_hour(0), 200, '[{"_id":"a","x":9},{"_id":"d","x":9}]')],
        SLICE_FEED_SCHEMA,
    )
    assert job() == {"slices_done": 1, "rows_done": 2, "set_aside": 0}
    assert dict(read_labels(spark, at("store")).collect()) == CLUSTER_BY_ID | {"d": 1}


def test_new_model_triggers_full_rescore(spark, job, at):
    job()
    save_model(spark, make_model(["x"], [[10], [0]]), at("model"))
    assert job()["slices_done"] == 6
    assert dict(read_labels(spark, at("store")).collect()) == {
        "a": 1,
        "b": 1,
        "c": 0,
        "kept": 4,
    }


def test_reinitialized_store_triggers_full_rescore(spark, job, at):
    job()
    label_store(spark, at("store"), {"kept": 4})
    job()
    assert dict(read_labels(spark, at("store")).collect()) == CLUSTER_BY_ID


@pytest.mark.parametrize("commit", [2, 3])
def test_rerun_after_crash_loses_no_labels(spark, job, at, commit):
    with stop_before_commit(commit), pytest.raises(SimulatedCrash):
        job()
    job()
    assert dict(read_labels(spark, at("store")).collect()) == CLUSTER_BY_ID


def test_delivery_audit(spark):
    def make_fetch(run_id, slice_index, *keys, status=200):
        return (
            run_id,
            slice_index,
            timestamp_at_hour(0),
            status,
            "[" + ",".join(f'{{"_id":{key}}}' for key in keys) + "]",
        )

    fetches = [
        *(make_fetch(1, slice_index) for slice_index in range(70)),
        make_fetch(2, 0, '"a"', '"b"', "7", "null"),
        make_fetch(2, 0, '"a"', '"b"'),
        make_fetch(2, 1, '"b"', '"B"', "7"),
        make_fetch(2, 2, '"c"', status=503),
        make_fetch(2, 65, '"d"'),
        make_fetch(3, 70, '"a"'),
        make_fetch(3, -1, '"a"'),
    ]
    feed_df = create_local_dataframe(
        spark,
        [(payload_id, *row) for payload_id, row in enumerate(fetches)],
        SLICE_FEED_SCHEMA,
    )
    assert collect_sorted_rows(audit_deliveries(feed_df, slices=70)) == [
        (1, 70, 0, 70, None, 0, 0),
        (2, 5, 1, 3, 2, 4, 1),
        (3, 2, 2, 0, 0, 0, 0),
    ]
