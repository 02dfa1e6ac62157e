"""Tests for label uploads. The malformed request bodies are synthetic test data."""

import json
import random

from pantrylens.operators.posts import audit_posts, build_change_log
from pantrylens.plans.predictions import export_payloads, read_payloads, store_posts
from pantrylens.sources.labels import read_labels
from pantrylens.sources.store import open_quarantine
from pantrylens.sources.tables import POST_FEED_SCHEMA, create_local_dataframe
from tests.support import (
    LABELS,
    NO_COALESCE_CONF,
    append_parquet_file,
    timestamp_at_hour,
    label_store,
    make_post_body,
    collect_sorted_rows,
    settings,
)

VALID_ELEMENT = '{"_id":"a","cluster":1}'
NON_ARRAY_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    VALID_ELEMENT,
    f"[{VALID_ELEMENT}",
    f"[{VALID_ELEMENT},]",
    f"[{VALID_ELEMENT}] x",
    f"[{VALID_ELEMENT}]]",
    f"[{VALID_ELEMENT}][{VALID_ELEMENT}]",
    f"[{VALID_ELEMENT}],[{VALID_ELEMENT}]",
    "[{'_id':'a','cluster':1}]",
    '[{"_id":"a","cluster":01}]',
    '[{"_id":"a","cluster":NaN}]',
    '[{"_id":"a","cluster":1,"note":"raw\ttab"}]',
    '[{"_id":"a\\q","cluster":1}]',
    json.dumps(f"[{VALID_ELEMENT}]"),
]
INVALID_ELEMENTS = [
    "null",
    "7",
    '""',
    "{}",
    f"[{VALID_ELEMENT}]",
    json.dumps(VALID_ELEMENT),
    '{"_id":null,"cluster":1}',
    '{"_id":4711,"cluster":1}',
    '{"_id":["a"],"cluster":1}',
    '{"_ID":"a","cluster":1}',
    '{"_id":"a","cluster":"1"}',
    '{"_id":"a","cluster":2.5}',
    '{"_id":"a","cluster":true}',
    '{"_id":"a","cluster":2147483648}',
    '{"_id":"a","cluster":{"cluster":1}}',
]
VALID_ELEMENTS = [
    '{"cluster":-2147483648,"_id":""}',
    '{"_id":"4711","cluster":2147483647,"more":{"_id":null}}',
    '\n{ "_id" : "\\u00e9\\"" ,\r\n "cluster" : 0 }\n',
]


def collect_audit_results(spark, bodies):
    rows = [
        (post_id, timestamp_at_hour(0), body) for post_id, body in enumerate(bodies)
    ]
    return [
        row[1:]
        for row in collect_sorted_rows(
            audit_posts(create_local_dataframe(spark, rows * 2, POST_FEED_SCHEMA))
        )
    ]


def test_post_body_must_be_single_valid_json_array(spark):
    assert collect_audit_results(spark, NON_ARRAY_BODIES) == [
        ("not_array", None, None, None)
    ] * len(NON_ARRAY_BODIES)


def test_audit_reports_invalid_element_count_and_first_position(spark):
    bodies = [
        f"[{VALID_ELEMENT},{invalid},{VALID_ELEMENT},{invalid}]"
        for invalid in INVALID_ELEMENTS
    ]
    assert collect_audit_results(spark, bodies) == [("bad_element", 4, 2, 1)] * len(
        bodies
    )


def test_unusual_but_valid_posts_are_accepted(spark):
    bodies = [" [ ] ", f"[{','.join(VALID_ELEMENTS)}]"]
    assert collect_audit_results(spark, bodies) == [
        ("accepted", 0, 0, None),
        ("accepted", 3, 0, None),
    ]


def test_store_posts_upserts_latest_labels_and_is_idempotent(spark, at):
    store = label_store(spark, at("store"), {"a": 0, "kept": 3})
    posts = [
        (9, timestamp_at_hour(1), make_post_body(a=9, b=9)),
        (2, timestamp_at_hour(2), make_post_body(a=1, A=-1)),
        (3, timestamp_at_hour(2), '[{"_id":"b","cluster":1},{"_id":"b","cluster":2}]'),
        (1, timestamp_at_hour(2), make_post_body(a=8, b=8)),
        (4, timestamp_at_hour(3), '[{"_id":"kept","cluster":1},null]'),
    ]
    append_parquet_file(at("posts"), posts * 2, POST_FEED_SCHEMA)
    for _ in range(2):
        metrics = store_posts(spark, at("posts"), store, at("refused"))
        assert metrics == {"posts_refused": 1, "products_named": 3}
        assert dict(read_labels(spark, store).collect()) == {
            "a": 1,
            "A": -1,
            "b": 2,
            "kept": 3,
        }
    quarantined_df = open_quarantine(spark, at("refused"), ["post_id"]).read()
    assert collect_sorted_rows(quarantined_df) == [
        (4, timestamp_at_hour(3), "bad_element", 1, posts[-1][2])
    ]


def test_change_log_tracks_hot_key_across_chunks(spark):
    rng = random.Random(5)
    posts, writes = [], []
    for post_id in range(150):
        timestamp = timestamp_at_hour(rng.randrange(4))
        labels = [
            {
                "_id": rng.choice(["hot", "hot", f"p{rng.randrange(40)}"]),
                "cluster": cluster,
            }
            for cluster in rng.choices(range(3), k=4)
        ]
        posts.append((post_id, timestamp, json.dumps(labels)))
        writes += [
            (timestamp, post_id, i, *label.values()) for i, label in enumerate(labels)
        ]
    initial_labels = {"hot": 7, "p1": 1, "idle": 2}
    current_labels = dict(initial_labels)
    expected = []
    for _, post_id, position, key, new in sorted(writes):
        old, current_labels[key] = current_labels.get(key), new
        action = "insert" if old is None else "unchanged" if old == new else "update"
        expected.append((post_id, position, key, old, new, action))
    with settings(spark, NO_COALESCE_CONF):
        feed_df = create_local_dataframe(spark, posts + posts[:20], POST_FEED_SCHEMA)
        change_log_df = build_change_log(
            feed_df, create_local_dataframe(spark, initial_labels.items(), LABELS)
        )
        assert collect_sorted_rows(change_log_df) == sorted(expected)


def test_payloads_are_batched_in_code_point_order(spark, at):
    keys = [
        "",
        'q"\\/',
        "tab\t",
        "Z",
        "\uff5e",
        "\U0001f600",
        *(f"k{n}" for n in range(95)),
    ]
    store = label_store(spark, at("store"), {key: len(key) for key in keys})
    with settings(spark, NO_COALESCE_CONF):
        export_payloads(spark, store, at("payloads"), size=10)
    labels = [{"_id": key, "cluster": len(key)} for key in sorted(keys)]
    batches = [labels[start : start + 10] for start in range(0, len(labels), 10)]
    assert collect_sorted_rows(read_payloads(spark, at("payloads"))) == [
        (
            index,
            len(batch),
            json.dumps(batch, separators=(",", ":"), ensure_ascii=False),
        )
        for index, batch in enumerate(batches)
    ]


def test_empty_store_exports_no_payloads(spark, at):
    export_payloads(spark, label_store(spark, at("store"), {}), at("payloads"))
    assert read_payloads(spark, at("payloads")).count() == 0
