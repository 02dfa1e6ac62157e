"""Tests for parsing and upserting product documents. Truncated and wrongly typed ones are synthetic."""

from datetime import date

import pytest

from pantrylens.operators.cleaning import RepairRule
from pantrylens.operators.documents import (
    decode_versions,
    infer_fields,
    extract_latest_nutrients,
)
from pantrylens.plans.ingest import apply_updates
from pantrylens.sources.collections import read_collection
from pantrylens.sources.tables import DOCUMENT_FEED_SCHEMA, create_local_dataframe
from tests.support import (
    INF,
    SimulatedCrash,
    append_parquet_file,
    timestamp_at_hour,
    collect_sorted_rows,
    stop_before_commit,
)

PRODUCT_COLUMNS = (
    "_id string, name string, checked date, score_100g int, salt_100g string"
)


def version(update_id, product_id, modified_hour, doc):
    return (
        update_id,
        product_id,
        timestamp_at_hour(modified_hour),
        timestamp_at_hour(99),
        doc,
    )


def test_infer_fields_counts_each_version_once(spark):
    versions = [
        version(
            1,
            "a",
            1,
            '{"n":1,"mix":"1","x_100g":1.5,"none":null,"deep":{"inner_100g":1}}',
        ),
        version(
            2,
            "a",
            2,
            '{"n":1e30,\n"mix":1,"x_100G":true,"none":null,"list":[],"N":null}',
        ),
        version(3, "b", 1, '{"cut":1'),
        version(4, "b", 1, '[{"wrapped":1}]'),
        version(5, "b", 1, '{"tail":1}}'),
        version(6, "b", 1, None),
    ]
    assert collect_sorted_rows(
        infer_fields(create_local_dataframe(spark, versions * 2, DOCUMENT_FEED_SCHEMA))
    ) == [
        ("N", 0, "null", False),
        ("deep", 1, "object", False),
        ("list", 1, "array", False),
        ("mix", 2, "mixed", False),
        ("n", 2, "number", False),
        ("none", 0, "null", False),
        ("x_100G", 1, "boolean", False),
        ("x_100g", 1, "number", True),
    ]


def test_extracts_nutrients_from_latest_valid_version_only(spark):
    latest_doc = (
        '{"new-k2_100g":" 1.5 ","low_100g":-3,"huge_100g":"Infinity","nan_100g":"NaN",'
        '"flag_100g":true,"list_100g":[1],"text_100g":"n/a","none_100g":null,"other":1}'
    )
    versions = [
        version(9, "a", 1, '{"old_100g":1}'),
        version(1, "a", 2, '{"tied_100g":1}'),
        version(2, "a", 2, latest_doc),
        version(3, "a", 3, '{"cut_100g":'),
        version(4, "b", 1, '{"old_100g":1}'),
        version(5, "b", 2, "{}"),
    ]
    assert collect_sorted_rows(
        extract_latest_nutrients(
            create_local_dataframe(spark, versions * 2, DOCUMENT_FEED_SCHEMA)
        )
    ) == [
        ("a", "huge_100g", INF),
        ("a", "low_100g", -3),
        ("a", "new-k2_100g", 1.5),
    ]


def test_decode_versions_applies_repair_rules(spark):
    expected_by_doc = {
        '{"a_100g":"2000","b_100g":1000}': ([1000, 7], False),
        '{"a_100g":" 1.5 ","b_100g":[3]}': ([0, 1.5], False),
        '{"b_100g":"-Infinity"}': ([8, 0], False),
        '{"c_100g":0}': ([0, 0], False),
        '{"a_100g":"NaN","b_100g":true,"deep":{"a_100g":1},"new_100g":1}': (
            None,
            False,
        ),
        '{"a_100g":1},{"a_100g":2}': (None, True),
        '[{"a_100g":1}]': (None, True),
        "null": (None, True),
    }
    feed_df = create_local_dataframe(
        spark,
        [version(i, "a", 1, doc) for i, doc in enumerate(expected_by_doc)],
        DOCUMENT_FEED_SCHEMA,
    )
    rules = {"a_100g": RepairRule(7), "b_100g": RepairRule(8), "c_100g": RepairRule(9)}
    decoded_df = decode_versions(feed_df, rules, ["b_100g", "a_100g"]).orderBy(
        "update_id"
    )
    assert decoded_df.select("features", "malformed").collect() == list(
        expected_by_doc.values()
    )


@pytest.fixture
def update(spark, at):
    products = [
        ("a", "old", date(2025, 1, 1), 1, "1"),
        ("kept", "same", None, 2, "n/a"),
    ]
    append_parquet_file(at("raw"), products, PRODUCT_COLUMNS)

    def run_update(feed_name, versions):
        append_parquet_file(at(feed_name), versions, DOCUMENT_FEED_SCHEMA)
        return apply_updates(
            spark, at(feed_name), at("collection"), at("refused"), start_from=at("raw")
        )

    return run_update


def test_updates_replace_entire_product_records(spark, update, at):
    versions = [
        version(
            1,
            "a",
            5,
            '{"name":7,"score_100g":2.5,"salt_100g":0.5,"unknown":1,"_id":"x"}',
        ),
        version(2, "a", 6, '{"name":"cut'),
        version(
            3, "new", 1, '{"name":" fresh ","checked":"2025-03-02","score_100g":"1e1"}'
        ),
    ]
    assert update("first", versions * 2) == {
        "products_written": 3,
        "malformed_documents": 1,
    }
    expected = [
        ("a", None, None, 2.5, "0.5", timestamp_at_hour(5), 1),
        ("kept", "same", None, 2, "n/a", None, None),
        ("new", " fresh ", date(2025, 3, 2), 10, None, timestamp_at_hour(1), 3),
    ]
    assert collect_sorted_rows(read_collection(spark, at("collection"))) == expected
    update("late", [*versions, version(4, "a", 4, '{"name":"late and older"}')])
    assert collect_sorted_rows(read_collection(spark, at("collection"))) == expected


def test_crash_during_update_leaves_collection_unchanged(spark, update, at):
    update("first", [version(1, "a", 1, '{"name":"first"}')])
    original_rows = collect_sorted_rows(read_collection(spark, at("collection")))
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        update("second", [version(2, "a", 2, '{"name":"second"}')])
    assert (
        collect_sorted_rows(read_collection(spark, at("collection"))) == original_rows
    )
