"""Tests for jobs that read from or write to MongoDB, using a fake connector."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from pantrylens.plans import ingest, mart, predictions, scoring
from pantrylens.sources.collections import read_collection
from pantrylens.sources.models import save_model
from pantrylens.sources.tables import POST_FEED_SCHEMA, SLICE_FEED_SCHEMA
from tests.support import (
    append_parquet_file,
    timestamp_at_hour,
    make_model,
    make_post_body,
    collect_sorted_rows,
)

# Placeholder host; the tests never connect to it.
SERVER_URI = "mongodb://db.invalid"
RAW = f"{SERVER_URI}/food.raw"
LABELS = f"{SERVER_URI}/food.labels"
UPSERT_OPTIONS = {
    "connection.uri": LABELS,
    "operationtype": "replace",
    "overwrite": False,
}


@pytest.fixture
def received(spark, at):
    """Register the fake connector and return a function that checks write options and lists written documents."""
    log_path = at("connector.log")

    class FakeMongoDataSource(DataSource, DataSourceReader, DataSourceWriter):
        """Fake `mongodb` data source that returns three fixed documents and logs writes."""

        @classmethod
        def name(cls):
            return "mongodb"

        def schema(self):
            return "_id string, fat_100g string"

        def reader(self, schema):
            return self

        def read(self, partition):
            yield from [("a", "1"), ("b", "9"), ("c", None)]

        def writer(self, schema, overwrite):
            self.overwrite = overwrite
            return self

        def write(self, rows):
            if self.options.get("collection") == "locked":
                raise PermissionError("the collection is locked")
            options = {name.lower(): value for name, value in self.options.items()}
            with open(log_path, "a") as file:
                for row in rows:
                    entry = options | {"overwrite": self.overwrite}, row.asDict()
                    print(json.dumps(entry), file=file)
            return WriterCommitMessage()

    def get_written_documents(expected_options):
        entries = [json.loads(line) for line in Path(log_path).read_text().splitlines()]
        assert all(
            expected_options.items() <= options.items() for options, _ in entries
        )
        return sorted((document for _, document in entries), key=json.dumps)

    spark.dataSource.register(FakeMongoDataSource)
    return get_written_documents


@pytest.fixture
def model(spark, at):
    save_model(spark, make_model(["fat_100g"], [[0], [10]]), at("model"))
    return at("model")


@pytest.fixture
def posts(at):
    rows = [
        (1, timestamp_at_hour(2), make_post_body(a=3, b=3)),
        (2, timestamp_at_hour(1), make_post_body(a=4, c=4)),
        (3, timestamp_at_hour(9), "[1]"),
    ]
    return append_parquet_file(at("posts"), rows * 2, POST_FEED_SCHEMA)


@pytest.fixture
def fetches(at):
    def make_fetch_body(**fat_by_id):
        return json.dumps(
            [{"_id": key, "fat_100g": fat} for key, fat in fat_by_id.items()]
        )

    rows = [
        (8, 1, 0, timestamp_at_hour(2), 200, make_fetch_body(a=9, c=9)),
        (9, 1, 1, timestamp_at_hour(1), 200, make_fetch_body(a=1, d=None)),
    ]
    return append_parquet_file(at("fetches"), rows, SLICE_FEED_SCHEMA)


def test_ingest_export_overwrites_collection(spark, received, at):
    Path(at("export.tsv")).write_text("fat_100g\n1\n")
    assert ingest.ingest_export(spark, at("export.tsv"), RAW) == {"rows_read": 1}
    assert received({"connection.uri": RAW, "overwrite": True}) == [{"fat_100g": 1}]


def test_refreshed_labels_are_upserted(spark, received, model):
    assert scoring.refresh_labels(spark, RAW, model, LABELS)["rows_dropped"] == 1
    assert received(UPSERT_OPTIONS) == json.loads(make_post_body(a=0, b=1))


def test_mart_labels_are_upserted(spark, received, model, at):
    mart.publish_mart(spark, RAW, at("mart"))
    scoring.score_mart(spark, at("mart"), model, LABELS)
    assert received(UPSERT_OPTIONS) == json.loads(make_post_body(a=0, b=1))


def test_store_posts_upserts_latest_label_per_product(spark, received, posts, at):
    predictions.store_posts(spark, posts, LABELS, at("refused"))
    assert received(UPSERT_OPTIONS) == json.loads(make_post_body(a=3, b=3, c=4))


def test_score_fetches_upserts_latest_label_per_product(
    spark, received, fetches, model, at
):
    scoring.score_fetches(spark, fetches, model, LABELS, at("refused"))
    assert received(UPSERT_OPTIONS) == json.loads(make_post_body(a=1, c=1))


def test_upsert_labels_merges_both_feeds_into_named_collection(
    spark, received, posts, fetches, model, at
):
    common_args = spark, posts, fetches, model, SERVER_URI, "food"
    metrics = predictions.upsert_labels(*common_args, "labels", at("journal"))
    assert metrics == {"documents_sent": 3, "set_aside": 2}
    connection_options = {
        "connection.uri": SERVER_URI,
        "database": "food",
        "collection": "labels",
    }
    assert received(UPSERT_OPTIONS | connection_options) == json.loads(
        make_post_body(a=3, b=3, c=1)
    )
    rejected_df = read_collection(spark, at("journal/refused_records")).select(
        "_id", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [("d", "bad_input")]
    with pytest.raises(Exception, match="the collection is locked"):
        predictions.upsert_labels(*common_args, "locked", at("journal"))
