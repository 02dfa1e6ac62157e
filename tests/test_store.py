"""Test versioned tables, the label store and stored collections."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pantrylens.operators import merging
from pantrylens.plans.ingest import apply_updates
from pantrylens.sources import store, workspace
from pantrylens.sources.collections import read_collection
from pantrylens.sources.labels import LabelStore, to_label_writes
from pantrylens.sources.store import Batch, StoredTable
from pantrylens.sources.tables import DOCUMENT_FEED_SCHEMA, create_local_dataframe
from tests.support import (
    LABELS,
    SimulatedCrash,
    append_parquet_file,
    timestamp_at_hour,
    label_store,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stop_before_commit,
)


@pytest.fixture
def counts(spark):
    return lambda **values: create_local_dataframe(
        spark, values.items(), "key string, n bigint"
    )


@pytest.fixture
def totals(spark, at):
    return StoredTable(
        spark, at("totals"), partial(merging.sum_per_key, keys=["key"], summed=["n"])
    )


def test_reads_are_snapshot_isolated(totals, counts):
    totals.replace(counts(a=1))
    snapshot_df = totals.read()
    totals.replace(counts(b=2))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(totals.read())) == (
        [("a", 1)],
        [("b", 2)],
    )
    assert len(totals.unused_folders()) == 1


def test_append_and_upsert_share_merge_semantics(totals, counts):
    totals.append(counts(a=1).union(counts(a=1)))
    totals.append(counts(a=1, b=1))
    assert collect_sorted_rows(totals.read()) == [("a", 3), ("b", 1)]
    assert totals.upsert(counts(b=1, c=1)) == 3
    assert collect_sorted_rows(totals.read()) == [("a", 3), ("b", 2), ("c", 1)]
    assert len(totals.version().parts) == 1


def test_batch_writes_are_idempotent_per_stream(totals, counts):
    for batch in [
        Batch("x", 0),
        Batch("x", 0),
        Batch("y", 0),
        Batch("x", 1),
        Batch("x", 0),
    ]:
        totals.append(counts(a=1), batch)
    totals.upsert(counts(a=1), Batch("y", 0))
    assert collect_sorted_rows(totals.read()) == [("a", 3)]


def test_failed_or_interrupted_write_leaves_table_unchanged(totals, counts):
    totals.replace(counts(a=1))
    with pytest.raises(Exception, match="made-up failure"):
        totals.replace(
            totals.read().withColumn(
                "n", F.raise_error(F.lit("made-up failure")).cast("bigint")
            )
        )
    with stop_before_commit(1), pytest.raises(SimulatedCrash):
        totals.upsert(counts(a=5))
    assert collect_sorted_rows(totals.read()) == [("a", 1)]


def test_commit_from_stale_version_is_rejected(totals, counts):
    stale_version = totals.version()
    totals.replace(counts(a=1))
    with pytest.raises(FileExistsError):
        totals.commit(stale_version, [], counts().schema)


def test_compaction_does_not_rewrite_large_base_part(totals, counts, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    totals.replace(counts(**{f"k{i}": 1 for i in range(50)}))
    (base_part,) = totals.version().parts
    for _ in range(5):
        totals.append(counts(k0=1))
    assert totals.version().parts[0] == base_part
    assert len(totals.version().parts) <= 3
    assert collect_sorted_rows(totals.read().filter("n > 1")) == [("k0", 6)]


def test_read_before_commit_and_schema_mismatch_raise(spark, counts, at):
    table = StoredTable(spark, at("plain"))
    with pytest.raises(FileNotFoundError, match="nothing has been committed"):
        table.read()
    table.append(counts(a=1))
    with pytest.raises(ValueError, match="stored with other types: n"):
        table.append(counts(a=1).withColumn("n", F.lit("text")))


def test_reading_keyed_table_without_merge_function_raises(spark, totals, counts, at):
    totals.append(counts(a=1))
    totals.append(counts(a=1))
    with pytest.raises(ValueError, match="merge"):
        read_collection(spark, at("totals"))


def test_relabel_overrides_posted_labels_but_preserves_their_timestamps(spark, at):
    labels = LabelStore(spark, at("labels"))

    def make_post_writes(day, **clusters):
        df = create_local_dataframe(spark, clusters.items(), LABELS)
        return to_label_writes(df, "post", written_at=F.lit(f"2025-03-{day:02d}"))

    labels.append(make_post_writes(5, a=1, b=1))
    assert (
        labels.relabel(
            create_local_dataframe(spark, [("a", 2), ("b", 2), ("c", 2)], LABELS)
        )
        == 3
    )
    labels.append(make_post_writes(4, a=3).union(make_post_writes(6, b=3)))
    assert (
        labels.label_missing(
            create_local_dataframe(spark, [("a", 4), ("d", 4)], LABELS), lambda df: df
        )
        == 1
    )
    assert labels.relabel(create_local_dataframe(spark, [], LABELS)) == 0
    assert dict(labels.labels().collect()) == {"a": 2, "b": 3, "c": 2, "d": 4}


def test_relabel_writes_only_changed_labels(spark, at):
    labels = LabelStore(
        spark, label_store(spark, at("labels"), {"a": 1, "b": 1, "c": 1})
    )
    assert (
        labels.relabel(
            create_local_dataframe(spark, [("a", 1), ("b", 2), ("d", 1)], LABELS)
        )
        == 3
    )
    assert [part.rows for part in labels.version().parts] == [3, 2]
    assert dict(labels.labels().collect()) == {"a": 1, "b": 2, "c": 1, "d": 1}


@pytest.fixture
def update(spark, at):
    """Return a function that appends (update_id, _id, doc) versions and applies the whole feed."""
    raw_path = append_parquet_file(
        at("raw"), [(key, 1) for key in "abc"], "_id string, fat_100g double"
    )

    def append_and_apply(*versions):
        rows = [
            (
                update_id,
                key,
                timestamp_at_hour(update_id),
                timestamp_at_hour(update_id),
                doc,
            )
            for update_id, key, doc in versions
        ]
        feed_path = append_parquet_file(at("feed"), rows, DOCUMENT_FEED_SCHEMA)
        return apply_updates(
            spark, feed_path, at("collection"), at("refused"), start_from=raw_path
        )

    return append_and_apply


def test_updates_are_incremental_after_initial_full_write(spark, update, tmp_path, at):
    assert update((1, "a", '{"fat_100g":2}'), (2, "b", "{"))["products_written"] == 3
    assert update((3, "a", '{"fat_100g":3}'), (4, "d", "{}"))["products_written"] == 2
    assert update((5, "d", '{"fat_100g":4}'))["products_written"] == 1
    written_paths = set(tmp_path.glob("*/data/*"))
    assert update() == {"products_written": 0, "malformed_documents": 0}
    assert set(tmp_path.glob("*/data/*")) == written_paths
    stored_df = read_collection(spark, at("collection")).select("_id", "fat_100g")
    assert collect_sorted_rows(stored_df) == [("a", 3), ("b", 1), ("c", 1), ("d", 4)]


def test_concurrent_commit_between_read_and_write_fails_job(
    spark, update, at, monkeypatch
):
    update()
    labels = LabelStore(spark, label_store(spark, at("labels"), {"a": 1}))
    original_read = StoredTable.read

    def read_with_concurrent_commit(table, version=None):
        df = original_read(table, version)
        latest_version = table.version()
        table.commit(latest_version, latest_version.parts, df.schema)
        return df

    monkeypatch.setattr(StoredTable, "read", read_with_concurrent_commit)
    with pytest.raises(FileExistsError, match="collection"):
        update((1, "a", "{}"))
    with pytest.raises(FileExistsError, match="labels"):
        labels.relabel(create_local_dataframe(spark, [("a", 2)], LABELS))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2**20, True), (100, False)])
def test_merge_on_read_broadcasts_only_small_deltas(
    spark, at, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_BYTES", limit)
    initial_labels = {f"p{i}": 0 for i in range(50)}
    labels = LabelStore(spark, label_store(spark, at("labels"), initial_labels))
    for changes in ({"p1": 1, "new": 1}, {"p1": 2}):
        labels.append(
            to_label_writes(
                create_local_dataframe(spark, changes.items(), LABELS), "post"
            )
        )
    assert ("Broadcast" in get_physical_plan(labels.read())) == is_broadcast
    assert collect_sorted_rows(labels.labels()) == sorted(
        (initial_labels | {"p1": 2, "new": 1}).items()
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2**20, True), (100, False)])
def test_upsert_broadcasts_only_small_key_sets(
    spark, counts, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = merging.upsert(counts(a=0, b=1), counts(b=2, c=3), "key")
        assert ("Broadcast" in get_physical_plan(merged_df)) == is_broadcast
        assert collect_sorted_rows(merged_df) == [("a", 0), ("b", 2), ("c", 3)]


def test_materialize_writes_to_checkpoint_dir(spark, counts):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in workspace.materialize(counts(a=1), "test").inputFiles()
    )


def test_non_local_master_requires_checkpoint_dir():
    class FakeYarnSession:
        conf = {}
        master = "yarn"
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(FakeYarnSession())


def test_read_collection_supports_json_lines(spark, at):
    Path(at("raw.jsonl")).write_text(
        '{"_id":"a","fat_100g":1}\n{"_id":"b","rare_100g":"2"}\n'
    )
    assert collect_sorted_rows(read_collection(spark, at("raw.jsonl"))) == [
        ("a", 1, None),
        ("b", None, "2"),
    ]
