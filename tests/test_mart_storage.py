"""Tests that mart jobs use a fraction of the storage required by uncompressed JSON."""

import gzip
import json
from pathlib import Path

import pytest

from pantrylens.plans import mart
from pantrylens.queries import dataset, deliveries, labels
from pantrylens.sources.files import Folder
from pantrylens.sources.mart import Mart
from pantrylens.sources.models import REGISTRY_SCHEMA
from tests.support import LABELS, append_parquet_file, collect_sorted_rows

RARE_NUTRIENTS = [f"trace_element_{number}_100g" for number in range(20)]
NUTRIENTS = [*deliveries.SHOWN_NUTRIENTS, *RARE_NUTRIENTS]
RAW_AMOUNTS = {
    f"p{number}": (number / 8, 10.0 * (number % 2), 1.5) for number in range(6000)
}
CLEANED_AMOUNTS = {
    key: [*amounts, *[0.0] * len(RARE_NUTRIENTS)]
    for key, amounts in RAW_AMOUNTS.items()
}
UNCOMPRESSED_JSON_BYTES = sum(
    len(
        json.dumps(
            {"_id": key, **dict(zip(NUTRIENTS, row, strict=True))},
            separators=(",", ":"),
        )
    )
    for key, row in CLEANED_AMOUNTS.items()
)


@pytest.fixture
def tables(at, monkeypatch):
    """Create an input data directory and redirect query output to the test's `work` directory."""
    schema = ", ".join(["_id string", *(f"{name} double" for name in NUTRIENTS)])
    rows = [
        (key, *amounts, *[None] * len(RARE_NUTRIENTS))
        for key, amounts in RAW_AMOUNTS.items()
    ]
    append_parquet_file(at("tables/products_raw.parquet"), rows, schema)
    monkeypatch.setattr(dataset, "new_folder", lambda spark, purpose: at("work"))
    return at("tables")


def test_fetch_writes_uncompressed_records_from_compressed_mart(spark, tables, at):
    fetched = deliveries.fetch_mart_slice(spark, tables).collect()
    assert {row.fetch_no for row in fetched} == {1, 2, 3}
    assert all(row.nutrients == CLEANED_AMOUNTS[row._id] for row in fetched)
    files = Path(at("work/fetch-1")).glob("part-*")
    keys = [
        json.loads(line)["_id"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert sorted(keys) == sorted(row._id for row in fetched if row.fetch_no == 1)
    assert Folder(spark, at("work")).size() < UNCOMPRESSED_JSON_BYTES / 5


def test_scoring_labels_every_product_from_compressed_mart(spark, tables, at):
    model = ("current", ["fat_100g"], [0], [1], [[0], [10]])
    append_parquet_file(f"{tables}/saved_models.parquet", [model], REGISTRY_SCHEMA)
    append_parquet_file(
        f"{tables}/products_clusters.parquet", [("p0", 4), ("kept", 4)], LABELS
    )
    expected = {key: int(fat > 0) for key, (_, fat, _) in RAW_AMOUNTS.items()} | {
        "kept": 4
    }
    assert collect_sorted_rows(labels.score_mart_slices(spark, tables)) == sorted(
        expected.items()
    )
    assert Folder(spark, at("work")).size() < UNCOMPRESSED_JSON_BYTES / 5


def test_compressed_mart_preserves_all_products_and_fields(spark, tables, at):
    published_df = deliveries.publish_mart_slices(spark, tables).drop("slice_index")
    expected = [
        (key, 1 + len(NUTRIENTS), *amounts) for key, amounts in RAW_AMOUNTS.items()
    ]
    assert collect_sorted_rows(published_df) == sorted(expected)
    assert Folder(spark, at("work")).size() < UNCOMPRESSED_JSON_BYTES / 10


def test_uncompressed_snapshot_remains_readable(spark, tables, at):
    mart.publish_mart(spark, f"{tables}/products_raw.parquet", at("mart"), slices=2)
    snapshot = Mart(spark, at("mart")).snapshot()
    for file in list(Path(snapshot.location).glob("*/part-*")):
        file.with_suffix("").write_bytes(gzip.decompress(file.read_bytes()))
        file.unlink()
    assert collect_sorted_rows(snapshot.fetch([0, 1])) == sorted(
        (key, *row) for key, row in CLEANED_AMOUNTS.items()
    )
