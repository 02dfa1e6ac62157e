"""Tests for writing pages to WARC archives and reading them back."""

import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from pantrylens.llm.warc import read_pages, read_records, write_archives
from pantrylens.llm.warc_records import read_archive
from pantrylens.sources.tables import create_local_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import collect_sorted_rows

COLUMNS = "page_id bigint, url string, html string"


def page(number):
    """Build a synthetic page row with shared boilerplate and a short unique body."""
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in random_words("menu", 30)
    )
    html = f"<html><nav>{menu}</nav><p>{' '.join(random_words(number, 20))}</p></html>"
    return number, f"https://example.org/{number}", html


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, at):
    large, small = "é" * 500, "x" * 999
    # One payload deliberately mimics a WARC record boundary.
    payloads = [
        large,
        large,
        large,
        small,
        small,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "y" * 5_000_000,
    ]
    rows = [
        (n, f"https://example.org/{n}", html)
        for n, html in enumerate(payloads + EDGE_CASE_TEXTS)
    ]
    write_archives(create_local_dataframe(spark, rows, COLUMNS), at("with space"))
    pages_df = read_pages(spark, at("with space"))
    columns = (
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    )
    assert collect_sorted_rows(pages_df.select(*columns)) == [
        (
            n,
            url,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            2 if n < 2 else None,
        )
        for n, url, html in rows
        for payload in [(html or "").encode()]
    ]
    revisits_df = read_records(spark, at("with space")).filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted_rows(revisits_df.select("page_id", "payload")) == [
        (0, None),
        (1, None),
    ]


def test_archive_has_dictionary_frame_and_one_frame_per_record(spark, at):
    pages_df = create_local_dataframe(spark, map(page, range(300)), COLUMNS).coalesce(1)
    index = write_archives(pages_df, at("archives")).collect()
    (archive_path,) = Path(at("archives")).glob("*.warc.zst")
    archive_bytes = archive_path.read_bytes()
    magic, size, dictionary_magic = struct.unpack_from("<III", archive_bytes)
    assert (magic, dictionary_magic) == (0x184D2A5D, 0xEC30A437)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive_bytes[8 : 8 + size])
    )
    for entry in index:
        record = decompressor.decompress(
            archive_bytes[entry.offset : entry.offset + entry.length]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(page(entry.page_id)[2].encode() + b"\r\n\r\n")
        assert entry.length < len(zstandard.compress(record)) / 2
    with pytest.raises(ValueError, match="ends inside"):
        list(read_archive(io.BytesIO(archive_bytes[:-3])))
    with pytest.raises(ValueError, match="dictionary frame"):
        list(read_archive(io.BytesIO(archive_bytes[1:])))

    archive_path.with_name("pages-of-a-lost-task.warc.zst").write_bytes(archive_bytes)
    assert read_records(spark, at("archives")).count() == 300


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, at):
    large = "x" * 1000
    rows = [(None, None, large), (1, "a b\r\nX: ü", large), (2, None, large)] * 2
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, COLUMNS),
        "text",
        "content",
        "original",
        "label",
    )
    write_archives(pages_df, at("archives"))
    actual_df = read_pages(spark, at("archives")).select(
        "page_id", "url", "refers_to", "payload_bytes"
    )
    encoded_url = "a%20b%0D%0AX:%20%C3%BC"
    expected = [(None, None, 2, 1000), (1, encoded_url, 2, 1000), (2, None, None, 1000)]
    assert collect_sorted_rows(actual_df) == [row for row in expected for _ in range(2)]


def test_empty_dataframe_round_trips(spark, at):
    assert (
        write_archives(
            create_local_dataframe(spark, [], COLUMNS), at("archives")
        ).collect()
        == []
    )
    assert read_pages(spark, at("archives")).collect() == []
