"""Write web pages to dictionary-compressed WARC archives, and read them back.

Tasks stream the archives through PyArrow's file systems, so the location may be a shared mount,
HDFS, S3 or Google Cloud Storage.
"""

import base64
import hashlib
import posixpath
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.llm.batches import CHUNK_BYTES, Columns, map_batches, iter_text_chunks
from pantrylens.llm.dictionaries import DICTIONARY_BYTES, train_dictionary
from pantrylens.llm.salting import salted_join
from pantrylens.llm.sampling import sample_texts
from pantrylens.llm.tables import broadcast_if_small, settle
from pantrylens.llm.warc_records import BLANK_LINE, ArchiveWriter, Record, read_archive
from pantrylens.operators.merging import shuffle_join
from pantrylens.sources.files import Folder

# The WARC 1.1 revisit profile for unchanged content.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
PLACEHOLDER_URL = "about:invalid"
INDEX = "index"
BUFFER_BYTES = 1 << 20

INDEX_SCHEMA = (
    "page_id bigint, record_type string, archive string, offset bigint, length bigint"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, original_id string, "
    "archive string, offset bigint, payload_bytes bigint, payload_digest string, payload binary"
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive options. `sample_pages` and `sample_bytes` cap the dictionary training sample."""

    least_revisit_bytes: int = 1000
    dictionary_bytes: int = DICTIONARY_BYTES
    level: int = 3
    sample_pages: int = 4000
    sample_bytes: int = 12 << 20
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def date(self) -> str:
        """The capture timestamp in `WARC-Date` format."""
        return self.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_archives(
    pages: DataFrame, location: str, settings: ArchiveSettings | None = None
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.zst` files in a new folder.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the largest id is
    stored, and the others become revisit records. Returns the record index, which is also written
    to the folder. Only indexed archives are read, so task retries and failures are safe.

    A null `html` becomes an empty payload. Null ids and URLs round-trip as null, and a null id
    sorts lowest. Whitespace and non-ASCII characters in URLs are percent-encoded. Duplicate rows
    each get a record, and long pages are not truncated. Other columns are ignored, and empty input
    produces only an empty index.
    """
    spark, settings = pages.sparkSession, settings or ArchiveSettings()
    folder = Folder(spark, location)
    uri = folder.uri()
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("text")
    pages = pages.select(F.col("page_id").cast("bigint"), "url", payload)
    dictionary = _train_compression_dictionary(pages, settings)
    index = map_batches(
        _with_revisit_targets(pages, settings.least_revisit_bytes),
        lambda batches: _write_archive(batches, uri, dictionary, settings),
        INDEX_SCHEMA,
    )
    index.write.parquet(folder.child(INDEX))
    return spark.read.parquet(folder.child(INDEX))


def read_records(
    spark: SparkSession, location: str, *, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records in a folder's archives without resolving revisits.

    Payload size and SHA-1 are computed from the bytes read. Both are null for revisit records,
    which have `original_id` instead.
    """
    folder = Folder(spark, location)
    uri = folder.uri()
    archive_names = spark.read.parquet(folder.child(INDEX)).select("archive").distinct()
    return map_batches(
        archive_names.repartition(max(archive_names.count(), 1)),
        lambda batches: _read_archives(batches, uri, payloads),
        RECORD_SCHEMA,
    )


def read_pages(
    spark: SparkSession, location: str, *, payloads: bool = True
) -> DataFrame:
    """Read all pages, resolving revisits to the original's payload and page id (`refers_to`)."""
    records = settle(read_records(spark, location, payloads=payloads), "records")
    page_cols = ["page_id", "url", "record_type", "archive", "offset"]
    payload_cols = [
        "payload_bytes",
        "payload_digest",
        *(["payload"] if payloads else []),
    ]
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select(
        *page_cols, "original_id"
    )
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        *payload_cols,
        F.col("page_id").alias("refers_to"),
    ).dropDuplicates(["original_id"])
    revisited = shuffle_join(
        originals, revisits.groupBy("original_id").count(), "original_id"
    )
    resolved = salted_join(revisits, revisited, "original_id", "left").drop(
        "original_id"
    )
    return resolved.unionByName(
        responses.select(*page_cols, *payload_cols), allowMissingColumns=True
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the id and URL of the original page that each page duplicates, if any.

    Duplicates are detected from digests alone. The join back to the payloads includes the page id
    in its key, which avoids skew even if a third of all pages share one payload.
    """
    hashed = pages.withColumn("content", F.unhex(F.sha2("text", 256)))
    digests = hashed.filter(F.octet_length("text") >= min_bytes).select(
        "content", "page_id", "url"
    )
    digests = settle(digests, "digests")
    originals = (
        digests.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("count"),
        )
        .filter("count > 1")
    )
    revisits = (
        salted_join(digests, originals, "content")
        .filter("NOT page_id <=> original.page_id")
        .selectExpr("content AS copied", "page_id AS copy_id", "original")
        .distinct()
    )
    row_bytes = 96 + F.coalesce(F.octet_length("original.url"), F.lit(0))
    revisits = broadcast_if_small(settle(revisits, "revisits"), row_bytes)
    joined = hashed.join(
        revisits, F.expr("content = copied AND page_id <=> copy_id"), "left"
    )
    return joined.select("page_id", "url", "text", "original")


def _train_compression_dictionary(pages: DataFrame, settings: ArchiveSettings) -> bytes:
    sample = sample_texts(
        pages.withColumn("label", F.lit(0)),
        settings.sample_pages,
        settings.sample_bytes,
    )
    records = [
        _build_page_record(page, settings.date).encode() for page in sample.to_pylist()
    ]
    return train_dictionary(records, settings.dictionary_bytes, settings.level)


def _build_page_record(page: dict, date: str) -> Record:
    payload = page["text"]
    original = page.get("original")
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return Record(
        fields,
        HTTP_HEADER_TEMPLATE % len(payload)
        + BLANK_LINE
        + (b"" if original else payload),
    )


def _record_id(*key_parts: object) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _encode_target_uri(url: str | None) -> str:
    return PLACEHOLDER_URL if url is None else quote(url, safe=string.punctuation)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    if (parts := urlsplit(uri)).scheme == "file":
        return FileSystem.from_uri(unquote(parts.path))
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _write_archive(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    dictionary: bytes,
    settings: ArchiveSettings,
) -> Iterator[Columns]:
    """Write a task's pages to a hidden temporary file, and rename it on completion."""
    chunks = iter_text_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    name = f"pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.zst"
    temp_path = posixpath.join(folder, f".{name}.open")
    date = settings.date
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        writer = ArchiveWriter(stream, dictionary, settings.level)
        writer.append(_build_warcinfo_record(name, date))
        for chunk in chain([first_chunk], chunks):
            records = [_build_page_record(page, date) for page in chunk.to_pylist()]
            offsets, lengths = zip(*map(writer.append, records), strict=True)
            record_types = [record.fields["WARC-Type"] for record in records]
            yield [
                chunk["page_id"],
                record_types,
                [name] * len(records),
                offsets,
                lengths,
            ]
    fs.move(temp_path, posixpath.join(folder, name))


def _build_warcinfo_record(filename: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: pantrylens\r\nformat: WARC File Format 1.1\r\n")


def _read_archives(
    batches: Iterator[pa.RecordBatch], uri: str, payloads: bool
) -> Iterator[Columns]:
    fs, folder = _resolve_filesystem(uri)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        path = posixpath.join(folder, name)
        rows = []
        buffered_bytes = 0
        with fs.open_input_stream(
            path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for offset, record in read_archive(stream):
                if record.fields["WARC-Type"] in ("response", "revisit"):
                    rows.append(
                        (
                            *_extract_header_fields(record),
                            name,
                            offset,
                            *_extract_payload_fields(record, payloads),
                        )
                    )
                    buffered_bytes += len(record.block)
                if buffered_bytes >= CHUNK_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows, strict=True))


def _extract_header_fields(record: Record) -> tuple:
    fields = record.fields
    page_id = fields.get("WARC-Page-ID")
    url = fields["WARC-Target-URI"]
    return (
        None if page_id is None else int(page_id),
        None if url == PLACEHOLDER_URL else url,
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        fields.get("WARC-Refers-To"),
    )


def _extract_payload_fields(record: Record, include_payload: bool) -> tuple:
    if record.fields["WARC-Type"] == "revisit":
        return None, None, None
    payload = record.block.partition(BLANK_LINE)[2]
    return (
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        payload if include_payload else None,
    )
