"""Serialization of WARC 1.1 records and Zstandard-compressed WARC files.

Each file starts with a skippable frame containing the dictionary, followed by one frame per record.
This allows random access to any record given only its offset and the dictionary.
"""

import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple, Self

import zstandard

# Magic number of the skippable dictionary frame, from the WARC Zstandard specification.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
FRAME_HEADER_FORMAT = "<II"
HEADER_BYTES = struct.calcsize(FRAME_HEADER_FORMAT)
VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
READ_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record with named header fields and a content block."""

    fields: Mapping[str, object]
    block: bytes

    def encode(self) -> bytes:
        """Serialize the record, omitting fields whose value is None."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        return (
            "\r\n".join([VERSION, *lines]).encode()
            + BLANK_LINE
            + self.block
            + BLANK_LINE
        )

    @classmethod
    def decode(cls, data: bytes) -> Self:
        """Parse a record serialized by `encode`. All field values are returned as strings."""
        header, _, body = data.partition(BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        if version != VERSION or body[int(fields["Content-Length"]) :] != BLANK_LINE:
            raise ValueError("a frame does not hold exactly one WARC record")
        return cls(fields, body[: -len(BLANK_LINE)])


class ArchiveWriter:
    """Appends records to a new archive."""

    def __init__(self, stream: BinaryIO, dictionary: bytes, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        header = struct.pack(
            FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dictionary)
        )
        self.size = stream.write(header + dictionary)

    def append(self, record: Record) -> tuple[int, int]:
        """Write a record and return the offset and length of its frame."""
        length = self._stream.write(self._compressor.compress(record.encode()))
        self.size += length
        return self.size - length, length


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, Record]]:
    """Yield (frame offset, record) pairs. Raise an error if the archive is truncated or corrupt."""
    magic, size = struct.unpack(
        FRAME_HEADER_FORMAT, stream.read(HEADER_BYTES).ljust(HEADER_BYTES)
    )
    if magic != DICTIONARY_FRAME_MAGIC or len(dictionary := stream.read(size)) < size:
        raise ValueError("the archive does not begin with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    position, buffer = HEADER_BYTES + size, b""
    while buffer := buffer or stream.read(READ_CHUNK_BYTES):
        frame = decompressor.decompressobj()
        chunks = []
        offset = position
        while not frame.eof:
            if not (buffer := buffer or stream.read(READ_CHUNK_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(frame.decompress(buffer))
            position += len(buffer) - len(frame.unused_data)
            buffer = frame.unused_data
        yield offset, Record.decode(b"".join(chunks))
