"""Vectorized word splitting and hashing, using NumPy offsets into the texts' UTF-8 bytes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = 0x20
# Odd multiplier (2**64 divided by the golden ratio) for combining word hashes into sequence hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + lengths[i])` for all `i`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. This is several times faster than hash-based `np.unique`."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def window_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each full sliding window of `window_size` symbols."""
    num_windows = max(len(symbols) - window_size + 1, 0)
    hashes = symbols[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= HASH_MULTIPLIER
        hashes += symbols[offset : offset + num_windows]
    return hashes


def encode_utf8(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the concatenated bytes and their offsets.

    Null texts are treated as empty.
    """
    dtype = pa.large_binary()
    prefix, suffix, sep = (pa.scalar(part, dtype) for part in (before, after, b""))
    wrapped = pc.binary_join_element_wise(
        prefix, texts.cast(dtype).fill_null(b""), suffix, sep
    )
    if isinstance(wrapped, pa.ChunkedArray):
        wrapped = wrapped.combine_chunks()
    _, offsets_buffer, data = wrapped.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(wrapped) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Word `j` is `data[starts[j]:ends[j]]`, and text `i` contains words `bounds[i]:bounds[i+1]`.
    Text `i` starts at byte `text_bounds[i]` and has one space appended.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.of_bytes(*encode_utf8(texts, after=b" "))

    @classmethod
    def of_bytes(cls, data: np.ndarray, text_bounds: np.ndarray) -> Self:
        """Split concatenated text bytes into words. Each text must end in whitespace."""
        in_word = (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        return cls(
            padded, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def load(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read `sizes` bytes (at most eight) at each offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self.load(self.starts, sizes) + sizes.astype(np.uint64) * HASH_MULTIPLIER
        )
        remaining = np.flatnonzero(sizes > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            chunk = self.load(
                self.starts[remaining] + offset, sizes[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunk)
            remaining = remaining[sizes[remaining] > offset + 8]
        for i in remaining:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate all words with one space after each. Return the bytes and word offsets."""
        keep_mask = (self.data != SPACE) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        word_bytes = self.data[keep_mask][: offsets[-1]]
        word_bytes[offsets[1:] - 1] = SPACE
        return word_bytes.tobytes(), offsets
