"""Tokenization and hashed token features for span tagging."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from pantrylens.llm.crf import TokenSequences
from pantrylens.llm.words import HASH_MULTIPLIER, SPACE, WordSpans, mix64, encode_utf8

FEATURE_BITS = 21
# Byte lengths of the token prefixes used as features. None means the whole token.
PREFIX_LENGTHS = (None, 4, 5, 6, 7, 8)
SUFFIX_BYTES = 3

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to a space.
NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else SPACE
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric token spans, their hashes, and the positions of UTF-8 continuation bytes."""

    words: WordSpans
    hashes: np.ndarray
    trailing_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, text_bounds = encode_utf8(texts, after=b" ")
        words = WordSpans.of_bytes(_normalize_bytes(data), text_bounds)
        return cls(words, words.hashes(), np.flatnonzero(data & 0xC0 == 0x80))

    def form(self, length: int | None) -> np.ndarray:
        """Hash the first `length` bytes of each token, or the whole token if `length` is None."""
        if length is None:
            return self.hashes
        starts, ends = self.words.starts, self.words.ends
        prefixes = self.words.load(starts, np.minimum(ends - starts, length))
        return mix64(prefixes + np.uint64(length << 56))

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the hash of the token `offset` positions away in the same text, or 0 if absent."""
        text_indices = self.words.owners
        in_same_text = np.roll(text_indices, -offset) == text_indices
        in_same_text[slice(-offset, None) if offset > 0 else slice(-offset)] = False
        return np.roll(self.hashes, -offset) * in_same_text

    def chains(self) -> TokenSequences:
        """Build hashed features for each token: full form, prefixes, suffix and both bigrams."""
        words, token_hashes = self.words, self.hashes
        suffix_lengths = np.minimum(words.ends - words.starts, SUFFIX_BYTES)
        hashes = [
            *map(self.form, PREFIX_LENGTHS),
            mix64(words.load(words.ends - suffix_lengths, suffix_lengths)),
            self.neighbours(-1) + token_hashes * HASH_MULTIPLIER,
            (self.neighbours(1) - token_hashes) * HASH_MULTIPLIER,
        ]
        features = [
            (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
            for hashed in hashes
        ]
        return TokenSequences(np.stack(features), words.bounds)

    def characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        return byte_offsets - np.searchsorted(self.trailing_bytes, byte_offsets)


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII and Latin-1 letters and map punctuation to spaces, keeping byte offsets."""
    normalized = np.append(NORMALIZATION_TABLE[data], np.zeros(2, np.uint8))
    lead_offsets = np.flatnonzero(data >= 0xC2)
    first = data[lead_offsets]
    second = data[lead_offsets + 1]
    # In UTF-8, C3 80 to C3 9E are the Latin-1 uppercase letters, Latin-1 symbols start with C2,
    # and the General Punctuation block starts with E2 80 or E2 81.
    normalized[
        lead_offsets[(first == 0xC3) & (second >= 0x80) & (second <= 0x9E)] + 1
    ] += 0x20
    normalized[lead_offsets[first == 0xC2, None] + np.arange(2)] = SPACE
    normalized[
        lead_offsets[(first == 0xE2) & (second <= 0x81), None] + np.arange(3)
    ] = SPACE
    return normalized[: len(data)]
