"""A fast path for encoding alphabetic words with a byte-level BPE tokenizer.

Most words are Latin letters with optional trailing punctuation. Their *stems* (the lowercased
letters) repeat more often than the full words, and can skip the tokenizer's normalizer and regex.
"""

import string
from itertools import chain, cycle
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from pantrylens.llm.batches import list_array
from pantrylens.llm.words import lengths_to_offsets, encode_utf8

# ASCII and Latin-1 letters, and a regex that matches a sequence of them as UTF-8 bytes.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
LETTER_BYTES_PATTERN = r"^(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
PUNCTUATION = '!"#$%&)*,.:;?]'
STEMS_PER_CALL = 256


def split_stems(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a stem and a remainder. Words off the fast path get an empty stem."""
    letters = pc.ascii_rtrim(words.view(pa.large_string()), PUNCTUATION + " ").view(
        pa.large_binary()
    )
    is_alphabetic = pc.match_substring_regex(letters, LETTER_BYTES_PATTERN)
    data, word_offsets = encode_utf8(words)
    part_offsets = np.repeat(word_offsets, 2)[:-1]
    part_offsets[1::2] += pc.if_else(
        is_alphabetic, pc.binary_length(letters), 0
    ).to_numpy()
    buffers = [None, pa.py_buffer(part_offsets), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_binary(), 2 * len(words), buffers)
    stems, remainders = (
        parts.take(np.arange(start, len(parts), 2)) for start in (0, 1)
    )
    return (
        pc.utf8_lower(stems.view(pa.large_string())).view(pa.large_binary()),
        remainders,
    )


class StemEncoder:
    """Encodes stems using only a tokenizer's BPE merges. End-of-word tokens delimit the stems."""

    def __init__(self, tokenizer: Tokenizer, end_of_word_ids: list[int]) -> None:
        self._merger = Tokenizer(tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._merger.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        self._closes = np.zeros(tokenizer.get_vocab_size(), bool)
        self._closes[end_of_word_ids] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> Self | None:
        """Build an encoder, or return None if the tokenizer does not support the fast path.

        Both must produce the same ids for every letter, punctuation mark and added token.
        """
        if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
            return None
        vocabulary = tokenizer.get_vocab()
        if any(symbol + suffix not in vocabulary for symbol in ByteLevel.alphabet()):
            return None
        encoder = cls(
            tokenizer,
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ],
        )
        probe_words = [
            f"{letter}e{letter}{punct}"
            for letter, punct in zip(LETTERS, cycle(PUNCTUATION))
        ]
        probe_words += [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        stems, remainders = split_stems(pa.array(probe_words, pa.large_binary()))
        cases = zip(
            probe_words,
            encoder.encode(stems).to_pylist(),
            remainders.to_pylist(),
            strict=True,
        )
        ids_match = all(
            token_ids(tokenizer, word)
            == stem_ids + token_ids(tokenizer, remainder.decode())
            for word, stem_ids, remainder in cases
        )
        return encoder if ids_match else None

    def encode(self, stems: pa.Array) -> pa.ListArray:
        """Return the token ids of each stem."""
        data, byte_offsets = encode_utf8(stems, after=b" ")
        chunks = np.split(data, byte_offsets[STEMS_PER_CALL:-1:STEMS_PER_CALL])
        encoded_chunks = (
            token_ids(self._merger, chunk.tobytes().decode()) for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
        token_offsets = np.append(0, np.flatnonzero(self._closes[ids]) + 1)
        return list_array(
            token_offsets[lengths_to_offsets(np.diff(byte_offsets) > 1)], ids
        )


def token_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    """Encode a text as token ids, without special tokens or the overhead of tracking offsets."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
