"""Batch-encode texts into token ids and sentence boundaries.

Requires a `tokenizers` definition that splits on whitespace and discards it.
"""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pantrylens.llm.batches import list_array
from pantrylens.llm.memo import BoundedCache
from pantrylens.llm.stems import StemEncoder, split_stems, token_ids
from pantrylens.llm.words import WordSpans, lengths_to_offsets

SENTENCE_TERMINATORS = list(b".!?")
LINE_BREAKS = list(b"\r\n")
# Words are encoded in batches, with this rare token after each word to delimit its ids.
WORD_SEPARATOR = "~"
WORDS_PER_CALL = 128
# The tokenizer must produce the same ids whether this text is encoded whole or word by word.
WHITESPACE_PROBE_TEXT = "It's  one,\ttwo\n\nthree 45 – and déjà vu. "


class EncodedTexts(NamedTuple):
    """Token ids, with text `i` at `ids[bounds[i]:bounds[i + 1]]`. `sentence_ends` are exclusive."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


class WordEncoder:
    """Encodes full texts to the tokenizer's ids, caching the ids of each distinct word or stem."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._ids(WHITESPACE_PROBE_TEXT) != list(
            chain(*map(self._ids, WHITESPACE_PROBE_TEXT.split()))
        ):
            raise ValueError("the tokenizer must split at white space and drop it")
        self._divider = self._ids(WORD_SEPARATOR)
        self._known = BoundedCache(self._encode_words)
        stem_encoder = StemEncoder.of(self._tokenizer)
        self._known_stems = BoundedCache(stem_encoder.encode) if stem_encoder else None

    def encode(self, texts: pa.Array, end_id: int) -> EncodedTexts:
        """Encode each text and append `end_id`. Line breaks also count as sentence boundaries."""
        words = WordSpans.of(texts)
        word_bytes, offsets = words.single_spaced()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        word_array = pa.Array.from_buffers(
            pa.large_binary(), len(words.starts), buffers
        )
        word_array = word_array.dictionary_encode()
        ids_by_word = self._word_ids(word_array.dictionary).take(word_array.indices)
        word_bounds = ids_by_word.offsets.to_numpy()
        text_bounds = word_bounds[words.bounds]

        is_sentence_end = np.isin(
            words.data[words.ends - 1], SENTENCE_TERMINATORS, kind="table"
        )
        is_sentence_end |= np.isin(words.data[words.ends], LINE_BREAKS, kind="table")
        return EncodedTexts(
            ids=np.insert(ids_by_word.values.to_numpy(), text_bounds[1:], end_id),
            bounds=text_bounds + np.arange(len(texts) + 1),
            sentence_ends=word_bounds[1:][is_sentence_end]
            + words.owners[is_sentence_end],
        )

    def _ids(self, text: str) -> list[int]:
        return token_ids(self._tokenizer, text)

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids: the stem's ids followed by the suffix's ids."""
        if self._known_stems is None:
            return self._known(distinct_words)
        stems, suffixes = (
            part.dictionary_encode() for part in split_stems(distinct_words)
        )
        cached_ids = [
            self._known_stems(stems.dictionary),
            self._known(suffixes.dictionary),
        ]
        indices = [
            stems.indices.to_numpy(),
            suffixes.indices.to_numpy() + len(stems.dictionary),
        ]
        interleaved = pa.concat_arrays(cached_ids).take(
            np.stack(indices, axis=1).ravel()
        )
        return list_array(interleaved.offsets.to_numpy()[::2], interleaved.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded_words = [word.decode(errors="replace") for word in words.to_pylist()]
        all_ids = [np.empty(0, np.int32)]
        all_counts = [np.empty(0, int)]
        for start in range(0, len(decoded_words), WORDS_PER_CALL):
            batch = decoded_words[start : start + WORDS_PER_CALL]
            ids = np.array(
                self._ids(f"{WORD_SEPARATOR} ".join(batch) + WORD_SEPARATOR), np.int32
            )
            is_separator = ids == self._divider[0]
            if len(self._divider) == 1 and np.count_nonzero(is_separator) == len(batch):
                all_ids.append(ids[~is_separator])
                all_counts.append(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1)
            else:
                ids_by_word = [self._ids(word) for word in batch]
                all_ids.append(np.fromiter(chain(*ids_by_word), np.int32))
                all_counts.append(np.fromiter(map(len, ids_by_word), int))
        offsets = lengths_to_offsets(np.concatenate(all_counts))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.concatenate(all_ids)
        )
