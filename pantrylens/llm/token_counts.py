"""Count SentencePiece BPE tokens, with a fast path for known single-token strings.

Two properties of the vocabulary are checked before any text is read. First, no piece has a space
after a non-space character, so merges never cross that boundary and texts can be split there into
pre-tokens. Second, some pieces encode to themselves in isolation. A pre-token that matches one of
these is counted directly as one token, and only the rest need BPE merges.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pantrylens.llm.batches import Columns, with_text_results
from pantrylens.llm.memo import BoundedCache, build_once_per_worker
from pantrylens.llm.words import SPACE, lengths_to_offsets, encode_utf8

# SentencePiece's whitespace marker. It is also treated as a space in input text.
SPACE_MARK = "▁"
# Every character up to the end of the CJK symbols, padded with spaces a normalizer might strip.
NORMALIZER_PROBE = "  " + "".join(map(chr, range(1, 0x3400))) + "  "
# Prepended to each pre-token to absorb the dummy prefix space that the model adds to a text.
LEAD_WORD = b"a"


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `n_direct` (tokens counted by the fast path) for each `text`.

    Counts match SentencePiece's encoding of the full text, excluding special tokens. The results
    replace columns of the same names, and all others pass through. Null text is treated as empty.
    Identical texts get identical counts, and empty input produces empty output.
    """
    model = Path(model_file).read_bytes()
    single_tokens = find_single_token_strings(SentencePieceProcessor(model_proto=model))
    broadcast_kwargs = docs.sparkSession.sparkContext.broadcast(
        {"model": model, "whole": single_tokens}
    )
    return with_text_results(
        docs,
        ["text"],
        lambda texts: build_once_per_worker(broadcast_kwargs, TokenCounter).count(
            texts
        ),
        "n_bytes bigint, n_tokens bigint, n_direct bigint",
        portion_bytes=1 << 22,
    )


def find_single_token_strings(processor: SentencePieceProcessor) -> list[bytes]:
    """Return the vocabulary strings that are valid pre-tokens and encode to a single token.

    Vocabulary membership is not enough, because higher-priority merges can segment them otherwise.
    Raises `ValueError` if splitting texts into pre-tokens would change the model's token counts.
    """
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    strings = [piece.replace(SPACE_MARK, " ").encode() for piece in pieces]
    if any(b" " in string.lstrip(b" ") for string in strings):
        raise ValueError("the model has pieces that span words")
    if processor.normalize(NORMALIZER_PROBE) != f" {NORMALIZER_PROBE}".replace(
        " ", SPACE_MARK
    ):
        raise ValueError(
            "the model must open a text with a space and otherwise leave it unchanged"
        )
    candidates = [string for string in strings if string.startswith(b" ")]
    counts = _count_bpe_tokens(processor, candidates)
    return [
        string for string, count in zip(candidates, counts, strict=True) if count == 1
    ]


class TokenCounter:
    """Counts tokens within a task, given a model and its verified single-token strings, `whole`."""

    def __init__(self, model: bytes, whole: list[bytes]) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._whole = pa.array(whole, pa.large_binary())
        self._merged = BoundedCache(
            lambda misses: pa.array(_count_bpe_tokens(processor, misses.to_pylist()))
        )

    def count(self, texts: pa.Array) -> Columns:
        """Return the byte count, token count and fast-path token count of each text."""
        pre_tokens, text_offsets = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        is_single_token = pc.is_in(encoded.dictionary, self._whole).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(is_single_token), np.int64)
        token_counts[~is_single_token] = self._merged(
            encoded.dictionary.filter(~is_single_token)
        ).to_numpy()
        indices = encoded.indices.to_numpy()
        totals = (
            np.diff(lengths_to_offsets(counts[indices])[text_offsets])
            for counts in (token_counts, is_single_token)
        )
        return [pc.binary_length(texts).fill_null(0), *totals]


def _count_bpe_tokens(
    processor: SentencePieceProcessor, pre_tokens: list[bytes]
) -> np.ndarray:
    encoded = processor.encode(
        [LEAD_WORD + pre_token for pre_token in [b"", *pre_tokens]], num_threads=1
    )
    counts = np.fromiter(map(len, encoded), np.int32)
    return counts[1:] - counts[0]


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens (words with their leading spaces) and each text's offsets into them."""
    normalized = pc.replace_substring(texts, SPACE_MARK, " ")
    is_nonempty = pc.binary_length(normalized).fill_null(0).to_numpy() > 0
    data, text_offsets = encode_utf8(normalized.filter(is_nonempty), before=b" ")
    is_boundary = np.append(data == SPACE, True)
    is_boundary[1:-1] &= data[:-1] != SPACE
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pre_tokens, np.searchsorted(
        offsets, text_offsets[lengths_to_offsets(is_nonempty)]
    )
