"""Tests for token counting against full-text SentencePiece tokenization."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pantrylens.llm.memo import BoundedCache
from pantrylens.llm.queries import COUNTING_TOKENIZER_FILE
from pantrylens.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [" ", "  ", " " * 17, "▁", "the", "ing", "\n", "\r", ";"]
FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)


@pytest.fixture(scope="module")
def model_file(vocabulary):
    return vocabulary(COUNTING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file, library):
    return TokenCounter(
        Path(model_file).read_bytes(), find_single_token_strings(library)
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1
    )
)
def test_token_counts_match_sentencepiece(counter, library, texts):
    _, token_counts, _ = counter.count(pa.array(texts, pa.string()))
    assert token_counts.tolist() == [len(library.encode(text or "")) for text in texts]


def test_handles_edge_cases_long_text_duplicate_rows_and_conflicting_columns(
    corpus, model_file, library
):
    rows = [
        (None, "the"),
        *enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(0, 100_000))]),
        *[(99, "a")] * 2,
    ]
    docs = with_conflicting_columns(corpus(rows), "n_tokens", "_fields")
    result_df = count_tokens(docs, model_file).select(
        "doc_id", "n_bytes", "n_tokens", "_fields"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")), "mine")
        for doc_id, text in rows
    ]
    assert count_tokens(docs.limit(0), model_file).collect() == []


def test_single_token_words_are_counted_without_bpe_merges(counter):
    _, token_counts, direct_counts = counter.count(
        pa.array(["the house is red", "the zzqxv"])
    )
    assert (token_counts[0], direct_counts.tolist()) == (4, [4, 1])


def test_rejects_model_with_multi_word_tokens(library, monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "id_to_piece", lambda *_: ["▁of▁the"])
    with pytest.raises(ValueError, match="span words"):
        find_single_token_strings(library)


def test_cache_reuses_results_and_stays_correct_when_full():
    cache_misses = []
    cache = BoundedCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.binary_length(words),
        size=50,
    )
    for words in ([b"a", b"bb"], [b"c" * 99, b"a"], [b"bb", b"c" * 99]):
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == [
            *map(len, words)
        ]
    assert cache_misses == [b"a", b"bb", b"c" * 99, b"c" * 99]
