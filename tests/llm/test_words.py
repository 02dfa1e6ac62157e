"""Tests for vectorized word splitting and hashing, and for Arrow batch chunking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylens.llm.batches import iter_chunk_slices, rebatch_by_key
from pantrylens.llm.words import WordSpans
from tests.llm.brute_force import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\r\x00\x1fé\u00a0😀", max_size=30), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_match_brute_force_and_hash_consistently(texts):
    words = WordSpans.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.single_spaced()[0] == "".join(f"{word} " for word in expected).encode()
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_hash_depends_on_every_byte_of_long_words():
    variants = {
        "x" * prefix_len + "y" + "x" * suffix_len
        for prefix_len in range(80)
        for suffix_len in range(80)
    }
    assert len(set(WordSpans.of(pa.array(variants)).hashes())) == len(variants)


def test_chunks_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["aaaa", None, "b" * 100, "c", "", "d" * 9, "e"])
    chunks = [
        texts[chunk_slice].to_pylist()
        for chunk_slice in iter_chunk_slices(texts, size=10)
    ]
    assert chunks == [["aaaa", None, "b" * 100], ["c", "", "d" * 9], ["e"]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_no_group_spans_two_batches(keys, batch_size):
    table = pa.table({"key": np.sort(np.array(keys, int))})
    chunks = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(chunks, []) == sorted(keys)
    assert all(chunks) and sum(len(set(chunk)) for chunk in chunks) == len(set(keys))
