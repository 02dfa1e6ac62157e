"""Tests for sequence packing against exhaustive search and full-text tokenization."""

from itertools import accumulate, combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from pantrylens.llm.packing import PackingSettings, find_min_cost_splits, pack_documents
from pantrylens.llm.queries import PACKING_TOKENIZER_FILE
from pantrylens.llm.stems import LETTERS, PUNCTUATION, StemEncoder
from pantrylens.llm.word_encoder import WordEncoder
from tests import support
from tests.llm.brute_force import unpack
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, with_conflicting_columns

EOS_ID = 2
EDGE_CASE_FRAGMENTS = [" ", "\n", "~", "The", "'s", ".", "#", "<|endoftext|>"]
FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(max_size=4)
    | st.text(LETTERS + PUNCTUATION, max_size=6)
)


@pytest.fixture(scope="module")
def tokenizer_file(vocabulary):
    return vocabulary(PACKING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_ID,
    ]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return WordEncoder(Path(tokenizer_file).read_text())


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_min_cost_splits_match_exhaustive_search(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in segments)], strict=True)
    )

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 10**6
            for a, b in pairwise(splits)
        )

    candidates = (
        splits
        for n in range(len(segments))
        for splits in combinations(positions[1:-1], n)
    )
    min_cost = min(compute_cost([0, *splits, positions[-1]]) for splits in candidates)
    assert (
        compute_cost(find_min_cost_splits(positions, list(penalties.values()), 10))
        == min_cost
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()), EOS_ID)
    assert [
        encoded.ids[start:end].tolist() for start, end in pairwise(encoded.bounds)
    ] == [*map(ids_of, texts)]


@pytest.mark.parametrize("variant", ["as given", "keeps case", "adds a word"])
def test_stem_encoder_is_used_only_with_compatible_tokenizer(tokenizer_file, variant):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if variant == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    if variant == "adds a word":
        tokenizer.add_special_tokens(["Stop!"])
    assert (StemEncoder.of(tokenizer) is not None) == (variant == "as given")
    words = [
        f"{letter}n{letter}{mark}"
        for letter in LETTERS + "×÷µ1'"
        for mark in PUNCTUATION + "'>"
    ]
    text = " ".join([*words, "Stop!", "nonStop!", "..."])
    token_ids = (
        WordEncoder(tokenizer.to_str()).encode(pa.array([text]), EOS_ID).ids.tolist()
    )
    assert token_ids == [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_ID]


def test_rejects_whitespace_preserving_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(Path(vocabulary("byte_bpe_50k.json")).read_text())


def test_packs_all_rows_in_order_with_little_padding(
    spark, corpus, tokenizer_file, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(0, 20_000)),
        *(". ".join(random_words(n, n)) for n in range(150)),
    ]
    rows = [(None, "no id"), *enumerate(texts), *[(999, "the same row.")] * 3]
    docs = with_conflicting_columns(
        corpus(reversed(rows)), "start", "offset", "ids", "version"
    )
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pieces = pack_documents(
            docs, tokenizer_file, PackingSettings(EOS_ID, 512), ["doc_id"]
        ).collect()
    assert unpack(pieces, 512) == [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert sum(p.length for p in pieces) > 0.96 * 512 * len(
        {p.sequence_id for p in pieces}
    )


@pytest.mark.parametrize(("price", "lengths"), [(1, [7, 3, 4, 4]), (50, [7, 7, 4])])
def test_split_penalty_trades_off_padding_and_splitting(
    corpus, tokenizer_file, price, lengths
):
    docs = corpus({1: "a b. c d.", 2: "e f. g h.", 3: "i j."}).coalesce(1)
    packed_df = pack_documents(
        docs, tokenizer_file, PackingSettings(EOS_ID, 10, sentence_price=price)
    )
    assert "Exchange" not in support.get_physical_plan(packed_df)
    assert [piece.length for piece in packed_df.collect()] == lengths


def test_empty_input_returns_no_rows(corpus, tokenizer_file):
    assert (
        pack_documents(
            corpus({}), tokenizer_file, PackingSettings(EOS_ID), ["doc_id"]
        ).collect()
        == []
    )
