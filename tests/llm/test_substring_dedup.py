"""Tests for substring deduplication against a brute-force sliding-window scan."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylens.llm.prefixes import Suffixes, partition_suffixes
from pantrylens.llm.substring_dedup import (
    find_repeats,
    remove_repeats,
    deduplicate_substrings,
)
from pantrylens.llm.suffix_tree import Leaf, CorpusPosition, find_longest_repeats
from tests.llm.brute_force import split_words, remove_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_matches_brute_force(docs, texts, width, **options):
    expected = remove_repeated_spans(texts, width)
    rows = remove_repeats(docs, width, **options).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed == sum(span.length for span in row.removed)
        assert row.n_removed or row.text == texts[row.doc_id]


@settings(deadline=None)
@given(st.lists(st.sampled_from(["a", "ab", "b", "a\x01"]), max_size=25))
def test_suffix_tree_finds_longest_earlier_match_for_each_suffix(words):
    def common_prefix_length(left_start, right_start):
        return len(commonprefix([words[left_start:], words[right_start:]]))

    leaves = [
        Leaf(
            "".join(f"{word} " for word in words[start:]).encode(),
            CorpusPosition(0, 0, start),
        )
        for start in range(len(words))
    ]
    longest_matches = {
        i: max(common_prefix_length(j, i) for j in range(i))
        for i in range(1, len(words))
    }
    repeats = list(find_longest_repeats(leaves, 2))
    expected = {
        start: length for start, length in longest_matches.items() if length >= 2
    }
    assert {repeat.place.start: repeat.length for repeat in repeats} == expected
    assert all(
        common_prefix_length(r.source.start, r.place.start) == r.length for r in repeats
    )


def test_deduplicates_copies_shared_passages_and_periodic_text(corpus):
    base = random_words("base", 300)
    passage = random_words("passage", 25)
    word_lists = [
        base,
        base,
        *(replace_random_words(base, seed, 4) for seed in range(30)),
    ]
    word_lists += [
        random_words(seed, seed % 7) + passage + random_words(-seed, seed % 30)
        for seed in range(1, 150)
    ]
    word_lists += [["la"] * 30_000, ["a", "b", "c"] * 200, passage[:19], passage[:20]]
    word_lists += [random_words("long", 50_000)]
    texts = dict(enumerate([*map(" ".join, word_lists), *EDGE_CASE_TEXTS], start=-5))
    texts |= {2**63 - 1: "\n\t".join(passage), -(2**63): "  ".join(passage[3:]).upper()}
    assert_matches_brute_force(corpus(texts), texts, 20)


@pytest.mark.parametrize(
    ("width", "vocabulary", "group_size"), [(1, 900, 500), (7, 3, 40), (12, 2, 9)]
)
def test_removes_dense_overlapping_repeats(corpus, width, vocabulary, group_size):
    texts = {
        seed * 37 % 101: " ".join(random_words(seed, seed, vocabulary))
        for seed in range(90)
    }
    assert_matches_brute_force(corpus(texts), texts, width, group_size=group_size)


def test_reports_maximal_repeat_with_source_position(corpus):
    passage = random_words("passage", 60)
    texts = {
        1: " ".join(["a", "b", *passage, "c"]),
        2: " ".join(["x", *passage, "y", "z"]),
    }
    assert collect_sorted_rows(find_repeats(corpus(texts)).drop("version")) == [
        (2, 1, 60, 1, 2)
    ]


def test_prefix_partitioning_produces_balanced_groups(corpus):
    texts = [
        " the ".join(random_words(seed, 300)) + " end" * 100 for seed in range(100)
    ]
    partitioner = partition_suffixes(
        corpus(enumerate(texts)), depth=20, group_size=5000
    )
    assignments = partitioner.place(Suffixes.of(pa.array(texts), 20))
    assert assignments.hot.sum() == 100 * 81
    assert np.bincount(assignments.groups[~assignments.hot]).max() < 1.25 * 5000


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(corpus):
    rows = (
        [(1, "a b c")] * 3
        + [(2, "x\na  b c\ty\n")] * 2
        + [(None, "a b c"), (3, "a b c")]
    )
    rows += [(4, "p q r s"), (4, "p q r t")]
    docs = with_conflicting_columns(
        corpus(rows), "version", "_cuts", "heads", "row", "N_WORDS"
    )
    result_df = remove_repeats(docs, 3)
    actual = collect_sorted_rows(
        result_df.select("doc_id", "text", "n_words", "version")
    )
    assert actual[:7] == [
        (None, "a b c", 3, "mine"),
        *[(1, "a b c", 3, "mine")] * 3,
        *[(2, "x\ny\n", 5, "mine")] * 2,
        (3, "", 3, "mine"),
    ]
    assert sorted(len(row[1]) for row in actual[7:]) == [1, 7]
    deduplicated_df = deduplicate_substrings(docs, 3)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        1,
        1,
        1,
        2,
        2,
        4,
        4,
    ]


def test_empty_input_returns_no_rows(corpus):
    assert deduplicate_substrings(corpus({})).collect() == []
