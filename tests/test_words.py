"""Tests for line splitting, tokenization and word counts on files and text columns."""

from collections import Counter

import pytest

from pantrylens.operators.words import count_words, split_lines, tokenize
from pantrylens.sources.archive import restore_texts
from pantrylens.sources.delimited import read_lines
from pantrylens.sources.tables import create_local_dataframe

WORDS_BY_TEXT = {
    "\ufeffmarked": ["\ufeffmarked"],
    None: [],
    "": [],
    "\n": [""],
    "  ": ["", ""],
    " a  b ": ["", "a", "b", ""],
    "a\r\nb\rc\n": ["a", "b", "c"],
    "a\r\r": ["a", ""],
    "a\n\r\n": ["a", ""],
    "a\n\n\nb": ["a", "", "", "b"],
    "A\ta,\va\fa": ["A", "a,", "a", "a"],
    "x\u00a0y\u2003z\u2028\u0085": ["x\u00a0y\u2003z\u2028\u0085"],
    "\u00e9 e\u0301": ["\u00e9", "e\u0301"],
}
EXPECTED_COUNTS = Counter(
    word for words in WORDS_BY_TEXT.values() for word in words * 2
)


@pytest.fixture
def files(spark):
    return create_local_dataframe(
        spark, [(content,) for content in WORDS_BY_TEXT] * 2, "content string"
    )


def test_tokenize_keeps_leading_and_trailing_empty_tokens(spark):
    lines_df = create_local_dataframe(spark, [(" a  b ",)], "value string")
    assert [row.word for row in tokenize(lines_df).collect()] == ["", "a", "b", ""]


def test_counts_words_from_text_column(files):
    assert dict(count_words(split_lines(files, "content")).collect()) == EXPECTED_COUNTS


def test_counts_words_from_restored_files(spark, files, at):
    restore_texts(files, at("texts"))
    assert (
        dict(count_words(read_lines(spark, at("texts"))).collect()) == EXPECTED_COUNTS
    )


def test_empty_input_returns_no_words(spark, files, at):
    restore_texts(files.limit(0), at("texts"))
    assert count_words(read_lines(spark, at("texts"))).count() == 0
