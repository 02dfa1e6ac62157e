"""Tokenization and word counts, without case, punctuation or Unicode normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.text import lines_of, split_words


def split_lines(files_df: DataFrame, content_col: str) -> DataFrame:
    """Split each file's content into one row per line, in a `value` column."""
    return files_df.select(F.explode(lines_of(F.col(content_col))).alias("value"))


def tokenize(lines_df: DataFrame, line_col: str = "value") -> DataFrame:
    """Split lines into one row per `word`.

    Empty lines and leading or trailing whitespace produce empty tokens.
    """
    return lines_df.select(F.explode(split_words(F.col(line_col))).alias("word"))


def count_words(lines_df: DataFrame, line_col: str = "value") -> DataFrame:
    """Return one row (word, count) per distinct word, including the empty string."""
    return tokenize(lines_df, line_col).groupBy("word").count()
