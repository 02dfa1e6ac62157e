"""Split text into lines and words. Only ASCII whitespace separates words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r\n|\n|\r"


def lines_of(content: Column) -> Column:
    """Split file content into lines as a text reader would. Empty content returns null."""
    trimmed_content = F.regexp_replace(content, rf"(?:{LINE_END})\z", "")
    return F.when(content != "", F.split(trimmed_content, LINE_END))


def split_words(text: Column) -> Column:
    """Split on runs of whitespace. Leading or trailing whitespace produces an empty token."""
    return F.split(text, r"\s+")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def normalize_brand(brands: Column) -> Column:
    """Trim and lowercase a brand for use as a grouping key. Null becomes ''."""
    return F.coalesce(F.lower(F.trim(brands)), F.lit(""))
