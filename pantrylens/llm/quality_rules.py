"""Check text quality against threshold rules, compiled to one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.sql import evaluate_once
from pantrylens.llm.tables import with_struct_fields
from pantrylens.llm.words import WORD_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^[\x20\x09]*[-*•‣◦][\x20\x09]"
ELLIPSES = ("...", "…")

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by at this be are from or have
    le la les de des du un une et est en que qui dans pour pas sur au avec par
    der die das und den von zu mit ist nicht ein eine im dem auf für sich
    el los las y del se por con una para es no su al
    """.split())

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Inclusive bounds on a count or ratio. None leaves that side unbounded."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


# Based on the filters of Rae et al. (2021), relaxed for pages that repeat a menu or a footer.
DEFAULT_RULES = (
    Rule("n_words", 50, 100_000),
    Rule("mean_word_length", 3, 12),
    Rule("symbol_ratio", highest=0.1),
    Rule("stop_word_ratio", lowest=0.02),
    Rule("repeat_word_ratio", highest=0.5),
    Rule("dup_line_ratio", highest=0.5),
    Rule("bullet_line_ratio", highest=0.9),
    Rule("ellipsis_line_ratio", highest=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` of each whole `text`, its `failed_rules`, and `kept`.

    `word_chars` counts the code points in words. A line counts if it has a word, and is a duplicate
    if it equals an earlier one. `n_repeat_words` counts the words covered by a trigram that occurs
    more than once in the text.

    The results replace columns of the same names, and all others pass through. A null text counts
    as empty, and a ratio with a zero denominator is 0. Each row is evaluated independently, so
    duplicate rows get the same result and empty input produces an empty result.
    """
    if unknown := {rule.measure for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(f"rules name unknown measures: {sorted(unknown)}")

    def evaluate_rules(counts: Column) -> Column:
        measures = {name: counts[name].cast("bigint") for name in COUNTS}
        for name, (numerator, denominator) in RATIOS.items():
            measures[name] = counts[numerator] / F.greatest(
                counts[denominator], F.lit(1)
            )
        failures = [
            F.when(_violates_rule(rule, measures[rule.measure]), rule.measure)
            for rule in rules
        ]
        failed_rules = F.array_compact(F.array(*failures).cast("array<string>"))
        return F.struct(
            *(value.alias(name) for name, value in measures.items()),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    return with_struct_fields(
        docs,
        evaluate_once(
            _compute_text_counts(F.coalesce("text", F.lit("")), stop_words),
            evaluate_rules,
        ),
    )


def _violates_rule(rule: Rule, value: Column) -> Column:
    """Check if `value` is out of bounds. A missing bound is null, so it never compares as true."""
    return (value < F.lit(rule.lowest)) | (value > F.lit(rule.highest))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct of all counts for a text, splitting it into words and lines only once."""
    stop_word_variants = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return F.greatest(*(trimmed.endswith(ellipsis) for ellipsis in ELLIPSES))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            F.size(F.filter(words, lambda word: word.isin(stop_word_variants))).alias(
                "n_stop_words"
            ),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))).alias(
                "n_bullet_lines"
            ),
            F.size(F.filter(lines, ends_with_ellipsis)).alias("n_ellipsis_lines"),
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        F.struct(words.alias("words"), lines.alias("lines")), build_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting numbers is far cheaper than sorting strings, so trigrams are first matched by a hash,
    packed into a long with their position. Only those with matching hashes are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32) + start

    def resolve_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    packed_keys = F.transform(first_words, pack_hash_and_position)
    candidates = _filter_duplicate_elements(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    starts = _filter_duplicate_elements(
        F.transform(candidates, resolve_trigram), lambda trigram: trigram["words"]
    )["start"]
    positions = F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_elements(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the array elements whose `key` occurs more than once. Elements must sort by `key`."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            previous_key, next_key = (
                key(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == previous_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return evaluate_once(F.sort_array(values), keep_adjacent_duplicates)
