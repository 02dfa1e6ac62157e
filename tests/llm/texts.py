"""Synthetic text data for tests."""

import random

from pyspark.sql import functions as F

# Edge cases covering whitespace, Unicode scripts and special tokenizer strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "  two  spaces   three \n",
    "no\u00a0break em\u2003space next\u0085line unit\x1fseparator nul\x00byte",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x ﬁn 日本語 😀😀 ▁mark▁▁ ",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|startoftext|>",
    "it's 12345 ~ a~ ~~ x;\r\ny {\r\r",
    "x" * 5000,
]


def random_words(seed, count, vocabulary=5000):
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(words, seed, num_edits):
    """Return a copy of `words` with up to `num_edits` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return edited_words


def with_conflicting_columns(df, *names):
    """Add string columns that may collide with an operator's own, plus one with a dotted name."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})
