"""Partition the suffixes of a corpus by variable-length prefix into groups that fit in memory.

A suffix is keyed by its first word. A prefix that matches too many suffixes is extended one word
at a time. Suffixes that share their first `depth` words are always assigned to the same group, so
each group holds whole subtrees of the corpus's suffix tree below that depth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.batches import Columns, map_batches, iter_text_chunks
from pantrylens.llm.tables import settle, get_shuffle_partitions
from pantrylens.llm.words import (
    HASH_MULTIPLIER,
    WordSpans,
    concat_ranges,
    mix64,
    window_hashes,
)

# A prefix is extended only if its share of all suffixes exceeds this, so that the table of extended
# prefixes has at most 5,000 entries per length, regardless of corpus size.
MIN_PREFIX_SHARE = 2e-4
MIN_PREFIX_COUNT = 8
PREFIXES_PER_GROUP = 16


@dataclass(frozen=True)
class Suffixes:
    """All suffixes of at least `depth` words in a batch of texts, in text order."""

    words: WordSpans
    symbols: np.ndarray
    first_words: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, depth: int) -> Self:
        words = WordSpans.of(texts)
        counts = np.maximum(words.counts - depth + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return cls(
            words,
            words.hashes(),
            concat_ranges(words.bounds[:-1], counts),
            text_indices,
        )

    @property
    def starts(self) -> np.ndarray:
        """The word offset of each suffix within its text."""
        return self.first_words - self.words.bounds[self.owners]


@dataclass(frozen=True)
class SuffixAssignment:
    """For each suffix: its group, its path (a hash of its first `depth` words), and a hot-key flag.

    A hot path matches more suffixes than one group should hold, but no prefix can split them.
    """

    groups: np.ndarray
    paths: np.ndarray
    hot: np.ndarray


@dataclass(frozen=True)
class PrefixPartitioner:
    """`crowded[i]` holds the hashes of the frequent prefixes of `i + 1` words, which are extended.

    `fanout` exceeds 1 only in a corpus so large that even a prefix too rare for that table would
    overload a group. Each prefix is then salted across that many groups by the words following it.
    """

    depth: int
    groups: int
    fanout: int
    crowded: list[np.ndarray]

    def place(self, suffixes: Suffixes) -> SuffixAssignment:
        """Assign each suffix to a group by its shortest prefix that is not in `crowded`."""
        word_hashes = suffixes.symbols
        start_indices = suffixes.first_words
        prefixes = word_hashes[start_indices]
        active = np.arange(len(prefixes))
        for length, frequent_prefixes in enumerate(self.crowded, start=1):
            active = active[pd.Index(prefixes[active]).isin(frequent_prefixes)]
            if length < self.depth:
                next_hashes = word_hashes[start_indices[active] + length]
                prefixes[active] = prefixes[active] * HASH_MULTIPLIER + next_hashes
        is_hot = np.zeros(len(prefixes), bool)
        is_hot[active] = True
        paths = mix64(window_hashes(word_hashes, self.depth)[start_indices])
        salted_keys = mix64(prefixes + HASH_MULTIPLIER) + paths % np.uint64(self.fanout)
        group_ids = (salted_keys % np.uint64(self.groups)).astype(
            np.min_scalar_type(self.groups)
        )
        return SuffixAssignment(group_ids, paths, is_hot)


def partition_suffixes(
    docs: DataFrame, depth: int, group_size: int
) -> PrefixPartitioner:
    """Count prefixes over all texts, and plan groups of up to about `group_size` suffixes."""
    partial_counts = map_batches(
        docs.select("text"),
        lambda batches: _count_prefixes(batches, depth),
        "length int, prefix bigint, suffixes bigint",
    )
    totals = partial_counts.groupBy("length", "prefix").agg(
        F.sum("suffixes").alias("suffixes")
    )
    counts = settle(totals, "prefixes")
    num_suffixes = counts.where("length = 0").agg(F.sum("suffixes")).first()[0] or 0
    num_groups = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(num_suffixes / group_size)
    )
    threshold = max(
        num_suffixes / num_groups / PREFIXES_PER_GROUP, num_suffixes * MIN_PREFIX_SHARE
    )
    frequent_prefixes = counts.where(
        (F.col("length") > 0) & (F.col("suffixes") > threshold)
    ).toArrow()
    lengths = frequent_prefixes["length"].to_numpy()
    prefixes = frequent_prefixes["prefix"].to_numpy().view(np.uint64)
    return PrefixPartitioner(
        depth,
        num_groups,
        fanout=max(1, math.ceil(threshold * PREFIXES_PER_GROUP / group_size)),
        crowded=[prefixes[lengths == length] for length in range(1, depth + 1)],
    )


def _count_prefixes(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Columns]:
    """Count the empty prefix, and every longer one that is frequent within a chunk of texts.

    A prefix's omitted counts add up to half of `MIN_PREFIX_SHARE`, and affect only group balance.
    """
    for batch in iter_text_chunks(batches):
        suffixes = Suffixes.of(batch["text"], depth)
        start_indices = suffixes.first_words
        min_count = max(len(start_indices) * MIN_PREFIX_SHARE / 2, MIN_PREFIX_COUNT)
        prefixes = np.zeros(len(start_indices), np.uint64)
        prefix_counts = [([0], [0], [len(start_indices)])]
        for length in range(1, depth + 1):
            prefixes = (
                prefixes * HASH_MULTIPLIER
                + suffixes.symbols[start_indices + length - 1]
            )
            codes, unique_prefixes = pd.factorize(prefixes.view(np.int64))
            counts = np.bincount(codes)
            is_frequent = counts >= min_count
            prefix_counts.append(
                (
                    np.full(is_frequent.sum(), length),
                    unique_prefixes[is_frequent],
                    counts[is_frequent],
                )
            )
            should_extend = is_frequent[codes]
            prefixes = prefixes[should_extend]
            start_indices = start_indices[should_extend]
        yield [np.concatenate(column) for column in zip(*prefix_counts, strict=True)]
