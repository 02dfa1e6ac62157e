"""Deduplicate substrings across a corpus using prefix-partitioned suffix trees.

The full suffix tree does not fit on one machine, and tasks cannot read each other's texts. The
tree is therefore built in partitions, and words are shuffled only for candidate suffixes:

1. `prefixes` partitions all suffixes into groups that fit in memory.
2. A maximal repeat cannot be extended to the left. Each group therefore receives only a 64-bit
   fingerprint per suffix and finds its *heads*: the left-diverse suffixes, whose prefix occurs
   after at least two different words.
3. Heads are shuffled to their groups with their words, and `suffix_tree` builds their subtrees.
   Each internal node at least `min_words` deep is a repeat. A head is truncated where the next head
   in its text covers the rest, so shuffle size is linear in corpus size even for periodic texts.

Words are compared exactly before anything is removed. A fingerprint collision can only add a
redundant head or, with probability 2**-32, miss one, in which case that repeat is not removed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.sql import select_columns
from pantrylens.llm.batches import (
    Columns,
    list_array,
    map_batches,
    map_groups,
    find_run_boundaries,
    iter_text_chunks,
    with_text_results,
)
from pantrylens.llm.prefixes import (
    SuffixAssignment,
    PrefixPartitioner,
    Suffixes,
    partition_suffixes,
)
from pantrylens.llm.suffix_tree import Leaf, CorpusPosition, find_longest_repeats
from pantrylens.llm.tables import settle, text_hash, unique_column_name
from pantrylens.llm.words import WordSpans, mix64
from pantrylens.operators.merging import shuffle_join

HALF_BITS = np.uint64(32)
LOW_HALF_MASK = np.uint64(0xFFFFFFFF)

REPEAT_SCHEMA = "doc_id bigint, version bigint, start int, length int, source_id bigint, source_start int"
RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, length: int>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 20, group_size: int = 1 << 20
) -> DataFrame:
    """Remove every span of at least `min_words` words that also starts earlier in the corpus.

    `docs` has `doc_id` and `text`. Occurrences are ordered by id, then by position in the document.
    Spans are matched against the original input, so the first occurrence of a passage is kept.
    Texts are searched in full, regardless of length.

    Returns every row with its deduplicated `text`, the original `n_words`, `n_removed` and the
    `removed` word ranges. These replace columns of the same names, and all others pass through.
    Whitespace between the remaining words is preserved. Null texts, empty texts and rows with a
    null id are returned unchanged. Duplicate rows count as one document and get the same result.
    Different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    temp_name = unique_column_name(docs, "_cuts")
    removals = (
        find_repeats(docs, min_words, group_size)
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("start", "length")).alias("ranges"))
        .select(F.struct("*").alias(temp_name))
    )
    removal_col = F.col(temp_name)
    join_condition = (F.col("doc_id") == removal_col["doc_id"]) & (
        text_hash() == removal_col["version"]
    )
    joined = docs.join(
        settle(removals, "repeats").hint("merge"), join_condition, "left"
    )
    return with_text_results(
        joined, ["text", removal_col["ranges"]], _remove_repeat_spans, RESULT_SCHEMA
    ).drop(temp_name)


def deduplicate_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove repeated spans and drop rows that lose all their words, keeping the input columns."""
    wrapped = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    deduplicated = remove_repeats(wrapped, min_words).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return select_columns(deduplicated.select("row.*", "text"), docs.columns)


def find_repeats(
    docs: DataFrame, min_words: int = 20, group_size: int = 1 << 20
) -> DataFrame:
    """Return later occurrences of maximal repeats as word spans, each with an earlier source.

    A repeat that crosses the start of another is returned as overlapping spans. `group_size` is the
    number of suffixes a task holds in memory, and does not affect which words are covered.
    """
    if min_words < 1:
        raise ValueError("a repeat needs at least one word")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), text_hash(), "text"
    )
    partitioner = partition_suffixes(texts, min_words, group_size)
    fingerprints = map_batches(
        texts,
        lambda batches: _fingerprint_suffixes(batches, partitioner),
        "group int, marks binary, places binary",
    )
    heads = map_groups(
        fingerprints, ["group"], _find_heads, "doc_id bigint, head bigint"
    )
    heads = settle(
        heads.groupBy("doc_id").agg(F.collect_set("head").alias("heads")), "heads"
    )
    leaves = map_batches(
        shuffle_join(texts, heads, "doc_id", "left"),
        lambda batches: _build_head_leaves(batches, partitioner),
        f"group int, words binary, {REPEAT_SCHEMA}",
    )
    return map_groups(
        leaves,
        ["group"],
        lambda group: _find_group_repeats(group, min_words),
        REPEAT_SCHEMA,
    )


def _fingerprint_suffixes(
    batches: Iterator[pa.RecordBatch], partitioner: PrefixPartitioner
) -> Iterator[Columns]:
    """Yield suffix fingerprints and positions, with one row per chunk and group.

    A fingerprint's high 32 bits hash the prefix, and its low 32 bits hash the left context.
    Suffixes with hot prefixes are skipped because they are always treated as heads.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in iter_text_chunks(batches):
        suffixes = Suffixes.of(batch["text"], partitioner.depth)
        assignment = partitioner.place(suffixes)
        starts, doc_ids = suffixes.starts, batch["doc_id"].to_numpy()
        left_context = suffixes.symbols[suffixes.first_words - 1]
        doc_hashes = mix64(doc_ids.view(np.uint64)) + batch["version"].to_numpy().view(
            np.uint64
        )
        left_context[starts == 0] = doc_hashes[suffixes.owners[starts == 0]]
        fingerprints = (assignment.paths & ~LOW_HALF_MASK) | (
            mix64(left_context + assignment.paths) & LOW_HALF_MASK
        )

        selected = np.flatnonzero(~assignment.hot)
        selected = selected[np.argsort(assignment.groups[selected], kind="stable")]
        groups, fingerprints = assignment.groups[selected], fingerprints[selected]
        doc_ids, starts = doc_ids[suffixes.owners[selected]], starts[selected]
        bounds = find_run_boundaries(groups)
        yield [
            groups[bounds[:-1]],
            [fingerprints[a:b].tobytes() for a, b in pairwise(bounds)],
            [
                compressor.compress(_pack_positions(doc_ids[a:b], starts[a:b]))
                for a, b in pairwise(bounds)
            ],
        ]


def _pack_positions(doc_ids: np.ndarray, starts: np.ndarray) -> bytes:
    """Pack delta-encoded ids and raw start positions into byte planes, most of which are zero."""
    deltas = np.diff(doc_ids, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8)
    return (
        deltas.T.tobytes()
        + starts.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _unpack_positions(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(packed, np.uint8).reshape(12, -1)
    return (
        np.cumsum(planes[:8].T.copy().view("<i8")),
        planes[8:].T.copy().view("<i4").ravel(),
    )


def _find_heads(group: pa.Table) -> Columns:
    """Find the suffixes in a group whose prefix occurs after two or more different words."""
    fingerprints = np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint64)
    sorted_fingerprints = np.sort(fingerprints)
    diff_bits = sorted_fingerprints[1:] ^ sorted_fingerprints[:-1]
    left_diverse = (
        sorted_fingerprints[1:][(diff_bits > 0) & (diff_bits <= LOW_HALF_MASK)]
        >> HALF_BITS
    )
    heads = np.flatnonzero(pd.Index(fingerprints >> HALF_BITS).isin(left_diverse))
    decompress = zstandard.ZstdDecompressor().decompress
    positions = [
        _unpack_positions(decompress(packed)) for packed in group["places"].to_pylist()
    ]
    doc_ids, starts = (
        np.concatenate(column)[heads] for column in zip(*positions, strict=True)
    )
    return [doc_ids, _compute_head_ids(fingerprints[heads], starts)]


def _compute_head_ids(prefix_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Build head ids from prefix hash and position, to disambiguate texts that share a `doc_id`."""
    return ((prefix_hashes & ~LOW_HALF_MASK) | starts.astype(np.uint64)).view(np.int64)


def _locate_heads(
    head_ids: pa.ListArray, suffixes: Suffixes, assignment: SuffixAssignment
) -> np.ndarray:
    """Return the indices of the suffixes in `head_ids`, plus hot suffixes and their successors.

    Including the successor truncates a hot head to its prefix, so all heads with that prefix are
    identical and can be combined.
    """
    is_head = assignment.hot.copy()
    is_head[1:] |= assignment.hot[:-1] & (suffixes.owners[1:] == suffixes.owners[:-1])
    row_indices = pc.list_parent_indices(head_ids).to_numpy()
    head_ids = head_ids.flatten().to_numpy()
    starts = head_ids & 0xFFFFFFFF
    suffix_indices = np.searchsorted(suffixes.owners, row_indices) + starts
    in_bounds = suffix_indices < np.searchsorted(
        suffixes.owners, row_indices, side="right"
    )
    suffix_indices = suffix_indices[in_bounds]
    head_ids = head_ids[in_bounds]
    starts = starts[in_bounds]
    is_head[
        suffix_indices[
            _compute_head_ids(assignment.paths[suffix_indices], starts) == head_ids
        ]
    ] = True
    return np.flatnonzero(is_head)


def _build_head_leaves(
    batches: Iterator[pa.RecordBatch], partitioner: PrefixPartitioner
) -> Iterator[Columns]:
    """Yield each head and its words as a suffix tree leaf for its group.

    Only the earliest of a chunk's duplicate leaves is sent to that group. The rest are known
    repeats and are distributed evenly, so even a passage in a third of all texts causes no skew.
    """
    for batch in iter_text_chunks(batches):
        suffixes = Suffixes.of(batch["text"], partitioner.depth)
        assignment = partitioner.place(suffixes)
        heads = _locate_heads(batch["heads"], suffixes, assignment)
        row_indices, first_words = suffixes.owners[heads], suffixes.first_words[heads]
        ends = suffixes.words.bounds[row_indices + 1]
        ends[:-1] = np.minimum(ends[:-1], first_words[1:] + partitioner.depth - 1)

        doc_ids, versions = (
            batch[name].to_numpy()[row_indices] for name in ("doc_id", "version")
        )
        starts = suffixes.starts[heads]
        order = np.lexsort((starts, versions, doc_ids))
        heads, first_words, ends, doc_ids, versions, starts = (
            column[order]
            for column in (heads, first_words, ends, doc_ids, versions, starts)
        )
        normalized, offsets = suffixes.words.single_spaced()
        head_texts = [
            normalized[a:b]
            for a, b in zip(
                offsets[first_words].tolist(), offsets[ends].tolist(), strict=True
            )
        ]
        first_seen: dict[bytes, int] = {}
        sources = np.array(
            [first_seen.setdefault(words, i) for i, words in enumerate(head_texts)], int
        )

        is_leaf = sources == np.arange(len(sources))
        positions = np.stack([doc_ids, versions, starts])
        keep_mask = is_leaf | (positions != positions[:, sources]).any(axis=0)
        position_hashes = mix64(mix64(doc_ids.view(np.uint64)) + starts.view(np.uint64))
        groups = np.where(
            is_leaf,
            assignment.groups[heads],
            position_hashes % np.uint64(partitioner.groups),
        )
        words = pa.array(head_texts, pa.binary(), mask=~is_leaf)
        repeat_columns = (
            *positions,
            ends - first_words,
            doc_ids[sources],
            starts[sources],
        )
        yield [
            groups[keep_mask],
            words.filter(keep_mask),
            *(column[keep_mask] for column in repeat_columns),
        ]


def _find_group_repeats(group: pa.Table, min_words: int) -> Columns:
    """Find the repeats among a group's leaves and append those already identified upstream."""
    is_leaf = group["words"].is_valid()
    columns = (
        group.filter(is_leaf)
        .select(["words", *CorpusPosition._fields])
        .to_pydict()
        .values()
    )
    leaves = (
        Leaf(words, CorpusPosition(*position))
        for words, *position in zip(*columns, strict=True)
    )
    rows = [
        (*position, length, source.doc_id, source.start)
        for position, length, source in find_longest_repeats(leaves, min_words)
    ]
    known_repeats = (
        group.filter(pc.invert(is_leaf)).drop_columns(["group", "words"]).columns
    )
    new_repeats = np.array(rows, np.int64).reshape(-1, len(known_repeats)).T
    return [
        np.concatenate([new, known.to_numpy()])
        for new, known in zip(new_repeats, known_repeats, strict=True)
    ]


def _remove_repeat_spans(texts: pa.Array, repeats: pa.ListArray) -> Columns:
    """Remove the repeated word spans and their trailing whitespace from each text."""
    words = WordSpans.of(texts)
    spans = repeats.flatten()
    row_indices = pc.list_parent_indices(repeats).to_numpy()
    starts = words.bounds[row_indices] + spans.field("start").to_numpy()
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate((starts + spans.field("length").to_numpy())[order])
    row_indices = row_indices[order]
    starts = starts[order]
    run_bounds = find_run_boundaries(
        row_indices, np.cumsum(starts > np.roll(max_ends, 1))
    )
    row_indices = row_indices[run_bounds[:-1]]
    starts = starts[run_bounds[:-1]]
    ends = max_ends[run_bounds[1:] - 1]

    keep_mask = np.ones(words.text_bounds[-1], bool)
    text_ends = words.text_bounds[1:] - 1
    keep_mask[text_ends] = False
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[ends], text_ends[row_indices]
    )
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist(), strict=True):
        keep_mask[start:end] = False

    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    removed_bytes = np.append(0, np.cumsum(byte_ends - byte_starts))[span_offsets]
    text_offsets = words.text_bounds - np.arange(len(texts) + 1) - removed_bytes
    remaining = pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(text_offsets),
        pa.py_buffer(words.data[: len(keep_mask)][keep_mask]),
    )
    removed = pa.StructArray.from_arrays(
        [starts - words.bounds[row_indices], ends - starts], ["start", "length"]
    )
    return [
        pc.if_else(texts.is_valid(), remaining, None),
        words.counts,
        np.diff(np.append(0, np.cumsum(ends - starts))[span_offsets]),
        list_array(span_offsets, removed),
    ]
