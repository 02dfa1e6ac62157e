"""Build a sparse suffix tree and extract repeats from its internal nodes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple


class CorpusPosition(NamedTuple):
    """The start position of a suffix. Positions sort in corpus order."""

    doc_id: int
    version: int
    start: int


class Leaf(NamedTuple):
    """A suffix and its position. Each word in `words` is followed by a single space."""

    words: bytes
    place: CorpusPosition


class Repeat(NamedTuple):
    """A span of `length` words at `place` that also occurs at the earlier position `source`."""

    place: CorpusPosition
    length: int
    source: CorpusPosition


@dataclass
class Node:
    """An internal node `depth` words below the root, with the earliest position in each branch."""

    depth: int
    branches: list[CorpusPosition]


def count_common_prefix_words(left: bytes, right: bytes) -> int:
    """Count the complete words in the longest common prefix of two suffixes."""
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return left.count(b" ", 0, min_length - (diff_bits.bit_length() + 7) // 8)


def iter_internal_nodes(leaves: Iterable[Leaf]) -> Iterator[Node]:
    """Yield the tree's internal nodes in post-order, excluding the root.

    Leaves are inserted in sorted order, so the stack only holds the path to the most recent leaf.
    """
    sorted_leaves = sorted(set(leaves))
    next_suffixes = [leaf.words for leaf in sorted_leaves[1:]] + [b""]
    stack = [Node(0, [])]
    for (words, earliest), next_words in zip(
        sorted_leaves, next_suffixes, strict=False
    ):
        lcp_length = count_common_prefix_words(words, next_words)
        while stack[-1].depth > lcp_length:
            node = stack.pop()
            node.branches.append(earliest)
            earliest = min(node.branches)
            yield node
        if stack[-1].depth < lcp_length:
            stack.append(Node(lcp_length, []))
        stack[-1].branches.append(earliest)


def find_longest_repeats(leaves: Iterable[Leaf], min_words: int) -> Iterator[Repeat]:
    """Yield each suffix's longest match with an earlier suffix, if at least `min_words` long."""
    for node in iter_internal_nodes(leaves):
        if node.depth >= min_words:
            source = min(node.branches)
            yield from (
                Repeat(pos, node.depth, source)
                for pos in node.branches
                if pos != source
            )
