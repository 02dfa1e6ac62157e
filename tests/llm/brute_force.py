"""Brute-force reference implementations of the corpus operators."""

import re
import string
import struct
from collections import Counter, defaultdict
from itertools import combinations

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text):
    words = split_words((text or "").translate(LOWER_CASE))
    return set(windows(words, min(5, len(words)))) if words else set()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_roots(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 4 * n >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return components(shingle_sets, edges)


def remove_repeated_spans(texts, width=20):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = split_words(text), set()
        for start, window in enumerate(windows(words, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return deduplicated


def text_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def capped_targets(sizes, weights, budget, max_epochs=3):
    """Allocate a budget across sources by weight, redistributing any excess over the epoch cap."""
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if scale * uncapped[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def unpack(pieces, sequence_length):
    """Reassemble ordered (doc_id, token_ids) pairs, asserting the pieces are contiguous and complete."""
    documents, tokens_per_sequence = [], Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.start == 0:
            documents.append((piece.doc_id, [], piece.doc_tokens))
        doc_id, token_ids, n_tokens = documents[-1]
        assert (piece.doc_id, piece.start, piece.doc_tokens) == (
            doc_id,
            len(token_ids),
            n_tokens,
        )
        assert (
            piece.offset == tokens_per_sequence[piece.sequence_id] and piece.length > 0
        )
        token_ids += struct.unpack(f"<{piece.length}I", piece.ids)
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert max(tokens_per_sequence.values(), default=0) <= sequence_length
    assert all(len(token_ids) == n_tokens for _, token_ids, n_tokens in documents)
    return [(doc_id, token_ids) for doc_id, token_ids, _ in documents]
