"""Tests for b-bit MinHash and near-duplicate clustering against exact Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pantrylens.llm.components import connected_components
from pantrylens.llm.minhash import MinHash
from pantrylens.llm.near_dedup import drop_near_duplicates, near_duplicates
from pantrylens.sources.tables import create_local_dataframe
from tests.llm import brute_force as plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import NO_COALESCE_CONF, collect_sorted_rows, settings


def assert_matches_brute_force(docs, texts, **options):
    roots = plain.near_duplicate_roots(texts)
    expected = [
        (n, len(plain.shingles(texts[n])), roots[n], roots[n] == n)
        for n in sorted(texts)
    ]
    assert collect_sorted_rows(near_duplicates(docs, **options)) == expected
    return roots


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("common", [0, 50, 86, 100])
def test_similarity_estimates_are_unbiased_across_bit_widths(bits, common):
    minhash = MinHash(shingle_words=1, bits=bits)

    def compute_signatures(offset):
        texts = [
            " ".join(f"{pair}-{n + offset}" for n in range(100)) for pair in range(400)
        ]
        return minhash.pack(minhash.minima(minhash.shingle_sets(pa.array(texts))))

    signatures = compute_signatures(0)
    jaccard = common / (200 - common)
    estimates = minhash.similarity(signatures, compute_signatures(100 - common))
    assert signatures.shape[1] == np.ceil(minhash.size * bits / 64)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.012)
    assert estimates.min() >= minhash.least_estimate(jaccard)


def test_threshold_is_exact_and_clustering_is_transitive(corpus):
    words = [f"w{i}" for i in range(400)]
    word_lists = [words[:104], words[:79], words[200:304], words[200:278]]
    word_lists += [
        random_words("chain", 400)[start : start + 100] for start in range(300, -1, -10)
    ]
    edge_cases = [
        "Two Words",
        "two\twords",
        "ÉCOLE",
        "école",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(enumerate([*map(" ".join, word_lists), *edge_cases]))
    roots = assert_matches_brute_force(corpus(texts), texts)
    assert [roots[doc_id] for doc_id in (1, 3, 34)] == [0, 3, 4]


@pytest.mark.parametrize("tile_size", [4, 256])
def test_finds_all_near_duplicates_in_skewed_buckets(corpus, tile_size):
    base = random_words("base", 150)
    footer = random_words("footer", 60)
    long_doc = random_words("long", 30_000)
    word_lists = [
        replace_random_words(base, seed, 1 + seed % 5) for seed in range(70)
    ] + [base] * 30
    word_lists += [random_words(seed, 6 + seed % 12) + footer for seed in range(40)]
    word_lists += [long_doc, replace_random_words(long_doc, 1, 300)]
    random.Random(0).shuffle(word_lists)
    texts = dict(enumerate(map(" ".join, word_lists)))
    assert_matches_brute_force(corpus(texts), texts, tile_size=tile_size)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(corpus):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        corpus(rows), "kept", "version", "count", "_shared", "root"
    )
    assert collect_sorted_rows(near_duplicates(docs)) == [
        *[(None, 1, None, True)] * 2,
        *[(1, 1, 1, True)] * 2,
        *[(2, 1, 1, False)] * 2,
        (3, 1, 1, False),
        (4, 0, 4, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(None, "a", "mine"), (1, "a", "mine"), (4, None, "mine")]
    assert (
        collect_sorted_rows(deduplicated_df.select("doc_id", "text", "kept"))
        == expected
    )


def test_empty_input_returns_no_rows(corpus):
    assert drop_near_duplicates(corpus({})).collect() == []


def test_connected_components_handles_long_paths_and_star_graph_across_partitions(
    spark,
):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [(nodes[n], nodes[n + 1]) for n in range(299) if n != 150]
    edges += [(max(nodes[300:]), node) for node in nodes[300:]] * 2
    with settings(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            connected_components(
                create_local_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
    expected = plain.components(nodes, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
