"""Tests for no-random-access (NRA) top-k search against a full sort of all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pantrylens.llm.sorted_lists import SortedLists
from pantrylens.llm.top_k import quantize, top_inner_products
from pantrylens.sources.tables import create_local_dataframe
from tests.llm.texts import with_conflicting_columns
from tests.support import INF, NAN, collect_sorted_rows

COLUMNS = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (
                -sum(a * b for a, b in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return rows


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_sorted_lists_return_top_k_and_break_ties_by_lowest_index(spread):
    vectors = (
        np.random.default_rng(spread)
        .integers(-spread, spread + 1, (700, 5))
        .astype(float)
    )
    top_k = SortedLists(vectors).top(vectors[:50], 10)
    scores = vectors[:50] @ vectors.T
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert (np.sort(top_k.objects) == np.sort(expected)).all()
    assert (top_k.scores == np.take_along_axis(scores, top_k.objects, axis=1)).all()


def test_scan_terminates_early_once_top_k_is_final():
    vectors = np.random.default_rng(0).integers(0, 10, (6400, 4)).astype(float)
    vectors[[5, 50, 500]] += 100
    top_k = SortedLists(vectors).top(np.ones((1, 4)), 3)
    assert (sorted(top_k.objects[0]), top_k.depths[0]) == ([5, 50, 500], 100)


@pytest.mark.parametrize(("shard_size", "block_size"), [(4096, 100), (40, 7)])
def test_result_is_independent_of_shard_and_block_size(spark, shard_size, block_size):
    values = np.random.default_rng(1).integers(-4, 5, (300, 6))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist(), start=-20))
    df = create_local_dataframe(spark, vectors.items(), COLUMNS)
    result_df = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 10, shard_size, block_size
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(-20, 280, 10), 10
    )


def test_handles_invalid_duplicate_short_and_large_magnitude_vectors(spark):
    vectors = {
        1: [2**30 + 1, 1],
        2: [2**30 + 1],
        3: [],
        4: [2**30 + 1, 1, 7],
        5: [0, -3],
    }
    rows = [
        *vectors.items(),
        (1, vectors[1]),
        (5, [-1]),
        (None, [9]),
        (6, None),
        (7, [9, None]),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, COLUMNS), "rank", "score", "shard", "id"
    )
    assert collect_sorted_rows(top_inner_products(df, df)) == brute_force_top_k(
        vectors, vectors, 10
    )
    assert top_inner_products(df.limit(0), df).collect() == []
    assert top_inner_products(df, df.limit(0)).collect() == []


def test_score_overflowing_int64_is_ranked_but_returned_as_null(spark):
    df = create_local_dataframe(
        spark, [(1, [2**40]), (2, [2**40]), (3, [1]), (4, [-(2**40)])], COLUMNS
    )
    actual = collect_sorted_rows(top_inner_products(df.filter("vec_id = 1"), df))
    assert actual == [(1, 1, 2, None), (1, 2, 3, 2**40), (1, 3, 4, None)]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_local_dataframe(
        spark, [([0.5, -0.0001, NAN, -INF, None],), (None,)], "x array<float>"
    )
    assert collect_sorted_rows(df.select(quantize(F.col("x")))) == [
        (None,),
        ([512, -1, None, None, None],),
    ]
