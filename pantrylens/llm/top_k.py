"""Exact top-k search by integer inner product, using No Random Access (NRA) on each shard."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.sorted_lists import SortedLists, select_exact_dtype
from pantrylens.operators.ordering import top_per_group

QUERY_BATCH_SIZE = 256
# `magnitude` is the score as a double, used to rank scores that overflow a bigint.
CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score bigint, magnitude double"


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component to `floor(scale * x)`. Non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_size: int = 4096,
    block_size: int = 16384,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. A query
    never matches its own id. Ties go to the smaller id, and all candidates are returned if there
    are fewer than `k`. Each task searches one vector shard for one query block, so memory use
    depends only on `shard_size` and `block_size`. Neither setting affects the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    maximum vector. Shorter vectors are zero-padded. A score that overflows 64 bits is ranked at
    double precision and returned as null. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = max(math.ceil(queries.count() / block_size), 1)
    num_shards = max(math.ceil(vectors.count() / shard_size), 1)
    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    vector_groups = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search, CANDIDATE_SCHEMA
    )
    sort_order = [F.desc("magnitude"), F.desc("score"), "vec_id"]
    ranked = top_per_group(candidates, "query_id", sort_order, k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate and hash-partition valid rows by id, then replicate each `num_replicas` times."""
    valid_rows = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return (
        valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.max(F.col("vector").cast("array<bigint>")).alias("components"))
        .withColumn(partition_col, F.pmod(F.xxhash64("id"), num_partitions).cast("int"))
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = vec_ids = scores = np.empty(0, np.int64)
    if len(block) and len(shard):
        shard = shard.sort_by("id")
        queries, vectors = _to_matrices(block["components"], shard["components"])
        index = SortedLists(vectors)
        # Fetch one extra candidate in case the query matches itself.
        results = [
            index.top(queries[start : start + QUERY_BATCH_SIZE], k + 1)
            for start in range(0, len(queries), QUERY_BATCH_SIZE)
        ]
        vec_ids = shard["id"].to_numpy()[
            np.concatenate([result.objects for result in results])
        ]
        query_ids = np.broadcast_to(block["id"].to_numpy()[:, None], vec_ids.shape)
        not_self_match = query_ids != vec_ids
        query_ids = query_ids[not_self_match]
        vec_ids = vec_ids[not_self_match]
        scores = np.concatenate([result.scores for result in results])[not_self_match]
    overflows = (scores < -(2**63)) | (scores > 2**63 - 1)
    exact_scores = pa.array(
        np.where(overflows, 0, scores).astype(np.int64), mask=overflows
    )
    columns = [query_ids, vec_ids, exact_scores, scores.astype(float)]
    return pa.table(columns, names=["query_id", "vec_id", "score", "magnitude"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer lists to equal-width matrices with a dtype that keeps products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    dtype = select_exact_dtype(*matrices)
    return [matrix.astype(dtype) for matrix in matrices]
