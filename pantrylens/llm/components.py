"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.batches import Columns, map_batches
from pantrylens.llm.salting import salted_join
from pantrylens.llm.tables import settle
from pantrylens.operators.merging import shuffle_join

EDGE_BATCH_SIZE = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges_df` has two integer columns. Each iteration contracts every partition's edges into star
    graphs. If a node has several roots, the larger ones are linked to the smallest, and every edge
    is then redirected to its root's root (pointer jumping). Rows are grouped only by their larger
    endpoint, with at most one row per task, and roots are looked up with a salted join, so no
    component is ever collected into a single task, whatever its size.
    """
    current_df = edges_df.select(
        *(F.col(name).cast("bigint") for name in edges_df.columns)
    )
    while True:
        # Sort the edges so that a retried task emits the same stars as the original attempt.
        sorted_df = current_df.sortWithinPartitions(*current_df.columns)
        stars_df = map_batches(
            sorted_df, _contract_partition_edges, "node bigint, root bigint"
        )
        nodes_df = settle(
            stars_df.groupBy("node").agg(F.collect_set("root").alias("roots")), "stars"
        )
        nodes_df = nodes_df.withColumn("root", F.array_min("roots"))
        parents_df = nodes_df.selectExpr("node AS root", "root AS above")
        jumps_df = shuffle_join(nodes_df.groupBy("root").count(), parents_df, "root")
        if nodes_df.filter("size(roots) > 1").isEmpty() and jumps_df.isEmpty():
            return nodes_df.select("node", "root")
        child = F.explode(
            F.array_append(F.array_remove("roots", F.col("root")), F.col("node"))
        )
        relinked_df = salted_join(
            nodes_df.select(child.alias("node"), "root"), jumps_df, "root", "left"
        )
        current_df = relinked_df.select(
            "node", F.coalesce("above", "root").alias("root")
        )


def _contract_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.stack([column.to_numpy() for column in batch.columns], axis=1)
        )
        if sum(map(len, edge_buffer)) >= EDGE_BATCH_SIZE:
            yield _to_star_edges(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _to_star_edges(np.concatenate(edge_buffer))


def _to_star_edges(edges: np.ndarray) -> Columns:
    """Return edges linking each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return [nodes[is_child], nodes[roots[is_child]]]
