"""Connected components of a large undirected graph, by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration labels every node with the lowest-hash node among itself and its neighbours, then contracts nodes
that share a label. This removes a constant fraction of the nodes in expectation, so even a long chain takes a
logarithmic number of iterations. Contraction continues until no edges remain, so the result is exact. The edges
of a high-degree node are never gathered in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.operators.joins import skew_aware_join
from feedscope.operators.reshape import explode_rows
from feedscope.session import materialize, new_work_dir
from feedscope.sources.results import save_table

_LINKS_PER_TASK = 100_000


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the edge list (a, b) a `label`: the representative node of its connected component."""
    work_dir = new_work_dir(edges.sparkSession, "components")
    label_maps: list[tuple[DataFrame, int]] = []
    while True:
        seed = len(label_maps)
        # A checkpoint would propagate the joins' size estimate, which each iteration cubes until planning stalls.
        edges = save_table(
            _compress_local_components(edges, seed), work_dir, f"links_{seed}"
        )
        if edges.isEmpty():
            return (
                _resolve_labels(label_maps)
                if label_maps
                else edges.toDF("node", "label")
            )
        label_map = materialize(_compute_merge_labels(edges, seed))
        num_nodes, degree_sum = label_map.agg(F.count("*"), F.sum("count")).first()
        label_maps.append((label_map, num_nodes))
        # Local compression needs adjacent edges in the same partition, so coalesce as the graph shrinks.
        edges = _contract_graph(edges, label_map, num_nodes).coalesce(
            math.ceil(degree_sum / 2 / _LINKS_PER_TASK)
        )


def label_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0, 1, ... with the lowest index reachable through the edges (a, b), within a single task."""
    labels = np.arange(num_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        a, b = labels[a], labels[b]
    return labels


def _priority(node: Column | str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node)


def _compress_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite each component within an Arrow batch as a star rooted at its lowest-hash node, preserving connectivity.

    An iteration contracts a whole star at once, which avoids a long tail of iterations on a nearly contracted graph.
    """

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).reshape(-1, 2)
            nodes_by_priority, node_indices = np.unique(
                endpoints, axis=0, return_inverse=True
            )
            nodes = nodes_by_priority[:, 1]
            root_indices = label_local_components(
                len(nodes), *node_indices.reshape(-1, 2).T
            )
            is_leaf = nodes != nodes[root_indices]
            yield pa.record_batch(
                {"a": nodes[root_indices][is_leaf], "b": nodes[is_leaf]}
            )

    hashed_edges = edges.select(_priority("a", seed), "a", _priority("b", seed), "b")
    return hashed_edges.mapInArrow(build_star_edges, "a bigint, b bigint")


def _compute_merge_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `label` in the contracted graph and its degree as `count`."""
    a, b = F.col("a"), F.col("b")
    min_neighbour = F.min_by("neighbour", _priority("neighbour", seed))
    label = F.when(
        _priority(min_neighbour, seed) < _priority("node", seed), min_neighbour
    ).otherwise(F.col("node"))
    symmetric_edges = edges.select(
        explode_rows(["node", "neighbour"], [(a, b), (b, a)])
    )
    return symmetric_edges.groupBy("node").agg(
        label.alias("label"), F.count("*").alias("count")
    )


def _contract_graph(
    edges: DataFrame, label_map: DataFrame, num_nodes: int
) -> DataFrame:
    """Replace endpoints with their labels, then drop self-loops and deduplicate edges."""
    for endpoint_col, other_col in (("a", "b"), ("b", "a")):
        keyed_edges = edges.select(F.col(endpoint_col).alias("node"), other_col)
        relabelled = skew_aware_join(
            keyed_edges,
            label_map.drop("count"),
            ["node"],
            table_rows=num_nodes,
            key_counts=label_map.drop("label"),
        )
        edges = relabelled.select(F.col("label").alias(endpoint_col), other_col)
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _resolve_labels(label_maps: list[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve each node's final label. Mappings are joined in reverse so only the final join includes every node."""
    labels, num_labelled = label_maps[-1]
    for label_map, num_nodes in reversed(label_maps[:-1]):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        resolved = skew_aware_join(
            label_map, final_labels, ["label"], how="left", table_rows=num_labelled
        )
        labels = resolved.select("node", F.coalesce("final", "label").alias("label"))
        num_labelled = num_nodes
    return labels.select("node", "label")
