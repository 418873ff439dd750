"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketlens.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches a task processes at a time, which bounds its memory usage.
BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, chunk_batches: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, a member node's ID.

    Each iteration partitions the edges by node, splitting only high-degree nodes across tasks.
    Tasks contract each local component to the node with the lowest random priority. The next
    iteration runs on those representatives, with an edge wherever they were assigned to the same
    node, so the graph shrinks by a constant factor in expectation regardless of its diameter.
    """
    levels = []
    current_edges = edges.toDF("node", "neighbour").dropna()
    for seed in count():
        assignments = materialize(
            _assign_component_labels(current_edges, seed, chunk_batches)
        )
        levels.append(
            assignments.filter("claimant = component").select("node", "component")
        )
        conflicts = assignments.filter("claimant <> component")
        if conflicts.isEmpty():
            break
        current_edges = conflicts.selectExpr(
            "claimant AS node", "component AS neighbour"
        ).distinct()

    labels = levels.pop()
    while levels:
        label_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = (
            levels.pop()
            .join(label_mapping, "component", "left")
            .selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return labels


def _assign_component_labels(
    edges: DataFrame, seed: int, chunk_batches: int
) -> DataFrame:
    """Return each node's per-chunk representatives (``claimant``) and their min (``component``)."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, chunk_batches)):
            yield _local_representatives(pa.Table.from_batches(chunk))

    node_type = edges.schema["node"].dataType.simpleString()
    return (
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "neighbour")
        .selectExpr(
            "*",
            f"xxhash64({seed}, node) AS node_priority",
            f"xxhash64({seed}, neighbour) AS neighbour_priority",
        )
        .mapInArrow(contract_chunks, f"node {node_type}, claimant {node_type}")
        .selectExpr("*", "min(claimant) OVER (PARTITION BY node) AS component")
        .distinct()
    )


def _local_representatives(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-priority node of its local component."""
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["neighbour"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate(
        [edges["node_priority"], edges["neighbour_priority"]]
    )
    priority_order = np.argsort(priority, kind="stable")
    src, dst = np.split(np.argsort(priority_order)[codes], 2)

    root = np.arange(len(priority))
    while not np.array_equal(src, dst):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch({"node": nodes, "claimant": nodes.take(root)})
