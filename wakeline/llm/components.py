"""Distributed connected components for graphs whose edges may not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from wakeline.llm.arrays import splitmix64
from wakeline.llm.frames import store
from wakeline.operators.joins import salted_join
from wakeline.settings import TASK_LINKS


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``) with its component's representative node as ``label``.

    Each task finds the components within its own partition of the edges. Each node then takes as its parent
    the local root that comes first in a random order, and the contracted graph is solved recursively.
    No task holds more than about ``TASK_LINKS`` edges at a time.
    """
    edges = store(edges.select("a", "b"), "edges")
    max_edges_per_task = TASK_LINKS.of(edges.sparkSession)
    num_partitions = max(1, math.ceil(edges.count() / max_edges_per_task))
    local_roots = edges.repartition(num_partitions).mapInArrow(
        lambda batches: _local_roots(batches, depth), "node long, root long, draw long"
    )
    if num_partitions == 1:
        return store(local_roots.selectExpr("node", "root AS label"), "components")

    local_roots = store(local_roots, "stars")
    parents = store(
        local_roots.groupBy("node").agg(min_by("root", "draw").alias("parent")),
        "parents",
    )
    with_node_parent = salted_join(
        local_roots, parents.toDF("node", "a"), ["node"], "inner"
    )
    contracted_edges = salted_join(
        with_node_parent,
        parents.toDF("root", "b"),
        ["root"],
        "inner",
        sample_of=local_roots,
    )
    parent_labels = connected_components(
        contracted_edges.where("a != b").select("a", "b").distinct(), depth + 1
    )
    labelled = salted_join(
        parents, parent_labels.toDF("parent", "label"), ["parent"], "left"
    )
    return store(
        labelled.selectExpr("node", "coalesce(label, parent) AS label"), "components"
    )


def _local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its local component's ``root``, the node with the lowest hash (``draw``)."""
    nodes = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not nodes:
        return
    nodes = np.concatenate(nodes, axis=1).ravel()
    hashes, first_idx, inverse = np.unique(
        splitmix64(splitmix64(nodes) + seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    a, b = inverse.reshape(2, -1)

    # Union-find: each pass links every tree to its smallest adjacent root, then compresses paths.
    root = np.arange(len(hashes))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    yield pa.record_batch(
        {"node": nodes[first_idx], "root": nodes[first_idx][root], "draw": hashes[root]}
    )
