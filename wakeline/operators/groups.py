"""Split transactions into groups with disjoint keys, which can be applied in parallel.

The groups are the connected components of a bipartite graph with an edge from each transaction (``node``)
to every key it changes within its hour. Edges are never expanded into transaction pairs.

An hour with few enough edges is processed in a single task. Larger hours are first reduced by
join-based graph contraction, which shrinks the graph by a constant factor per round until it fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from wakeline.functions.names import quote_all
from wakeline.functions.times import truncate_to_hour
from wakeline.layout import CHANGED_AT
from wakeline.operators.changes import with_known_commit_time
from wakeline.operators.joins import join_aggregate, salted_join
from wakeline.runtime import materialize
from wakeline.settings import TASK_LINKS

_GROUPS_SCHEMA = "hour_start timestamp_ntz, node binary, least binary, size bigint"


def compute_transaction_groups(
    log: DataFrame, commits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the hour, group LSN (the group's minimum) and group size of each transaction with a commit time."""
    changes = with_known_commit_time(
        log.select("start_lsn", struct(*quote_all(keys)).alias("key")), commits
    )
    edges = changes.select(
        truncate_to_hour(CHANGED_AT).alias("hour_start"),
        col("start_lsn").alias("node"),
        "key",
    )
    small_df, oversized_df = _split_oversized_hours(edges)
    groups_df = _find_components_per_hour(small_df)
    if oversized_df is not None:
        members_df = materialize(
            _label_connected_components(oversized_df), "group-members"
        )
        group_stats_df = members_df.groupBy("label").agg(
            F.min("node").alias("least"), count("*").alias("size")
        )
        groups_df = groups_df.unionByName(
            salted_join(members_df, group_stats_df, ["label"], "inner").drop("label")
        )
    return groups_df.selectExpr(
        "node AS start_lsn", "hour_start", "least AS group_lsn", "size AS group_size"
    )


def _split_oversized_hours(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into hours that fit in one task and oversized hours (``None`` if there are none)."""
    edges = materialize(edges, "links")
    oversized_hours = (
        edges.groupBy("hour_start")
        .count()
        .where(col("count") > TASK_LINKS.of(edges.sparkSession))
    )
    if oversized_hours.isEmpty():
        return edges, None
    oversized_hours = materialize(oversized_hours, "busy-hours")
    return edges.join(oversized_hours, "hour_start", "left_anti"), edges.join(
        oversized_hours, "hour_start", "left_semi"
    )


def _label_connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Assign each node a ``label`` that uniquely identifies its connected component."""
    leaders = materialize(_choose_leaders(edges, seed=depth), "leaders")
    small_df, oversized_df = _split_oversized_hours(_contract_links(edges, leaders))
    labels_df = _find_components_per_hour(small_df).selectExpr(
        "node AS leader", "least AS label"
    )
    if oversized_df is not None:
        labels_df = labels_df.union(
            _label_connected_components(oversized_df, depth + 1).select("node", "label")
        )
    joined_df = salted_join(leaders, labels_df, ["leader"], "left")
    return joined_df.selectExpr(
        "hour_start", "node", "coalesce(label, leader) AS label"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and those sharing a key."""
    priority = struct(xxhash64("node", lit(seed)).alias("draw"), "node")
    key_leaders_df = edges.groupBy("hour_start", "key").agg(
        F.min(priority).alias("first")
    )
    candidates = salted_join(edges, key_leaders_df, ["hour_start", "key"], "inner")
    return candidates.groupBy("hour_start", "node").agg(
        F.min("first")["node"].alias("leader")
    )


def _contract_links(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each node with its leader and drop the keys that no longer connect multiple nodes."""
    joined_df = salted_join(edges, leaders.drop("hour_start"), ["node"], "inner")
    contracted_df = joined_df.selectExpr(
        "hour_start", "leader AS node", "key"
    ).distinct()
    shared_keys_df = (
        contracted_df.groupBy("hour_start", "key")
        .count()
        .where("count > 1")
        .drop("count")
    )
    return join_aggregate(
        contracted_df, shared_keys_df, ["hour_start", "key"], "left_semi"
    )


def _find_components_per_hour(edges: DataFrame) -> DataFrame:
    """Return each node with its component's minimum node (``least``) and ``size``, computed per hour."""

    def find_components(hour_edges: pa.Table) -> pa.Table:
        nodes = hour_edges["node"].unique().sort()
        node_ids = pc.index_in(hour_edges["node"], nodes).to_numpy()
        key_ids = np.zeros(len(hour_edges), np.int64)
        for key_field in hour_edges["key"].combine_chunks().flatten():
            composite_ids = (
                key_ids * len(hour_edges)
                + key_field.dictionary_encode().indices.to_numpy()
            )
            key_ids = np.unique(composite_ids, return_inverse=True)[1]

        # Union-find: each pass attaches every tree to the smallest root it shares a key with, then compresses paths.
        root = np.arange(len(nodes))
        while True:
            min_root_by_key = np.full(len(hour_edges), len(nodes))
            np.minimum.at(min_root_by_key, key_ids, root[node_ids])
            if np.array_equal(min_root_by_key[key_ids], root[node_ids]):
                break
            np.minimum.at(root, root[node_ids], min_root_by_key[key_ids])
            while not np.array_equal(root, root[root]):
                root = root[root]

        hour_start = pa.repeat(hour_edges["hour_start"][0], len(nodes))
        size = np.bincount(root)[root]
        return pa.table(
            {
                "hour_start": hour_start,
                "node": nodes,
                "least": nodes.take(root),
                "size": size,
            }
        )

    return edges.groupBy("hour_start").applyInArrow(find_components, _GROUPS_SCHEMA)
