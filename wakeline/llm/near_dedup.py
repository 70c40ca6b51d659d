"""Near-duplicate document clustering using LSH banding of DartMinHash signatures.

Texts with identical shingles are collapsed into one node. Nodes whose signatures match on a full band
share a bucket and are connected by an edge if their exact similarity meets the threshold. Buckets are
never exploded into all pairs, because a cluster needs only enough edges to stay connected:

1. In a few cheap passes, each node selects its best candidate from another cluster.
   This connects a group of any size with a linear number of exact comparisons.
2. A final pass resolves buckets that still contain multiple clusters, so no edge that would merge
   two clusters is missed. It compares only cross-cluster pairs, tile by tile, and uses exact
   similarity bounds to prune near misses before they are materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from wakeline.llm.arrays import (
    bounded_slices,
    map_slices,
    splitmix64,
    counts_to_offsets,
    run_start_mask,
    to_list_array,
    to_struct_array,
    expand_run_lengths,
)
from wakeline.llm.components import connected_components
from wakeline.llm.darts import shingle_counts, compute_signatures
from wakeline.llm.frames import (
    ROW_KEY,
    row_id_to_doc_id,
    join_row_results,
    join_lookup,
    valid_utf8_text,
    row_key,
    store,
    with_joined_results,
)
from wakeline.operators.joins import salted_join
from wakeline.runtime import create_empty_df

_DIGEST_COLUMNS = ["digest", "digest_tag"]
_PROFILE_COLUMNS = ("node", "label", "size", "shareable", "signature", "parities")

# At this size, the parity bitmaps of two texts near the threshold capture about 95% of their differences.
_PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares a bucket with probability 0.99995.
    ``tile_nodes`` and ``spanning_passes`` control how the work is split and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5
    tile_nodes: int = 64
    spanning_passes: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width, self.tile_nodes) < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1] and all sizes must be positive: {self}"
            )

    @property
    def coordinates(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_width

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching hash values: five standard deviations below the mean at the threshold."""
        expected = self.coordinates * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def mark_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the smallest ``doc_id`` in the cluster), ``class_size`` and ``kept`` to ``docs``.

    Documents are connected if the weighted Jaccard similarity of their shingle counts meets the threshold,
    and each connected component is a cluster. Words are compared without normalization. A text shorter
    than one shingle matches only texts with the same words, and all texts without words form one cluster.
    Exactly one row per cluster is marked ``kept``, even if that row is duplicated.
    """
    signatures = docs.select(
        *row_key(), _signature(valid_utf8_text(), config).alias("signed")
    )
    signatures = store(signatures.select(*ROW_KEY, "signed.*"), "signatures")
    nodes = signatures.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(struct(*ROW_KEY)).alias("first"),
        count("*").alias("copies"),
        first("size").alias("size"),
        first("signature").alias("signature"),
    )
    nodes = store(nodes.withColumn("node", monotonically_increasing_id()), "nodes")

    labeled_nodes = _with_labels(nodes, _cluster_nodes(docs, nodes, config))
    clusters = labeled_nodes.groupBy("label").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    duplicate_nodes = join_lookup(
        labeled_nodes.select(*_DIGEST_COLUMNS, "label"),
        clusters.where("class_size > 1"),
        ["label"],
    )
    members = (
        join_lookup(signatures, duplicate_nodes, _DIGEST_COLUMNS)
        .select(*ROW_KEY, "keeper", "class_size")
        .distinct()
    )

    def build_output_columns(member: Column) -> dict[str, Column]:
        member_key = struct(*(member[name].alias(name) for name in ROW_KEY))
        representative_key = coalesce(member["keeper"], member_key)
        return {
            "class_id": row_id_to_doc_id(representative_key["row_id"]),
            "class_size": coalesce(member["class_size"], lit(1)),
            "kept": (representative_key == member_key) & ~member["is_repeat"],
        }

    return with_joined_results(
        docs, store(members, "class-members"), build_output_columns
    )


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the cluster ``label`` of each ``node`` that has at least one edge."""
    labels = create_empty_df(docs.sparkSession, "node long, label long")
    members = _find_unresolved_members(_explode_lsh_bands(nodes, config), labels)
    shingle_hashes = _fetch_shingle_hashes(
        docs, nodes.join(members, "node", "left_semi"), config
    )
    profiles = nodes.select("node", "signature", "size", col("size").alias("shareable"))

    def merge_clusters(pairs: DataFrame) -> DataFrame:
        return connected_components(
            _verify_pairs(pairs, shingle_hashes, config.threshold).union(labels)
        )

    for seed in range(config.spanning_passes):
        labels = merge_clusters(
            _find_best_matches(members.join(profiles, "node"), config, seed)
        )
        members = _find_unresolved_members(members, labels)
        if members.isEmpty():
            return labels

    profiles = _filter_linkable_profiles(
        profiles, shingle_hashes.join(members, "node", "left_semi"), config.threshold
    )
    members = _find_unresolved_members(
        members.join(profiles, "node", "left_semi"), labels
    )
    if members.isEmpty():
        return labels
    return merge_clusters(_find_remaining_pairs(members.join(profiles, "node"), config))


def _signature(text: Column, config: SimilarityConfig) -> Column:
    """Compute a text's signature, its shingle count, and a 128-bit digest of its shingles."""

    def compute_batch_signatures(texts: list[str]) -> pa.Array:
        shingle_sets = shingle_counts(texts, config.shingle_words)
        doc_idx, shingle_hashes = shingle_sets.units()
        digest = np.zeros((2, shingle_sets.count), np.int64)
        np.add.at(digest[0], doc_idx, shingle_hashes)
        np.add.at(digest[1], doc_idx, splitmix64(shingle_hashes).view(np.int64))
        signatures = pa.array(
            [
                row.tobytes()
                for row in compute_signatures(shingle_sets, config.coordinates)
            ],
            pa.binary(),
        )
        return to_struct_array(
            digest=digest[0],
            digest_tag=digest[1],
            size=shingle_sets.totals().astype(np.int64),
            signature=signatures,
        )

    @arrow_udf("digest long, digest_tag long, size long, signature binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        return map_slices(compute_batch_signatures, texts)

    return signature_udf(text)


def _explode_lsh_bands(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_bytes = 2 * config.band_width
    buckets = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    return nodes.select("node", posexplode(array(*buckets)).alias("band", "bucket"))


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one cluster.

    Each row has its bucket's size (``total``), largest cluster (``main``), and count of other nodes (``outsiders``).
    """
    labeled_members = _with_labels(members.select("node", "band", "bucket"), labels)
    cluster_counts = labeled_members.groupBy("bucket", "label").count()
    bucket_stats = cluster_counts.groupBy("bucket").agg(
        F.sum("count").alias("total"),
        max_by("label", "count").alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return store(
        join_lookup(labeled_members, bucket_stats.where("outsiders > 0"), ["bucket"]),
        "bucket-members",
    )


def _fetch_shingle_hashes(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the shingle hashes of ``nodes``. Each occurrence of a repeated shingle gets a distinct hash."""

    @arrow_udf("array<long>")
    def shingle_hashes_udf(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda batch: to_list_array(
                shingle_counts(batch, shingle_words).units(), len(batch)
            ),
            texts,
        )

    shingle_words = config.shingle_words
    texts = join_row_results(
        docs.select(*row_key(), valid_utf8_text().alias("text")),
        nodes.select("node", "first.*"),
    )
    return store(
        texts.dropDuplicates(ROW_KEY).select(
            "node", shingle_hashes_udf("text").alias("units")
        ),
        "shingles",
    )


def _filter_linkable_profiles(
    profiles: DataFrame, shingle_hashes: DataFrame, threshold: float
) -> DataFrame:
    """Keep the profiles of nodes that share enough shingles with other nodes to possibly meet the threshold.

    This prunes buckets of texts that only share a common passage, which would be large and yield no matches.
    Sets ``shareable`` to the number of shared shingles and adds ``parities``, the parity bitmap of all shingles.
    """

    @arrow_udf("binary")
    def parity_bitmap_udf(hash_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_parity_bitmap(hashes.values.to_numpy()) for hashes in hash_lists],
            pa.binary(),
        )

    nodes_by_shingle = shingle_hashes.select(
        "node", explode("units").alias("unit")
    ).groupBy("unit")
    unshared_shingles = nodes_by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).where("node = last")
    parities = shingle_hashes.select(
        "node", parity_bitmap_udf("units").alias("parities")
    )
    with_unshared_counts = profiles.join(parities, "node").join(
        unshared_shingles.groupBy("node").count(), "node", "left"
    )
    with_shared_counts = with_unshared_counts.withColumn(
        "shareable", col("size") - coalesce("count", lit(0))
    ).drop("count")
    return store(
        with_shared_counts.where(try_divide("shareable", "size") >= threshold),
        "linkable",
    )


def _parity_bitmap(shingle_hashes: np.ndarray) -> bytes:
    """Build a bitmap with a power-of-two length in which each shingle hash toggles one bit."""
    num_bits = max(
        8, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingle_hashes) - 1).bit_length()
    )
    return np.packbits(
        np.bincount(shingle_hashes & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def _symmetric_difference_lower_bound(left: bytes, right: bytes) -> int:
    """Return a lower bound on the symmetric difference size from two parity bitmaps, XOR-folding the longer to fit."""
    shorter, longer = sorted((left, right), key=len)
    diff_bits = int.from_bytes(shorter)
    for start in range(0, len(longer), len(shorter)):
        diff_bits ^= int.from_bytes(longer[start : start + len(shorter)])
    return diff_bits.bit_count()


def _split_into_tiles(
    members: DataFrame, count_col: str, tile_nodes: int, seed: int = 0
) -> DataFrame:
    """Hash-partition each bucket into tiles of about ``tile_nodes`` members, given its member count in ``count_col``."""
    tile = pmod(
        xxhash64("node", "bucket", lit(seed)), ceil(col(count_col) / tile_nodes)
    )
    profile = struct(*(name for name in _PROFILE_COLUMNS if name in members.columns))
    members_by_tile = members.groupBy(
        "bucket", "band", "total", "outsiders", tile.alias("tile")
    )
    return members_by_tile.agg(collect_list(profile).alias("nodes"))


def _find_best_matches(
    members: DataFrame, config: SimilarityConfig, seed: int
) -> DataFrame:
    """For each node ``a``, find the most similar node ``b`` that shares a tile and has a smaller cluster label."""
    tiles = _split_into_tiles(members, "total", config.tile_nodes, seed).selectExpr(
        "band", "nodes AS a", "nodes AS b"
    )
    candidates = _screen_tiles(tiles, config, best_only=True)
    return candidates.groupBy("a").agg(max_by("b", "agreement").alias("b"))


def _find_remaining_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find cross-cluster candidate pairs, skipping comparisons within each bucket's largest cluster."""

    def explode_tile_ids(count_col: str) -> Column:
        return explode(
            sequence(lit(0).cast("long"), ceil(col(count_col) / config.tile_nodes) - 1)
        )

    relabeled = members.withColumn(
        "label", when(col("label") == col("main"), -1).otherwise(col("label"))
    )
    left = _split_into_tiles(
        relabeled.where("label >= 0"), "outsiders", config.tile_nodes
    ).select(
        "bucket",
        "band",
        col("tile").alias("row"),
        explode_tile_ids("total").alias("column"),
        col("nodes").alias("a"),
    )
    right = _split_into_tiles(relabeled, "total", config.tile_nodes).select(
        "bucket",
        explode_tile_ids("outsiders").alias("row"),
        col("tile").alias("column"),
        col("nodes").alias("b"),
    )
    tiles = left.join(right, ["bucket", "row", "column"]).select("band", "a", "b")
    return _screen_tiles(tiles, config, best_only=False)


def _screen_tiles(
    tiles: DataFrame, config: SimilarityConfig, best_only: bool
) -> DataFrame:
    """Return candidate pairs of a node from list ``a`` and a node with a smaller label from list ``b``.

    With ``best_only``, keep each node's best match per tile. Otherwise, emit each pair once, in its first matching band.
    """

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights, widths = (
                batch[side].value_lengths().to_numpy().astype(np.int64) for side in "ab"
            )
            for row_slice in bounded_slices(heights * widths, 50_000):
                yield _find_candidate_pairs(
                    batch[row_slice],
                    heights[row_slice],
                    widths[row_slice],
                    config,
                    best_only,
                )

    return tiles.mapInArrow(screen_batches, "a long, b long, agreement long")


def _find_candidate_pairs(
    tiles: pa.RecordBatch,
    heights: np.ndarray,
    widths: np.ndarray,
    config: SimilarityConfig,
    best_only: bool,
) -> pa.RecordBatch:
    left, right = (_profile_arrays(tiles[side].flatten(), config) for side in "ab")
    tile, cell = expand_run_lengths(heights * widths)
    a = counts_to_offsets(heights)[tile] + cell // widths[tile]
    b = counts_to_offsets(widths)[tile] + cell % widths[tile]

    max_intersection = np.minimum(left["shareable"][a], right["shareable"][b])
    max_similarity = max_intersection / np.maximum(
        left["size"][a] + right["size"][b] - max_intersection, 1
    )
    is_candidate = (left["label"][a] > right["label"][b]) & (
        max_similarity >= config.threshold
    )
    tile = tile[is_candidate]
    a = a[is_candidate]
    b = b[is_candidate]

    hash_matches = left["signature"][a] == right["signature"][b]
    match_counts = hash_matches.sum(axis=(1, 2))
    selected = np.flatnonzero(match_counts >= config.least_agreement)
    if best_only:
        selected = selected[np.lexsort((-match_counts[selected], a[selected]))]
        selected = selected[run_start_mask(a[selected])]
    else:
        selected = selected[
            hash_matches[selected].all(axis=2).argmax(axis=1)
            == tiles["band"].to_numpy()[tile[selected]]
        ]
        total_sizes = left["size"][a[selected]] + right["size"][b[selected]]
        min_differences = np.fromiter(
            map(
                _symmetric_difference_lower_bound,
                left["parities"][a[selected]],
                right["parities"][b[selected]],
            ),
            int,
        )
        selected = selected[
            (total_sizes - min_differences) / (total_sizes + min_differences)
            >= config.threshold
        ]
    pairs = [
        left["node"][a[selected]],
        right["node"][b[selected]],
        match_counts[selected],
    ]
    return pa.record_batch(pairs, ["a", "b", "agreement"])


def _profile_arrays(
    profiles: pa.StructArray, config: SimilarityConfig
) -> dict[str, np.ndarray]:
    arrays = {
        field.name: profiles.field(field.name).to_numpy(zero_copy_only=False)
        for field in profiles.type
    }
    signature_values = np.frombuffer(b"".join(arrays["signature"]), np.uint16)
    return arrays | {
        "signature": signature_values.reshape(-1, config.bands, config.band_width)
    }


def _verify_pairs(
    pairs: DataFrame, shingle_hashes: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``pairs`` whose exact weighted Jaccard similarity meets the threshold."""
    pairs = store(pairs.select("a", "b"), "candidates")
    with_left_hashes = salted_join(
        pairs, shingle_hashes.toDF("a", "left"), ["a"], "inner"
    )
    with_both_hashes = salted_join(
        with_left_hashes,
        shingle_hashes.toDF("b", "right"),
        ["b"],
        "inner",
        sample_of=pairs,
    )
    overlaps = with_both_hashes.selectExpr(
        "a",
        "b",
        "size(array_intersect(left, right)) AS common",
        "size(left) + size(right) AS sum",
    )
    return overlaps.where(
        try_divide("common", col("sum") - col("common")) >= threshold
    ).select("a", "b")
