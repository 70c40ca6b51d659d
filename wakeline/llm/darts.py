"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a weight-rank plane divided into unit regions. A region's hash determines how many
darts (pseudorandom points) it contains, one on average, and their positions. A dart hits a set if it lies
below the element's weight in that set. Each dart maps to one signature coordinate, which keeps the
lowest-ranked hit. The probability that two sets agree in a coordinate equals their weighted Jaccard
similarity.

Only low-rank regions can contain a minimum. A signature of ``k`` coordinates therefore costs about
``k log k`` darts plus one per unit of weight, rather than ``k`` hashes per element.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import (
    Items,
    code_points,
    combine_hashes,
    splitmix64,
    hash_ngrams,
    run_start_mask,
    expand_run_lengths,
    hash_words,
)

# CDF of the number of darts per region: Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


class WeightedSets(NamedTuple):
    """``count`` weighted sets stored as a flat array of hashed elements, sorted by set index (``owner``)."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owner, self.weight, self.count)

    def units(self) -> Items:
        """Return one hash per unit of weight. For integer weights, plain Jaccard on these equals weighted Jaccard."""
        element_idx, level = expand_run_lengths(np.ceil(self.weight).astype(np.int64))
        return Items(
            self.owner[element_idx],
            combine_hashes(self.element[element_idx], level).view(np.int64),
        )


def shingle_counts(texts: list[str], shingle_size: int) -> WeightedSets:
    """Count the word shingles in each text. A text with fewer than ``shingle_size`` words forms a single shingle."""
    all_words = hash_words(code_points(texts))
    word_counts = np.bincount(all_words.owner, minlength=len(texts))
    shingles = [hash_ngrams(all_words, shingle_size)[0]]
    for word_count in np.intersect1d(word_counts, np.arange(1, shingle_size)):
        mask = word_counts[all_words.owner] == word_count
        shingles.append(
            hash_ngrams(
                Items(all_words.owner[mask], all_words.value[mask]), word_count
            )[0]
        )
    set_idx, element = (np.concatenate(arrays) for arrays in zip(*shingles))

    order = np.lexsort((element, set_idx))
    set_idx, element = set_idx[order], element[order]
    run_starts = np.flatnonzero(run_start_mask(set_idx) | run_start_mask(element))
    return WeightedSets(
        len(texts),
        set_idx[run_starts],
        element[run_starts],
        np.diff(run_starts, append=len(set_idx)),
    )


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return one signature row per set, with 16 bits of each coordinate's lowest-ranked dart. Empty sets get zeros."""
    total_weights = sets.totals()
    min_ranks = np.full(sets.count * length, np.inf)
    signature = np.zeros(sets.count * length, np.uint16)

    # This many hits fill every coordinate for 7 out of 8 sets. The remaining sets continue at higher ranks.
    target_hits = length * (math.log(length) + 2)
    start_ranks = np.zeros(sets.count, np.int64)
    is_incomplete = total_weights > 0
    while is_incomplete.any():
        num_ranks = np.zeros(sets.count, np.int64)
        num_ranks[is_incomplete] = np.ceil(target_hits / total_weights[is_incomplete])
        set_idx, rank, dart_hash = _find_dart_hits(sets, start_ranks, num_ranks)
        slot = set_idx * length + ((dart_hash >> 32) * np.uint64(length) >> 32).astype(
            np.int64
        )
        np.minimum.at(min_ranks, slot, rank)
        is_min = rank == min_ranks[slot]
        signature[slot[is_min]] = dart_hash[is_min].astype(np.uint16)
        start_ranks += num_ranks
        is_incomplete &= np.isinf(min_ranks.reshape(-1, length)).any(axis=1)
    return signature.reshape(-1, length)


def _find_dart_hits(
    sets: WeightedSets, start_ranks: np.ndarray, num_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, rank and hash of each hit with a rank in ``[start_ranks, start_ranks + num_ranks)``."""
    element_idx, level = expand_run_lengths(
        np.ceil(sets.weight).astype(np.int64) * (num_ranks[sets.owner] > 0)
    )
    set_idx = sets.owner[element_idx]
    remaining_weight = sets.weight[element_idx] - level
    unit_idx, rank_floor = expand_run_lengths(num_ranks[set_idx])
    rank_floor += start_ranks[set_idx][unit_idx]
    region_hashes = combine_hashes(
        combine_hashes(sets.element[element_idx], level)[unit_idx], rank_floor
    )

    region_idx, dart_idx = expand_run_lengths(
        np.searchsorted(_POISSON_CDF, _hash_to_uniform(region_hashes))
    )
    unit_idx = unit_idx[region_idx]
    position_hash = combine_hashes(region_hashes[region_idx], dart_idx)
    rank = rank_floor[region_idx] + _hash_to_uniform(position_hash)
    dart_hash = splitmix64(position_hash)
    if (remaining_weight >= 1).all():
        return set_idx[unit_idx], rank, dart_hash
    is_hit = _hash_to_uniform(splitmix64(dart_hash)) < remaining_weight[unit_idx]
    return set_idx[unit_idx[is_hit]], rank[is_hit], dart_hash[is_hit]


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
