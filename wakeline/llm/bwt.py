"""Find repeated substrings in a bounded set of segments by merging per-shard Burrows-Wheeler transforms (BWTs).

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). It iteratively
refines an interleave of the shards' rows, partitioned into blocks of suffixes that are equal up to the current
depth. It reads only the transforms and preserves the row order within each shard. As in Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017), resolved blocks are skipped, and the iteration
at which a block splits gives the longest common prefix (LCP). Here each iteration doubles the depth.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import counts_to_offsets, run_start_mask

# Segment terminator. It never matches another symbol, including another terminator. Byte b is encoded as b + 1.
END_MARKER = 0

# Sized so that a shard's suffix sort fits in the CPU cache.
SHARD_BYTES = 32 * 1024


class Shard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and the position of each suffix, in sorted order."""

    transform: np.ndarray
    positions: np.ndarray


class MergedOrder(NamedTuple):
    """The rows of all shards in merged order, with the greatest depth at which each tied with its predecessor.

    ``common_prefix`` is at least half the LCP of the two suffixes, capped at the merge depth. It equals
    the merge depth if and only if the LCP is at least that long.
    """

    rows: np.ndarray
    common_prefix: np.ndarray


def symbols_of(segments: Sequence[bytes]) -> np.ndarray:
    """Concatenate the segments into a symbol array, terminating each with ``END_MARKER``."""
    symbols = np.frombuffer(b"\0".join([*segments, b""]), np.uint8) + np.uint16(1)
    symbols[np.cumsum([len(segment) + 1 for segment in segments]) - 1] = END_MARKER
    return symbols


def build_shard(symbols: np.ndarray) -> Shard:
    """Build the suffix array and BWT of one shard by prefix doubling."""
    positions = np.argsort(symbols, kind="stable")
    ties = _TiedBlocks(positions, symbols[positions])
    depth = 1
    while len(ties.slots):
        ties.split(positions[ties.slots] + depth)
        depth *= 2
    return Shard(symbols[positions - 1], positions)


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedOrder:
    """Merge the transforms' rows, ordered by their first ``depth`` symbols. Rows are numbered globally."""
    starts = counts_to_offsets([len(transform) for transform in transforms])
    # Inverse LF mapping: the n-th row that starts with a symbol continues in the n-th row preceded by that symbol.
    next_row = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + start
            for bwt, start in zip(transforms, starts)
        ]
    )
    first_symbols = np.concatenate(transforms)[next_row]

    rows = np.argsort(first_symbols, kind="stable")
    ties = _TiedBlocks(rows, first_symbols[rows])
    common_prefix = np.zeros(len(rows), np.int64)
    common_prefix[ties.continued()] = 1

    # `last_compared` maps each row to the row of its last compared symbol.
    current_depth = 1
    last_compared = np.arange(len(rows))
    for target_depth in _doubling_depths(depth):
        lookahead = (
            next_row[last_compared]
            if target_depth == 2 * current_depth
            else last_compared
        )
        ties.split(lookahead[rows[ties.slots]])
        common_prefix[ties.continued()] = target_depth
        current_depth = target_depth
        last_compared = last_compared[lookahead]
    return MergedOrder(rows, common_prefix)


def repeated_spans(
    segments: Sequence[Sequence],
    copies: np.ndarray,
    window: int,
    encode: Callable[..., np.ndarray] = symbols_of,
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and end of each run of repeated substrings of ``window`` symbols.

    ``copies`` is each segment's occurrence count. Symbols are bytes unless a custom ``encode`` is given.
    """
    num_shards = min(len(segments), max(2, sum(map(len, segments)) // SHARD_BYTES))
    segment_order = np.concatenate(
        [np.arange(shard, len(segments), num_shards) for shard in range(num_shards)]
    )
    shards = [
        build_shard(encode(segments[shard::num_shards])) for shard in range(num_shards)
    ]
    merged = merge_transforms([shard.transform for shard in shards], window)
    shard_starts = counts_to_offsets([len(shard.positions) for shard in shards])
    positions = np.concatenate(
        [shard.positions + start for shard, start in zip(shards, shard_starts)]
    )[merged.rows]

    # An interval of rows that share a window-length prefix contains every occurrence of that substring.
    sizes = np.array([len(segments[i]) + 1 for i in segment_order])
    offsets = counts_to_offsets(sizes)
    interval_ids = np.cumsum(merged.common_prefix < window)
    occurrences = np.bincount(
        interval_ids, np.repeat(copies[segment_order], sizes)[positions]
    )
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[positions] = occurrences[interval_ids] > 1
    is_repeated &= np.arange(len(positions)) + window < np.repeat(offsets[1:], sizes)

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    return (
        segment_order[segment_idx],
        run_starts - offsets[segment_idx],
        run_ends - 1 + window - offsets[segment_idx],
    )


def repeated_word_spans(
    segments: Sequence[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Run ``repeated_spans`` with one symbol per distinct word. The window, starts and ends are measured in words."""
    word_ids = {b"": END_MARKER}

    def encode(shard: Sequence[list[bytes]]) -> np.ndarray:
        return np.array(
            [
                word_ids.setdefault(word, len(word_ids))
                for words in shard
                for word in (*words, b"")
            ]
        )

    return repeated_spans(
        [segment.split() for segment in segments], copies, window, encode
    )


class _TiedBlocks:
    """Tracks the blocks of a sort order whose entries are still tied. Splitting reorders the entries in place."""

    def __init__(self, order: np.ndarray, first_symbols: np.ndarray) -> None:
        self._order = order
        self._block_of = np.empty(len(order), np.int64)
        self.slots = np.arange(len(order))
        self._cut(order, run_start_mask(first_symbols) | (first_symbols == END_MARKER))

    def split(self, tiebreakers: np.ndarray) -> None:
        """Split each block by the block ids of ``tiebreakers``, which has one entry per element of ``slots``.

        A stable sort merges runs that are already sorted, such as the rows of one shard.
        """
        keys = self._block << 32 | self._block_of[tiebreakers]
        permutation = np.argsort(keys, kind="stable")
        entries = self._order[self.slots[permutation]]
        self._order[self.slots] = entries
        self._cut(entries, run_start_mask(keys[permutation]))

    def continued(self) -> np.ndarray:
        """Return the slots whose entry is tied with its predecessor."""
        return self.slots[self.slots != self._block]

    def _cut(self, entries: np.ndarray, is_block_start: np.ndarray) -> None:
        """Assign each block its first slot as an id, and stop tracking single-entry blocks."""
        block_ids = np.maximum.accumulate(self.slots * is_block_start)
        self._block_of[entries] = block_ids
        tied = np.flatnonzero(~(is_block_start & np.roll(is_block_start, -1)))
        self.slots, self._block = self.slots[tied], block_ids[tied]


def _doubling_depths(depth: int) -> list[int]:
    """Return depths from 2 to ``depth``, where each depth ``d`` is followed by ``2 * d`` or ``2 * d - 1``."""
    return [] if depth == 1 else [*_doubling_depths((depth + 1) // 2), depth]
