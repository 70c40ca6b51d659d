"""Column expressions for joining strings within a small edit distance.

The segmentation scheme follows Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for
Similarity Joins" (2011). Applying ``max_edits`` edits leaves at least one of a string's ``max_edits + 1``
disjoint segments intact. More precisely, some intact segment ``i`` has at most ``i`` edits before it
and ``max_edits - i`` after it, which bounds how far it can shift relative to either end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    call_function,
    coalesce,
    get,
    getbit,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

# The band's 2 * max_edits + 1 diagonals must fit in one 64-bit word.
MAX_EDITS = 30

_PARITY_WORDS = 3


def segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width for a string of the given length.

    The width is rounded down to three significant bits so that similar lengths usually share an index.
    """
    width = greatest((length / (max_edits + 1)).cast("int"), lit(1))
    step = F.pow(lit(2), greatest(F.length(F.bin(width)) - 3, lit(0))).cast("int")
    return width - width % step


def index_keys(text: Column, length: Column, width: Column, max_edits: int) -> Column:
    """Return index-side join keys: the hashes of a string's ``max_edits + 1`` segments."""
    return array(
        *(
            _segment_key(text, length, width, max_edits, i, 0)
            for i in range(max_edits + 1)
        )
    )


def probe_keys(text: Column, length: Column, width: Column, max_edits: int) -> Column:
    """Return probe-side join keys. Any string within ``max_edits`` indexed at this ``width`` matches at least one."""
    max_shifts = [min(i, max_edits - i) for i in range(max_edits + 1)]
    probes = [
        (i, shift)
        for i, max_shift in enumerate(max_shifts)
        for shift in range(-max_shift, max_shift + 1)
    ]
    return array(
        *(_segment_key(text, length, width, max_edits, i, shift) for i, shift in probes)
    )


def probe_widths(length: Column, max_edits: int) -> Column:
    """Return the distinct segment widths for all lengths within ``max_edits`` of ``length``."""
    return array_distinct(
        array(
            *(
                segment_width(length + delta, max_edits)
                for delta in (0, -max_edits, max_edits)
            )
        )
    )


def code_points(text: Column) -> Column:
    """Convert a string to an array of code points, which supports constant-time random access."""
    return when(text == "", array()).otherwise(
        transform(split(text, ""), lambda character: F.ascii(character))
    )


def alphabet_partition_keys(codes: Column, max_edits: int) -> Column:
    """Return hashes such that two strings within ``max_edits`` share at least one, wherever the edits occur.

    The alphabet is split into ``2 * max_edits + 1`` partitions, and each hash covers one partition's characters
    in order. An edit affects at most two partitions. This distinguishes strings with long common substrings.
    """
    num_partitions = 2 * max_edits + 1

    def hash_partition(partition: int) -> Column:
        return xxhash64(
            lit(partition),
            F.filter(codes, lambda code: code % num_partitions == partition),
        )

    return array(*map(hash_partition, range(num_partitions)))


def pair_parities(codes: Column) -> Column:
    """Hash character bigrams into buckets and return each bucket count's parity bit, in a struct of 64-bit words."""
    buckets = transform(
        codes,
        lambda code, pos: pmod(F.hash(code, get(codes, pos + 1)), 64 * _PARITY_WORDS),
    )
    names = [f"word{i}" for i in range(_PARITY_WORDS)]

    def flip_bit(words: Column, bit: Column) -> Column:
        word_flags = [
            (shiftright(bit, 6) == i).cast("long") for i in range(_PARITY_WORDS)
        ]
        masks = (call_function("shiftleft", flag, bit) for flag in word_flags)
        return struct(
            *(
                words[name].bitwiseXOR(mask).alias(name)
                for name, mask in zip(names, masks)
            )
        )

    return aggregate(
        buckets, struct(*(lit(0).cast("long").alias(name) for name in names)), flip_bit
    )


def may_be_within_distance(
    left: Column, right: Column, length_diff: Column, max_edits: int
) -> Column:
    """Return false if two strings' ``pair_parities`` or lengths prove that their distance exceeds ``max_edits``.

    A substitution flips at most four parity bits, and an insertion or deletion at most three.
    """
    flips = sum(
        bit_count(left[f"word{i}"].bitwiseXOR(right[f"word{i}"]))
        for i in range(_PARITY_WORDS)
    )
    return (F.abs(length_diff) <= max_edits) & (
        flips + F.abs(length_diff) <= 4 * max_edits
    )


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two code point arrays, or null if it exceeds ``max_edits``.

    Only diagonals within ``max_edits`` of the main diagonal matter, and each is represented by one bit.
    For each error count, one word holds the reachable diagonals (Wu and Manber, 1992). Each character
    of ``right`` advances all of them with a few bit shifts.
    """
    levels = [f"errors{errors}" for errors in range(max_edits + 1)]

    def build_match_mask(code: Column, pos: Column) -> Column:
        bits = [
            when(get(left, pos + shift - max_edits) == code, 1 << shift)
            for shift in range(2 * max_edits + 1)
        ]
        return _bitwise_or_all(*(bit.otherwise(0).cast("long") for bit in bits))

    def advance(state: Column, match_mask: Column) -> Column:
        reachable = [state[levels[0]].bitwiseAND(match_mask)]
        for prev, level in zip(levels, levels[1:]):
            replaced = state[prev]
            inserted = shiftright(state[prev], 1)
            deleted = shiftleft(reachable[-1], 1)
            reachable.append(
                _bitwise_or_all(
                    state[level].bitwiseAND(match_mask), replaced, inserted, deleted
                )
            )
        next_state = struct(
            *(word.alias(level) for word, level in zip(reachable, levels))
        )
        return when(state[levels[-1]] == 0, state).otherwise(next_state)

    def extract_distance(state: Column) -> Column:
        length_diff = size(left) - size(right)
        candidates = [
            when(getbit(state[level], length_diff + max_edits) == 1, errors)
            for errors, level in enumerate(levels)
        ]
        return when(F.abs(length_diff) <= max_edits, coalesce(*candidates))

    initial = [
        lit((2 << errors) - 1 << max_edits).cast("long").alias(level)
        for errors, level in enumerate(levels)
    ]
    return aggregate(
        transform(right, build_match_mask), struct(*initial), advance, extract_distance
    )


def _segment_key(
    text: Column,
    length: Column,
    width: Column,
    max_edits: int,
    segment_idx: int,
    shift: int,
) -> Column:
    """Hash one segment. The first half of the segments is anchored to the string's start, the rest to its end."""
    start = (
        width * segment_idx
        if 2 * segment_idx <= max_edits
        else length - width * (max_edits + 1 - segment_idx)
    )
    return xxhash64(width, lit(segment_idx), substring(text, start + shift + 1, width))


def _bitwise_or_all(*words: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), words)
