"""NumPy building blocks for tasks that work on a batch of texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks take their Arrow batches in slices of about this size, which bounds their working memory.
SLICE_BYTES = 64 * 1024

_ROW_OVERHEAD_BYTES = 512


class Items(NamedTuple):
    """The items of several texts in one array, in order, each with the number of its text."""

    owner: np.ndarray
    value: np.ndarray


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number, by the SplitMix64 function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each pair of a hash and a further number. Their order matters."""
    return splitmix64(
        hashes * np.uint64(0xD1342543DE82EF95) + values.astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths, the run of each item and its place in it: [2, 1] gives [0, 0, 1] and [0, 1, 0]."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to ``limit`` at most. A larger item gets its own."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of about ``size`` bytes of an array of texts without nulls."""
    return bounded_slices(byte_lengths(texts) + _ROW_OVERHEAD_BYTES, size)


def map_slices(
    work: Callable[[list[str]], pa.Array], texts: pa.Array, size: int = SLICE_BYTES
) -> pa.Array:
    """The results of ``work`` for all ``texts``, which it gets a slice at a time."""
    return pa.concat_arrays(
        [work(texts[part].to_pylist()) for part in text_slices(texts, size)]
        or [work([])]
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text or byte string."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concat_bytes(texts: pa.Array) -> bytes:
    """The bytes of all texts, end to end."""
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )[0].as_py()


def to_list_array(items: Items, count: int) -> pa.ListArray:
    """One list of values for each of ``count`` texts."""
    offsets = np.searchsorted(items.owner, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items.value)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of equal length as the fields of one array."""
    return pa.record_batch(fields).to_struct_array()


def code_points(texts: list[str]) -> Items:
    """The characters of all texts."""
    owner = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
    )
    return Items(owner, np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32))


def is_non_whitespace(codes: np.ndarray) -> np.ndarray:
    """Whether each character or byte is other than the blank and the controls from tab to carriage return."""
    return (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))


def hash_words(characters: Items) -> Items:
    """A hash of each run of characters that are ``in_word``."""
    return hash_runs(characters, is_non_whitespace(characters.value))


def hash_runs(
    characters: Items, wanted: np.ndarray, stem_length: int | None = None
) -> Items:
    """A hash of each maximal run of ``wanted`` characters within a text.

    With a ``stem_length``, each is followed by a second hash, of only so many of the run's first characters.
    """
    begins = run_start_mask(wanted) | run_start_mask(characters.owner)
    owner = characters.owner[begins & wanted]
    codes = characters.value[wanted]
    starts = np.flatnonzero(begins[wanted])
    _, place = expand_run_lengths(np.diff(starts, append=len(codes)))
    shares = splitmix64(place << 21 | codes)
    hashes = np.add.reduceat(shares, starts)
    if stem_length is None:
        return Items(owner, hashes)
    stems = splitmix64(np.add.reduceat(shares * (place < stem_length), starts))
    return Items(np.repeat(owner, 2), np.column_stack([hashes, stems]).ravel())


def hash_ngrams(items: Items, length: int) -> tuple[Items, np.ndarray]:
    """A hash of each ``length`` consecutive items of one text, and the position of the first of them."""
    count = max(len(items.value) - length + 1, 0)
    hashes = items.value[:count].astype(np.uint64)
    for step in range(1, length):
        hashes = combine_hashes(hashes, items.value[step : step + count])
    starts = np.flatnonzero(items.owner[:count] == items.owner[length - 1 :])
    return Items(items.owner[starts], hashes[starts]), starts
