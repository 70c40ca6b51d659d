"""Byte-level byte-pair encoding (BPE) and decoding using a token rank table.

A regex pre-tokenizes each text into pieces, and BPE merges are applied to each piece independently.
Pre-tokenization is inherently sequential, but two scans that start at different offsets agree from
their first common boundary onward. Long texts are therefore split into overlapping chunks that are
scanned in parallel. The scans are merged where they resynchronise, and the pieces are then encoded.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    concat_ws,
    length,
    posexplode,
    sort_array,
    struct,
)

from wakeline.llm.arrays import (
    Items,
    bounded_slices,
    byte_lengths,
    concat_bytes,
    map_slices,
    counts_to_offsets,
    run_start_mask,
    text_slices,
    to_list_array,
)
from wakeline.llm.frames import (
    ROW_KEY,
    valid_utf8_text,
    row_key,
    share,
    with_joined_results,
)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A boundary this close to the end of a chunk may be a truncation artifact, e.g. "'l" instead of "'ll".
_LOOKAHEAD_CHARS = 4

# Amount of text encoded per slice. Pieces are deduplicated within a slice before merging.
_SLICE_BYTES = 512 * 1024

# Maximum piece size for the vectorized merge. It advances all pieces in lockstep, so longer ones would stall it.
_SHORT_PIECE_BYTES = 32

_NO_RANK = 2**31 - 1


class Vocabulary:
    """A BPE vocabulary: token ranks, which double as token ids, and a pre-tokenization pattern.

    The pattern's matches must cover any input text. It must not use lookbehind or look more than a few
    characters ahead. Its character classes follow the Unicode version of the ``regex`` package.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = {
            ranks[a] << 32 | ranks[b]: rank
            for a, b, rank in splits
            if a in ranks and b in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_RANK])

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def boundaries(self, text: str) -> np.ndarray:
        """Return the start offset of each piece in ``text``, followed by the end offset of the last piece."""
        return counts_to_offsets(
            np.fromiter(map(len, self.pattern.findall(text)), np.int64)
        )

    def encode(self, texts: Sequence[Sequence[str]]) -> pa.ListArray:
        """Encode pre-tokenized texts as lists of token ids."""
        pieces = pa.array(
            list(chain.from_iterable(texts)), pa.string()
        ).dictionary_encode()
        ids = self._merge(pieces.dictionary.cast(pa.binary())).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(counts_to_offsets([*map(len, texts)])), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        is_token = pc.is_in(pieces, self._tokens).to_numpy(zero_copy_only=False)
        use_scalar = is_token | (byte_lengths(pieces) > _SHORT_PIECE_BYTES)
        scalar_ids = [
            merge_bytes(piece, self.ranks)
            for piece in pieces.filter(use_scalar).to_pylist()
        ]
        merged = [
            self._merge_side_by_side(pieces.filter(~use_scalar)),
            pa.array(scalar_ids, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(use_scalar, kind="stable"))
        )

    def _merge_side_by_side(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Apply a vectorized ``merge_bytes`` to all pieces. ``ranks[i]`` is the merge rank of the pair at ``i``."""
        ids = self._byte_ids[np.frombuffer(concat_bytes(pieces), np.uint8)]
        piece_idx = np.repeat(np.arange(len(pieces)), byte_lengths(pieces))
        ranks = np.full(len(ids), _NO_RANK)
        changed = np.arange(len(ids))
        while len(changed):
            changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
            changed = changed[piece_idx[changed] == piece_idx[changed + 1]]
            ranks[changed] = self._pair_ranks[
                self._pairs.get_indexer(ids[changed] << 32 | ids[changed + 1])
            ]

            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)),
                np.flatnonzero(run_start_mask(piece_idx)),
            )
            pos = best[best >> 32 != _NO_RANK] & 0xFFFFFFFF
            ids[pos], ranks[pos] = ranks[pos], _NO_RANK
            keep = np.delete(np.arange(len(ids)), pos + 1)
            ids = ids[keep]
            piece_idx = piece_idx[keep]
            ranks = ranks[keep]
            pos = pos - np.arange(len(pos))
            changed = np.concatenate([pos - 1, pos])
        return to_list_array(Items(piece_idx, ids.astype(np.int32)), len(pieces))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids. Empty text yields no ids, and there are no special tokens.

    Chunk size and overlap do not affect the result. Texts that fit in one chunk are not shuffled.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("chunk_chars must be positive, and overlap_chars not negative")
    vocab_bc = share(docs.sparkSession, vocabulary)
    span = chunk_chars + overlap_chars

    @arrow_udf("array<int>")
    def encode_short(texts: pa.Array) -> pa.Array:
        pretokenize = vocab_bc.value.pattern.findall
        return map_slices(
            lambda batch: vocab_bc.value.encode([*map(pretokenize, batch)]),
            texts,
            _SLICE_BYTES,
        )

    @arrow_udf("array<string>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            [text[i : i + span] for i in range(0, len(text), chunk_chars)]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    @arrow_udf("array<int>")
    def scan(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [vocab_bc.value.boundaries(chunk) for chunk in chunks.to_pylist()],
            pa.list_(pa.int32()),
        )

    def split_into_pieces(text: str, scans: pa.ListScalar) -> list[str]:
        offsets = [
            boundaries.values.to_numpy() + i * chunk_chars
            for i, boundaries in enumerate(scans)
        ]
        return [
            text[start:end]
            for start, end in pairwise(
                merge_chunk_boundaries(text, offsets, vocab_bc.value.pattern)
            )
        ]

    @arrow_udf("array<int>")
    def encode_long(texts: pa.Array, scans: pa.Array) -> pa.Array:
        batches = (
            (texts[rows].to_pylist(), scans[rows])
            for rows in text_slices(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                vocab_bc.value.encode([*map(split_into_pieces, *batch)])
                for batch in batches
            ]
        )

    # Mark as nondeterministic, or Spark would re-encode the text for each downstream Python step that reads its ids.
    encode_short = encode_short.asNondeterministic()
    encode_long = encode_long.asNondeterministic()
    text = valid_utf8_text()
    short_docs = docs.where(length(text) <= chunk_chars)
    long_docs = docs.where(length(text) > chunk_chars)
    chunks = long_docs.select(*row_key(), split_into_chunks(text).alias("chunks"))
    chunks = chunks.select(*ROW_KEY, posexplode("chunks").alias("number", "chunk"))
    scanned = chunks.repartition(*ROW_KEY, "number").select(
        *ROW_KEY, "number", scan("chunk").alias("boundaries")
    )
    scans = scanned.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(struct("number", "boundaries"))).alias("scans")
    )
    encoded_long = with_joined_results(
        long_docs,
        scans,
        lambda result: {"ids": encode_long(text, result["scans"]["boundaries"])},
    )
    return short_docs.withColumn("ids", encode_short(text)).union(encoded_long)


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of the tokens in ``ids``.

    The result may not be valid UTF-8, since a token can be part of a character. It is null if the list
    is null or contains a null or unknown id.
    """
    vocab_bc = share(docs.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        slices = bounded_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _SLICE_BYTES
        )
        return pa.concat_arrays(
            [vocab_bc.value.decode(id_lists[rows]) for rows in slices]
        )

    return docs.withColumn("decoded", decode_ids("ids"))


def format_token_ids(ids: Column) -> Column:
    """Format token ids as a space-separated string of decimal numbers."""
    return concat_ws(" ", ids.cast("array<string>"))


def merge_chunk_boundaries(
    text: str, chunk_boundaries: Sequence[np.ndarray], pattern: regex.Pattern
) -> list[int]:
    """Merge per-chunk piece boundaries, given in chunk order, into the boundaries of the full ``text``.

    A chunk's boundaries are accepted from the first one that matches a confirmed boundary. If the overlap has
    no match, e.g. when a piece is longer than the overlap, scanning continues sequentially until one is found.
    """
    boundaries = [0]
    for candidates in chunk_boundaries:
        if candidates[-1] < len(text):
            candidates = candidates[candidates <= candidates[-1] - _LOOKAHEAD_CHARS]
        while (idx := np.searchsorted(candidates, boundaries[-1])) < len(candidates):
            if candidates[idx] == boundaries[-1]:
                boundaries += candidates[idx + 1 :].tolist()
                break
            boundaries.append(pattern.match(text, boundaries[-1]).end())
    return boundaries


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties.

    A heap of candidate merges keeps this fast for pieces of any length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := get_rank(piece[starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]
