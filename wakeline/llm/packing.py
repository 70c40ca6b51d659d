"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into groups of
bounded size, regardless of source, and each group is packed independently. Each group is a representative
sample of the corpus, so packing is nearly as efficient as packing the whole corpus at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wakeline.llm.arrays import bounded_slices, byte_lengths, expand_run_lengths
from wakeline.llm.frames import share, valid_utf8_text
from wakeline.llm.tokens import BATCH_BYTES, ID_TYPE, TextTokenizer

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# A sequence id is the group id times this value, plus the sequence's index within the group.
_SEQUENCES_PER_GROUP = 2**32


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits, in O(log n) time. Return the bin index and the offset within it."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def pack_documents(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    eos_id: int,
    sequence_length: int = 2048,
    group_bytes: int = 2 * 1024**2,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``sequence_length`` tokens, returning one row per document piece.

    The output columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (packed as ``ID_TYPE``), ``sequence_id`` and ``offset``. Other columns are dropped.
    ``eos_id`` is appended to every document, so an empty document has just that token. Rows with a null or
    duplicate ``doc_id`` are packed normally. Pieces of equal length are ordered by ``doc_id``, so the result
    is deterministic for the same rows and ``seed``. Each group holds about ``group_bytes`` of text.
    """
    if min(sequence_length, group_bytes) < 1:
        raise ValueError("sequence_length and group_bytes must be positive")
    shared_tokenizer = share(docs.sparkSession, tokenizer)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(byte_lengths(batch["text"]), BATCH_BYTES):
                tokenized_docs = [
                    ids + eos_bytes
                    for ids in shared_tokenizer.value.packed_ids(
                        batch["text"][row_slice]
                    )
                ]
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], tokenized_docs, sequence_length
                )

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")),
        ]
        pieces = group.sort_by(sort_keys)
        bins = CapacityTree(len(pieces), sequence_length)
        bin_idx, offset = np.array(
            [bins.place(length) for length in pieces["length"].to_pylist()]
        ).T
        sequence_id = pieces["group"].to_numpy() * _SEQUENCES_PER_GROUP + bin_idx
        packed_pieces = pieces.append_column(
            "sequence_id", [sequence_id]
        ).append_column("offset", [offset])
        return packed_pieces.drop_columns("group")

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    corpus_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    piece_hash = xxhash64(lit(seed), "doc_id", "start", "ids")
    pieces = texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
    groups = pieces.withColumn(
        "group", pmod(piece_hash, lit(math.ceil(corpus_bytes / group_bytes)))
    ).groupBy("group")
    return groups.applyInArrow(
        first_fit_decreasing, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, piece ``offsets``, and packed token ``ids``.

    Sequences are padded to ``sequence_length`` unless their length is a power of two, which is already a valid batch shape.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("parts", lit(b""), lambda acc, piece: concat(acc, piece.ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    padded_ids = rpad(
        ids,
        padded_length * ID_TYPE.itemsize,
        lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokenized_docs: list[bytes], sequence_length: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) // ID_TYPE.itemsize for ids in tokenized_docs])
    doc_idx, piece_idx = expand_run_lengths(-(-token_counts // sequence_length))
    start = piece_idx * sequence_length
    piece_bytes = sequence_length * ID_TYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": np.minimum(token_counts[doc_idx] - start, sequence_length),
            "doc_tokens": token_counts[doc_idx],
            "ids": [
                ids[offset : offset + piece_bytes]
                for ids in tokenized_docs
                for offset in range(0, len(ids), piece_bytes)
            ],
        }
    )
