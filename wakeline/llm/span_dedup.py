"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A corpus-wide suffix sort would shuffle every byte at every merge step. Identical windows only
need to be co-located, so the corpus is first partitioned by content:

1. A window's anchor (minimizer) is the minimum hash of its fixed-length substrings, so identical
   windows share an anchor. Consecutive windows with the same anchor form a segment.
2. Identical segments are counted and only one copy is fetched. Segments whose anchor occurs
   only once cannot match anything and are skipped.
3. Segments are grouped by anchor, and each task finds the repeated windows in its groups by merging
   Burrows-Wheeler transforms (see ``bwt``).
4. A skewed anchor with too many distinct segments, such as one in a passage quoted by a third of all
   documents, is split recursively using longer anchors. The longest is the full window, so no group stays large.

Repeated passages are found the same way, using words instead of bytes as the symbols.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from wakeline.llm.arrays import (
    Items,
    bounded_slices,
    byte_lengths,
    hash_runs,
    is_non_whitespace,
    concat_bytes,
    splitmix64,
    counts_to_offsets,
    run_start_mask,
    text_slices,
    expand_run_lengths,
)
from wakeline.llm.bwt import repeated_spans, repeated_word_spans
from wakeline.llm.frames import (
    ROW_KEY,
    join_row_results,
    join_lookup,
    evaluate_once,
    row_key,
    store,
    unique_column_name,
    text_or_empty,
    with_joined_results,
)

# A sequence of this many words does not repeat by chance, regardless of its byte length.
PASSAGE_WORDS = 50

_DIGEST_COLUMNS = ["digest", "digest_tag"]
_MERGE_BYTES = 128 * 1024
# A segment's `start` is measured in symbols; `offset` and `length` are in bytes.
_SEGMENTS_SCHEMA = (
    "row_id long, row_tag long, copies long, start int, offset int, length int, anchor long, recurs boolean, "
    "digest long, digest_tag long"
)
_SPANS_SCHEMA = "row_id long, row_tag long, start long, end long"


class _Words(NamedTuple):
    """Word hashes and their byte offsets within each text. ``bounds`` delimits each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    merge_bytes: int = _MERGE_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    cross a document boundary. A duplicate row counts as a second occurrence. Texts shorter than ``min_bytes``
    contain no such substring. ``merge_bytes`` sets the input size of each merge and does not affect the result.

    If ``min_words`` is set, repeated passages of at least that many words are also removed, ignoring
    differences in the whitespace between words. Both rules are evaluated independently on the original input.

    Returns ``docs`` with ``n_bytes``, ``n_removed``, ``spans`` (the zero-based ``start`` and exclusive ``end``
    of each maximal removed range) and ``kept_bytes``. ``text`` is replaced by the remaining text,
    dropping any multi-byte characters split by a span boundary.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    spans = _find_spans(
        _prepare_texts(docs, min_bytes),
        min_bytes,
        _anchor_lengths(min_bytes),
        merge_bytes,
        by_words=False,
    )
    if min_words:
        spans = spans.union(_find_passages(docs, min_words, merge_bytes))
    # Inside a lambda, `text` would resolve to the new column, so keep the original bytes in a temporary column.
    temp_column = unique_column_name(docs, "data")
    docs = docs.withColumn(temp_column, text_or_empty().cast("binary"))
    data = col(temp_column)

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = coalesce(result["spans"], array())
        return {
            "n_bytes": F.length(data).cast("long"),
            "n_removed": aggregate(
                removed,
                lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "spans": removed,
            "kept_bytes": evaluate_once(
                data, lambda raw: _remove_spans(raw, removed, whole_characters=False)
            ).cast("binary"),
            "text": evaluate_once(
                data, lambda raw: _remove_spans(raw, removed, whole_characters=True)
            ),
        }

    return with_joined_results(
        docs, store(_merge_overlapping_spans(spans), "spans"), build_output_columns
    ).drop(temp_column)


def find_repeated_passages(
    docs: DataFrame, min_words: int = PASSAGE_WORDS, merge_bytes: int = _MERGE_BYTES
) -> DataFrame:
    """Find the passages that ``remove_repeated_spans`` would remove for ``min_words``.

    Returns one row per matching document, with its ``ROW_KEY`` and ``passages``: the ``start`` and ``end``
    byte offsets of each maximal run of words covered by repeated passages.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    return _merge_overlapping_spans(
        _find_passages(docs, min_words, merge_bytes)
    ).withColumnRenamed("spans", "passages")


def _prepare_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    texts = docs.select(
        *row_key(),
        text_or_empty().cast("binary").alias("data"),
        lit(1).cast("long").alias("copies"),
    )
    return texts.where(F.length("data") >= min_bytes)


def _anchor_lengths(window_size: int) -> list[int]:
    return sorted(
        {max(window_size // 4, 1), max(window_size * 15 // 16, 1), window_size}
    )


def _find_passages(docs: DataFrame, window_size: int, merge_bytes: int) -> DataFrame:
    """Return ``ROW_KEY`` and the ``start`` and ``end`` byte offsets of each span covered by repeated word windows."""

    def to_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["data"])
        ):
            words = _tokenize_words(chunk["data"])
            text_idx, _ = expand_run_lengths(chunk["spans"].value_lengths().to_numpy())
            start, end = (
                words.bounds[text_idx] + field.to_numpy()
                for field in chunk["spans"].flatten().flatten()
            )
            byte_offsets = {"start": words.starts[start], "end": words.ends[end - 1]}
            yield pa.record_batch(
                {name: chunk[name].take(text_idx) for name in ROW_KEY} | byte_offsets
            )

    texts = _prepare_texts(docs, min_bytes=2 * window_size - 1)
    spans = _merge_overlapping_spans(
        _find_spans(
            texts, window_size, _anchor_lengths(window_size), merge_bytes, by_words=True
        )
    )
    return store(
        join_row_results(texts, store(spans, "word-spans")).mapInArrow(
            to_byte_spans, _SPANS_SCHEMA
        ),
        "passages",
    )


def _tokenize_words(texts: pa.Array) -> _Words:
    sizes = byte_lengths(texts)
    byte_values = np.frombuffer(concat_bytes(texts), np.uint8)
    text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    in_word = is_non_whitespace(byte_values)
    words = hash_runs(Items(text_idx, byte_values), in_word)
    offsets = counts_to_offsets(sizes)
    is_run_start = run_start_mask(in_word) | run_start_mask(text_idx)
    starts = np.flatnonzero(in_word & is_run_start)
    ends = np.flatnonzero(in_word & np.roll(is_run_start, -1)) + 1
    text_starts = offsets[words.owner]
    return _Words(
        words.value,
        starts - text_starts,
        ends - text_starts,
        np.searchsorted(starts, offsets),
    )


def _find_spans(
    texts: DataFrame,
    window_size: int,
    anchor_lengths: Sequence[int],
    merge_bytes: int,
    by_words: bool,
) -> DataFrame:
    """Return possibly overlapping spans (``ROW_KEY``, ``start``, ``end``, in symbols) covering all repeated windows."""
    anchor_length, *remaining_lengths = anchor_lengths

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _split_into_segments(batch[rows], window_size, anchor_length, by_words)
                for rows in text_slices(batch["data"])
            )

    segments = store(texts.mapInArrow(segment_batches, _SEGMENTS_SCHEMA), "segments")
    candidates = _fetch_distinct_segments(segments, texts)
    is_skewed = (col("anchor_bytes") > merge_bytes) & lit(bool(remaining_lengths))
    spans = _merge_by_anchor(
        candidates.where(~is_skewed), window_size, merge_bytes, by_words
    )
    skewed = (
        candidates.where(is_skewed)
        .select(*_DIGEST_COLUMNS, "data", "copies")
        .toDF(*ROW_KEY, "data", "copies")
    )
    if not skewed.isEmpty():
        spans = spans.union(
            _find_spans(skewed, window_size, remaining_lengths, merge_bytes, by_words)
        )

    joined = join_lookup(
        segments,
        _merge_overlapping_spans(spans).toDF(*_DIGEST_COLUMNS, "spans"),
        _DIGEST_COLUMNS,
    )
    exploded = joined.select(*ROW_KEY, "start", explode("spans").alias("span"))
    return exploded.selectExpr(
        *ROW_KEY, "start + span.start AS start", "start + span.end AS end"
    )


def _split_into_segments(
    texts: pa.RecordBatch, window_size: int, anchor_length: int, by_words: bool
) -> pa.RecordBatch:
    """Segment texts that have at least one full window. ``recurs`` flags segments in which the anchor repeats."""
    if by_words:
        data, word_starts, word_ends, bounds = _tokenize_words(texts["data"])
        hashes = _extend_hashes(data, 1, anchor_length)
    else:
        data, bounds = b"".join(texts["data"].to_pylist()), counts_to_offsets(
            byte_lengths(texts["data"])
        )
        hashes = _substring_hashes(data, anchor_length)
    anchors = _sliding_minimum(hashes, window_size - anchor_length + 1)

    # Windows that cross a text boundary form separate runs, which are dropped.
    valid_ends = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    run_bounds = np.union1d(
        np.flatnonzero(run_start_mask(anchors)),
        np.concatenate([bounds[:-1], valid_ends]),
    )
    text_idx = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    is_valid = run_bounds[:-1] < valid_ends[text_idx]

    # Periodic text keeps the same anchor indefinitely, so split runs to bound the segment size.
    run_idx, chunk_idx = expand_run_lengths(
        is_valid * -(-np.diff(run_bounds) // window_size)
    )
    text_idx, start = text_idx[run_idx], run_bounds[run_idx] + chunk_idx * window_size
    next_start = np.minimum(start + window_size, run_bounds[run_idx + 1])
    anchor_entries = np.flatnonzero(hashes[window_size - anchor_length :] == anchors)
    recurs = np.searchsorted(anchor_entries, next_start) > np.searchsorted(
        anchor_entries, start, "right"
    )

    end = next_start - 1 + window_size
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(data[a:b])
            for a, b in zip(start.tolist(), end.tolist())
        ]
    )
    digest, digest_tag = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    rel_start = start - bounds[text_idx]
    offset, length = (
        (word_starts[start], word_ends[end - 1] - word_starts[start])
        if by_words
        else (rel_start, end - start)
    )
    return pa.record_batch(
        {name: texts[name].take(text_idx) for name in (*ROW_KEY, "copies")}
        | {
            "start": rel_start.astype(np.int32),
            "offset": offset.astype(np.int32),
            "length": length.astype(np.int32),
        }
        | {
            "anchor": anchors[start].view(np.int64),
            "recurs": recurs,
            "digest": digest,
            "digest_tag": digest_tag,
        }
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring starting at each position."""
    base_length = min(length, 8)
    blocks = np.ndarray(len(data) - base_length + 1, "<u8", data + bytes(8), strides=1)
    return _extend_hashes(
        splitmix64(blocks << (64 - 8 * base_length)), base_length, length
    )


def _extend_hashes(
    hashes: np.ndarray, current_length: int, target_length: int
) -> np.ndarray:
    """Extend hashes of ``current_length`` symbols to ``target_length`` symbols by repeatedly combining pairs."""
    while current_length < target_length:
        step = min(current_length, target_length - current_length)
        hashes = hashes[:-step] * np.uint64(0xD1342543DE82EF95) + hashes[step:]
        hashes ^= hashes >> 29
        current_length += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _fetch_distinct_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the bytes and number of ``copies`` of each distinct segment whose anchor occurs more than once."""
    occurrences = F.sum(col("copies") + col("recurs").cast("long"))
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences.alias("occurrences"))
        .where("occurrences > 1")
    )
    distinct = (
        join_lookup(
            segments, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
        )
        .groupBy("anchor", *_DIGEST_COLUMNS)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*ROW_KEY, "offset", "length")).alias("at"),
        )
    )
    distinct = store(
        distinct.select("anchor", *_DIGEST_COLUMNS, "copies", "at.*"),
        "distinct-segments",
    )
    with_sizes = join_lookup(
        distinct,
        distinct.groupBy("anchor").agg(F.sum("length").alias("anchor_bytes")),
        ["anchor"],
    )

    columns = ["anchor", "anchor_bytes", *_DIGEST_COLUMNS, "copies"]
    ranges = with_sizes.groupBy(*ROW_KEY).agg(
        collect_list(struct("offset", "length", *columns)).alias("wanted")
    )
    exploded = join_row_results(texts, ranges).select("data", inline("wanted"))
    return store(
        exploded.select(
            *columns, expr("substring(data, `offset` + 1, length) AS data")
        ),
        "pieces",
    )


def _merge_by_anchor(
    segments: DataFrame, window_size: int, merge_bytes: int, by_words: bool
) -> DataFrame:
    """Find repeated spans in ``segments``. The result's ``ROW_KEY`` columns hold the segment digest."""
    find_repeats = repeated_word_spans if by_words else repeated_spans

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["anchor_bytes"].to_numpy(), merge_bytes):
                digest, digest_tag, copies, data = (
                    batch["pieces"][rows].flatten().flatten()
                )
                segment_idx, start, end = find_repeats(
                    data.to_pylist(), copies.to_numpy(), window_size
                )
                spans = [
                    digest.take(segment_idx),
                    digest_tag.take(segment_idx),
                    start,
                    end,
                ]
                yield pa.record_batch(spans, [*ROW_KEY, "start", "end"])

    segment = struct(*_DIGEST_COLUMNS, "copies", "data")
    groups = (
        segments.dropDuplicates(_DIGEST_COLUMNS)
        .groupBy("anchor", "anchor_bytes")
        .agg(collect_list(segment).alias("pieces"))
    )
    return groups.mapInArrow(merge_shards, _SPANS_SCHEMA)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array for each text."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_run_ids = flagged.withColumn("run", count_if("opens").over(window_spec))
    merged = with_run_ids.groupBy(*ROW_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the parts of ``data`` outside ``spans``. The resulting string may not be valid UTF-8."""

    def align_offset(offset: Column, direction: int) -> Column:
        if not whole_characters:
            return offset
        candidates = [offset + direction * step for step in range(4)]
        return coalesce(
            *(
                when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            )
        )

    def extract_range(start: Column, end: Column) -> Column:
        return substring(
            data,
            align_offset(start, 1) + 1,
            align_offset(end, -1) - align_offset(start, 1),
        ).cast("string")

    starts = array_prepend(spans["end"].cast("array<int>"), 0)
    ends = array_append(spans["start"].cast("array<int>"), F.length(data))
    return array_join(zip_with(starts, ends, extract_range), "")
