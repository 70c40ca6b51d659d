import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.brute_force import without_repeated_spans
from tests.llm.corpus import make_corpus_df, random_text, collect_checked_rows
from tests.support.rows import assert_rows_equal
from wakeline.llm.bwt import build_shard, merge_transforms, repeated_spans, symbols_of
from wakeline.llm.span_dedup import remove_repeated_spans

SEGMENTS = st.lists(
    st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(st.lists(SEGMENTS, min_size=1, max_size=4), st.integers(1, 20))
def test_merge_transforms_sorts_suffixes_and_bounds_lcp(shards, depth):
    built_shards, suffixes = [
        build_shard(symbols_of(segments)) for segments in shards
    ], []
    for segments, shard in zip(shards, built_shards, strict=True):
        shard_suffixes = [
            segment[offset:]
            for segment in segments
            for offset in range(len(segment) + 1)
        ]
        assert [shard_suffixes[position] for position in shard.positions] == sorted(
            shard_suffixes
        )
        suffixes += sorted(shard_suffixes)

    merged = merge_transforms([shard.transform for shard in built_shards], depth)

    ordered = [suffixes[row][:depth] for row in merged.rows]
    assert ordered == sorted(ordered)
    for prev_suffix, suffix, reported_lcp in zip(
        [b"", *ordered], ordered, merged.common_prefix
    ):
        exact_lcp = len(commonprefix([prev_suffix, suffix]))
        assert exact_lcp / 2 <= reported_lcp <= exact_lcp and (
            reported_lcp == depth
        ) == (exact_lcp == depth)


@settings(deadline=None, database=None)
@given(SEGMENTS, st.integers(1, 8))
def test_repeated_spans_finds_exactly_the_duplicate_windows(segments, window):
    copy_counts = np.array([2] + [1] * (len(segments) - 1))
    positions = [
        (segment_id, offset)
        for segment_id, data in enumerate(segments)
        for offset in range(len(data) - window + 1)
    ]
    windows = [
        segments[segment_id][offset : offset + window]
        for segment_id, offset in positions
    ]

    spans = zip(*repeated_spans(segments, copy_counts, window))

    actual = {
        (segment_id, offset)
        for segment_id, start, end in spans
        for offset in range(start, end - window + 1)
    }
    assert actual == {
        position
        for position, data in zip(positions, windows)
        if position[0] == 0 or windows.count(data) > 1
    }


def assert_matches_brute_force(rows, docs, min_bytes):
    expected = [
        (doc_id, tuple(spans), kept_bytes)
        for doc_id, spans, kept_bytes in without_repeated_spans(docs, min_bytes)
    ]
    assert_rows_equal(
        [(row.doc_id, tuple(map(tuple, row.spans)), row.kept_bytes) for row in rows],
        expected,
    )
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in rows)


def test_edge_cases_and_boundary_lengths_match_brute_force(spark):
    passage = "".join(map(str, range(1000, 1100)))
    long_text = random_text(3, 100_000)
    below_threshold_bytes = random_text(2, 200).encode()[:399]
    short_text = below_threshold_bytes.decode(errors="ignore")
    docs = [
        *(
            (1, None),
            (2, ""),
            (None, f"<{passage}>"),
            (3, f"[{passage}]"),
            (4, f"({short_text})"),
            (5, f"-{short_text}-"),
        ),
        *(
            (6, "a" * 400),
            (7, "b" * 401),
            (8, "cd" * 30_000),
            (9, random_text(4, 200)),
            (9, random_text(4, 200)),
        ),
        *(
            (10, f"{long_text}!{long_text[5000:6000]}?"),
            (11, passage[:200]),
            (12, passage[200:]),
            (12, random_text(5, 200)),
        ),
    ]
    assert_matches_brute_force(
        collect_checked_rows(remove_repeated_spans(make_corpus_df(spark, docs))),
        docs,
        400,
    )


def test_splitting_frequent_span_contexts_preserves_all_matches(spark):
    rng = random.Random(1)
    passage = random_text(1, 12)

    def random_context():
        return "".join(rng.choices("xyz", k=rng.randrange(30)))

    docs = [
        (
            doc_id,
            random_context()
            + passage[doc_id % 3 : 60 - doc_id % 5 * 6]
            + random_context(),
        )
        for doc_id in range(150)
    ]
    rows = collect_checked_rows(
        remove_repeated_spans(
            make_corpus_df(spark, docs), min_bytes=48, merge_bytes=200
        )
    )
    assert_matches_brute_force(rows, docs, 48)


def assert_spans_and_passages_removed(rows, docs, min_bytes, min_words):
    expected = []
    passages = brute_force.find_repeated_passages(docs, min_words)
    for (doc_id, text), (_, spans, _), doc_passages in zip(
        docs, without_repeated_spans(docs, min_bytes), passages, strict=True
    ):
        removed_offsets = {
            offset
            for start, end in spans + doc_passages
            for offset in range(start, end)
        }
        expected.append(
            (
                doc_id,
                bytes(
                    byte
                    for offset, byte in enumerate((text or "").encode())
                    if offset not in removed_offsets
                ),
            )
        )
    assert any(passages)
    assert_rows_equal([(row.doc_id, row.kept_bytes) for row in rows], expected)
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in rows)


def test_passage_dedup_uses_word_count_and_ignores_whitespace_differences(spark):
    passage = random_text(1, 50)
    too_short = random_text(2, 49)
    split_words = random_text(3, 60).split()
    digits = "1234567890" * 40
    rewrapped = passage.replace(" ", " \r\n\t")
    letters = " ".join(random.Random(1).choices("abcdefgh", k=50))
    docs = [
        *(
            (1, None),
            (2, ""),
            (3, " " * 300),
            (None, f"< {passage} >"),
            (4, f"\n[  {rewrapped}"),
            (5, passage),
        ),
        *(
            (6, f"( {too_short} )"),
            (7, f"- {too_short} -"),
            (8, f"x{passage}"),
            (9, passage.replace(" ", "\xa0")),
        ),
        *(
            (10, "a " * 50),
            (11, "b " * 51),
            (12, "c d " * 20_000),
            (13, letters),
            (13, letters),
            (13, random_text(4, 70)),
        ),
        *(
            (14, " ".join(split_words[:30])),
            (15, " ".join(split_words[30:])),
            (16, " ".join(split_words)),
        ),
        *(
            (17, f"{random_text(5, 30_000)} ! {random_text(5, 55)} ?"),
            (18, f"<{digits}> {passage}"),
            (19, f"[{digits}]"),
        ),
    ]
    assert_spans_and_passages_removed(
        collect_checked_rows(
            remove_repeated_spans(make_corpus_df(spark, docs), min_words=50)
        ),
        docs,
        400,
        50,
    )


def test_splitting_frequent_passage_contexts_preserves_matches_across_whitespace_variants(
    spark,
):
    rng = random.Random(1)
    passage = random_text(1, 24).split()

    def wrap_in_random_context(words):
        prefix, suffix = (rng.choices("xyz", k=rng.randrange(12)) for _ in range(2))
        return "".join(
            word + rng.choice([" ", "\n", "  "]) for word in prefix + words + suffix
        )

    docs = [
        (doc_id, wrap_in_random_context(passage[doc_id % 3 : 24 - doc_id % 5 * 2]))
        for doc_id in range(150)
    ]
    rows = collect_checked_rows(
        remove_repeated_spans(
            make_corpus_df(spark, docs), merge_bytes=200, min_words=20
        )
    )
    assert_spans_and_passages_removed(rows, docs, 400, 20)


def test_long_texts_below_min_words_are_unchanged(spark):
    docs = [(1, " " * 200), (2, "x" * 200 + " y")]
    assert_rows_equal(
        remove_repeated_spans(make_corpus_df(spark, docs), min_words=50).select(
            "doc_id", "text"
        ),
        docs,
    )


def test_rejects_zero_min_words(spark):
    with pytest.raises(ValueError):
        remove_repeated_spans(make_corpus_df(spark, []), min_words=0)


def test_drops_multibyte_characters_split_by_span_boundary(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "ä" and "ö" share their first byte.
    rows = collect_checked_rows(
        remove_repeated_spans(
            make_corpus_df(spark, [(1, "üé12345678äü"), (2, "ñĩ12345678öñ")]),
            min_bytes=8,
        )
    )
    assert sorted((row.text, row.n_removed) for row in rows) == [("ññ", 10), ("üü", 10)]


def test_empty_corpus_returns_no_spans(spark):
    assert (
        remove_repeated_spans(make_corpus_df(spark, []))
        .select("spans", "kept_bytes")
        .isEmpty()
    )


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError):
        remove_repeated_spans(make_corpus_df(spark, []), min_bytes=0)
