"""Tests for the built-in queries, run against the smallest sample tables."""

from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpus import make_corpus_df, random_text
from tests.support.duck import assert_matches_sql, fetch_rows
from tests.support.rows import assert_rows_equal
from wakeline.llm import queries
from wakeline.llm.exact_dedup import DigestIndex


@pytest.fixture
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def docs(folder):
    return fetch_rows(folder, "SELECT doc_id, coalesce(text, '') FROM documents")


@pytest.mark.parametrize(
    "query, learned, statement",
    [
        (queries.exact_duplicates, (), queries.EXACT_DUPLICATES_SQL),
        (queries.quality_verdicts, ("kept", "quality"), queries.QUALITY_COUNTS_SQL),
        (
            queries.url_verdicts,
            ("verdict", "block_score"),
            queries.URL_RULE_MATCHES_SQL,
        ),
    ],
    ids=["exact_duplicates", "quality_verdicts", "url_verdicts"],
)
def test_query_matches_reference_sql_excluding_model_columns(
    spark, folder, query, learned, statement
):
    assert_matches_sql(query(spark, str(folder)).drop(*learned), statement, folder)


def test_exact_duplicates_uses_populated_index_and_counts_across_batches(
    spark, tmp_path, monkeypatch
):
    docs = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "a"),
        (7, "a"),
        (8, "c"),
        (9, "b"),
        (None, "c"),
        (None, "d"),
    ]
    make_corpus_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    original_unseen = DigestIndex.unseen
    index_hit_counts = []

    def spy_unseen(index, batch_df):
        unseen_df = original_unseen(index, batch_df)
        index_hit_counts.append(batch_df.count() - unseen_df.count())
        return unseen_df

    monkeypatch.setattr(DigestIndex, "unseen", spy_unseen)
    expected = [
        (1, 1, 3, True),
        (3, 1, 3, False),
        (7, 1, 3, False),
        (8, 8, 2, True),
        (None, 8, 2, False),
    ]
    expected += [
        (2, 2, 3, True),
        (2, 2, 3, False),
        (9, 2, 3, False),
        (None, None, 1, True),
    ]

    assert_rows_equal(
        queries.exact_duplicates(spark, str(tmp_path)).drop("text_sha256"), expected
    )
    assert index_hit_counts == [0, 2]


def test_exact_duplicates_returns_no_rows_for_empty_input(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.exact_duplicates(spark, str(tmp_path)).isEmpty()


def test_near_duplicate_classes(spark, folder, docs):
    clusters_df = queries.near_duplicate_classes(spark, str(folder)).select(
        "doc_id", "class_id"
    )
    assert_rows_equal(clusters_df, brute_force.near_duplicate_classes(docs).items())


def test_repeated_span_removal(spark, folder, docs):
    expected = brute_force.without_repeated_spans(docs, 400)
    assert_rows_equal(
        queries.repeated_span_removal(spark, str(folder)).select(
            "doc_id", "n_spans", "kept_sha256"
        ),
        [
            (doc_id, len(spans), sha256(kept_bytes).hexdigest())
            for doc_id, spans, kept_bytes in expected
        ],
    )


def test_repeated_passage_counts_match_brute_force(spark, folder, docs):
    passages = brute_force.find_repeated_passages(docs, 50)
    assert any(passages)
    assert_rows_equal(
        queries.repeated_span_removal(spark, str(folder)).select(
            "doc_id", "n_passages", "n_passage_bytes"
        ),
        [
            (doc_id, len(spans), sum(end - start for start, end in spans))
            for (doc_id, _), spans in zip(docs, passages)
        ],
    )


def test_repeated_passages_under_400_bytes_are_reported_but_not_removed(
    spark, tmp_path
):
    short_passage = random_text(1, 51)
    long_passage = random_text(2, 120)
    docs = [
        (1, f"< {short_passage} >"),
        (None, f"[ {short_passage} ]"),
        (2, long_passage),
        (2, long_passage),
        (2, random_text(3, 60)),
        (3, None),
    ]
    make_corpus_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    n_short_bytes = len(short_passage.encode())
    assert n_short_bytes < 390
    passage_stats = (
        [(1, n_short_bytes)] * 2 + [(1, len(long_passage.encode()))] * 2 + [(0, 0)] * 2
    )
    expected = []
    for (doc_id, text), stats in zip(docs, passage_stats, strict=True):
        data = (text or "").encode()
        n_removed, n_spans, kept_bytes = (
            (len(data), 1, b"") if text == long_passage else (0, 0, data)
        )
        expected.append(
            (
                doc_id,
                len(data),
                n_removed,
                n_spans,
                sha256(kept_bytes).hexdigest(),
                *stats,
            )
        )

    result_df = queries.repeated_span_removal(spark, str(tmp_path))

    assert (
        result_df.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 n_passages n_passage_bytes".split()
    )
    assert_rows_equal(result_df, expected)


def test_repeated_line_removal_leaves_no_duplicate_lines(spark, folder, docs):
    rows = queries.repeated_line_removal(spark, str(folder)).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert len(rows) == len(docs) and len(lines) == len(set(lines))


def test_token_round_trip(spark, folder, docs):
    decoded_df = queries.token_round_trip(spark, str(folder)).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows_equal(
        decoded_df,
        [(doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in docs],
    )


def test_packed_pieces_have_low_padding_overhead(spark, folder, docs):
    pieces = queries.packed_pieces(spark, str(folder)).collect()
    lengths = brute_force.sequence_lengths(pieces)
    assert {piece.doc_id for piece in pieces} == set(dict(docs))
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)


def test_toxicity_scores_rank_held_out_toxic_documents_higher(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    labels = dict(fetch_rows(sf_dir, "SELECT doc_id, toxic FROM labels"))
    rows = [
        row
        for row in queries.toxicity_scores(spark, str(sf_dir)).collect()
        if row.held_out
    ]
    toxic_scores, clean_scores = (
        [row.score for row in rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(
        (a > b) + (a == b) / 2 for a in toxic_scores for b in clean_scores
    ) > 0.75 * len(toxic_scores) * len(clean_scores)


def test_license_matches_detects_standalone_notice_lines(spark, folder, docs):
    mit_doc_ids = {
        row.doc_id
        for row in queries.license_matches(spark, str(folder)).collect()
        if "MIT" in row.licenses
    }
    assert mit_doc_ids == {
        doc_id
        for doc_id, text in docs
        if "Released under the MIT License." in text.split("\n")
    }
