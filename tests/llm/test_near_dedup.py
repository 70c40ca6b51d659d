import random

import numpy as np
import pytest

from tests.llm.brute_force import near_duplicate_classes, count_shingles
from tests.llm.corpus import (
    collect_by_doc_id,
    make_corpus_df,
    random_words,
    random_text,
    collect_checked_rows,
)
from tests.support.rows import assert_rows_equal
from wakeline.llm.darts import WeightedSets, shingle_counts, compute_signatures
from wakeline.llm.near_dedup import SimilarityConfig, mark_near_duplicates


@pytest.mark.parametrize("elements, scale", [(3, 0.4), (40, 3), (3000, 2)])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(elements, scale):
    weights = np.random.default_rng(elements).uniform(0, scale, (2, elements))
    set_ids = np.repeat([0, 1], elements)
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)

    signature_a, signature_b = compute_signatures(
        WeightedSets(2, set_ids, element_ids, weights.ravel()), 4000
    )

    assert np.mean(signature_a == signature_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "one", random_text(1, 30), random_text(2, 3000)]
    batch_signatures = compute_signatures(shingle_counts(texts, 5), 125)
    assert batch_signatures.tolist() == [
        compute_signatures(shingle_counts([text], 5), 125)[0].tolist() for text in texts
    ]


def test_shingles_are_weighted_by_their_counts():
    texts = ["a b c d e " * 4, "a\tb", random_text(3, 50)]
    weighted_sets = shingle_counts(texts, 5)
    for i, text in enumerate(texts):
        assert sorted(weighted_sets.weight[weighted_sets.owner == i]) == sorted(
            count_shingles(text).values()
        )


def make_near_duplicate_corpus():
    """Build a near-duplicate chain with dissimilar endpoints, texts near the threshold, and texts sharing only a passage."""
    rng = random.Random(5)
    words = random_words(1, 90)
    texts = []
    for step in range(50):
        for _ in range(1 if step % 10 else 3):
            words[rng.randrange(len(words))] = f"new{step}"
        texts.append(" ".join(words))
    texts += [
        f"{random_text(2, 80)} {random_text(seed, 4 + seed % 25)}"
        for seed in range(100, 150)
    ]
    texts += [random_text(3, 40)] * 30 + [
        random_text(seed, 40) for seed in range(200, 220)
    ]
    texts += [
        random_text(4, 44),
        random_text(4, 36),
        random_text(5, 44),
        random_text(5, 35),
        "ho " * 40,
        "ho " * 42,
        "ho " * 80,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("spanning_passes", [0, 2])
def test_clusters_match_brute_force(spark, spanning_passes):
    docs = make_near_duplicate_corpus()
    expected = near_duplicate_classes(docs)

    rows = collect_by_doc_id(
        mark_near_duplicates(
            make_corpus_df(spark, docs),
            SimilarityConfig(tile_nodes=8, spanning_passes=spanning_passes),
        )
    )

    assert {doc_id: row.class_id for doc_id, row in rows.items()} == expected
    assert all(row.kept == (row.class_id == doc_id) for doc_id, row in rows.items())
    assert all(
        row.class_size == [*expected.values()].count(row.class_id)
        for row in rows.values()
    )


def test_edge_case_rows_are_assigned_expected_clusters(spark):
    long_text = random_text(1, 150_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (4, "a  b"),
        (5, "b a"),
        (5, "b a"),
        (None, "alone"),
    ]
    rows = collect_checked_rows(
        mark_near_duplicates(
            make_corpus_df(
                spark, [*docs, (7, long_text), (6, f"another start {long_text}")]
            )
        )
    )

    assert_rows_equal(
        [(row.doc_id, row.class_id, row.class_size, row.kept) for row in rows],
        [
            *((doc_id, 1, 3, doc_id == 1) for doc_id in (1, 2, 3)),
            *((4, 4, 2, True), (None, 4, 2, False), (None, None, 1, True)),
            *((5, 5, 2, True), (5, 5, 2, False), (6, 6, 2, True), (7, 6, 2, False)),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_near_duplicates(make_corpus_df(spark, []))
        .select("class_id", "class_size", "kept")
        .isEmpty()
    )
