import random

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    make_corpus_df,
    random_words,
    random_text,
    collect_checked_rows,
)
from tests.llm.test_toxicity import make_labels_df
from wakeline.llm.quality import COUNT_COLUMNS, fit_quality_model, score_quality


@pytest.fixture
def untrained(spark):
    return fit_quality_model(make_corpus_df(spark, []), make_labels_df(spark, []))


def test_edge_case_rows_have_expected_counts_and_rule_results(spark, untrained):
    distinct_words = [f"w{i:05}" for i in range(100_000)]
    half_repeated = " ".join([*distinct_words[:25], *["x"] * 25])
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        "é😀\xa0#\v<|>\f\r": (2, 7, 4, 0, 0, True),
        "a b c\n \n \na b c\na b c \nd": (10, 10, 0, 1, 9, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        " ".join(distinct_words[:49]): (49, 294, 0, 0, 0, True),
        half_repeated: (50, 175, 0, 0, 25, False),
        f"{half_repeated} x": (51, 176, 0, 0, 26, True),
        " ".join(distinct_words + distinct_words[:3]): (
            100_003,
            600_018,
            0,
            0,
            6,
            False,
        ),
    }
    docs_df = make_corpus_df(
        spark, [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
    )

    rows = collect_checked_rows(
        score_quality(docs_df.selectExpr("*", "'replaced' AS kept"), untrained)
    )

    assert len(rows) == 3 * len(expected)
    for row in rows:
        assert (
            tuple(row[name] for name in (*COUNT_COLUMNS, "base_failed"))
            == expected[row.text]
        )
        assert (row.quality, row.kept) == (0.5, not row.base_failed)


def test_rejects_held_out_low_quality_docs_with_scores_calibrated_to_label_noise(spark):
    rng = random.Random(1)
    docs = []
    labels = [(None, 0), (1, None)]
    for doc_id in range(3900):
        high_quality = doc_id % 3 > 0
        docs.append(
            (
                doc_id,
                (
                    random_text(doc_id, 60)
                    if high_quality
                    else " | ".join(random_words(doc_id, 40)).upper()
                ),
            )
        )
        labels.append((doc_id, int(high_quality == (rng.random() < 0.85))))
    docs_df = make_corpus_df(spark, docs)

    rows = collect_by_doc_id(
        score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, labels[:3600]))
        )
    )

    high_quality, low_quality = (
        [rows[doc_id] for doc_id in range(3600, 3900) if (doc_id % 3 > 0) == true_label]
        for true_label in (True, False)
    )
    assert (
        all(row.kept for row in high_quality)
        and np.mean([row.kept for row in low_quality]) < 0.05
    )
    assert np.mean([row.quality for row in high_quality]) == pytest.approx(
        0.85, abs=0.07
    )
    assert np.mean([row.quality for row in low_quality]) == pytest.approx(
        0.15, abs=0.07
    )


def test_empty_input_returns_no_rows(spark, untrained):
    assert (
        score_quality(make_corpus_df(spark, []), untrained)
        .select(*COUNT_COLUMNS, "kept")
        .isEmpty()
    )
