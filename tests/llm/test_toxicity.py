import random

from tests.llm.corpus import (
    collect_by_doc_id,
    make_corpus_df,
    random_text,
    collect_checked_rows,
)
from wakeline.llm.toxicity import (
    TrainingConfig,
    train_toxicity_model,
    extract_term_hashes,
    score_toxicity,
)
from wakeline.runtime import create_local_df

# Synthetic placeholders for two insults and two groups. Each insult is toxic only with its matching group.
INSULTS = ("grolk", "snerb")
GROUPS = ("ozians", "elbonians")


def make_labels_df(spark, labels):
    return create_local_df(spark, labels, "doc_id bigint, label int")


def held_out_accuracy(spark, config):
    rng, docs, labels = random.Random(1), [], []
    for doc_id in range(1800):
        insult_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        phrase = (
            f"{INSULTS[insult_idx]}, {GROUPS[group_idx].title()}!" if doc_id % 2 else ""
        )
        docs.append((doc_id, f"{random_text(doc_id, 15)} {phrase}"))
        labels.append((doc_id, int(bool(phrase) and insult_idx == group_idx)))
    corpus_df = make_corpus_df(spark, docs)
    rows = collect_by_doc_id(
        score_toxicity(
            corpus_df,
            train_toxicity_model(
                corpus_df, make_labels_df(spark, labels[:1200]), config
            ),
        )
    )
    return sum(rows[doc_id].predicted == label for doc_id, label in labels[1200:]) / 600


def test_learns_term_interactions_that_linear_model_misses(spark):
    assert held_out_accuracy(spark, TrainingConfig()) > 0.99
    assert held_out_accuracy(spark, TrainingConfig(rank=0)) < 0.8


def test_learns_interaction_when_group_term_is_frequent_in_non_toxic_docs(spark):
    # Synthetic data: every document names a group, and most toxic labels come from the made-up word "vrask".
    rng, docs, labels = random.Random(2), [], []
    for doc_id in range(2400):
        insult_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        has_insult = rng.random() < 0.25
        has_profanity = rng.random() < 0.2
        docs.append(
            (
                doc_id,
                f"{random_text(doc_id, 15)} {GROUPS[group_idx]} {INSULTS[insult_idx] * has_insult} {'vrask' * has_profanity}",
            )
        )
        labels.append(
            (doc_id, int(has_profanity or (has_insult and insult_idx == group_idx)))
        )
    corpus_df = make_corpus_df(spark, docs)

    rows = collect_by_doc_id(
        score_toxicity(
            corpus_df,
            train_toxicity_model(corpus_df, make_labels_df(spark, labels[:1800])),
        )
    )

    assert (
        sum(rows[doc_id].predicted == label for doc_id, label in labels[1800:]) / 600
        > 0.99
    )


def test_feature_selection_keeps_all_predictive_terms(spark):
    predictive_terms = " ".join(f"w{i}" for i in range(800))
    docs = [
        (doc_id, f"{random_text(doc_id, 15)} {predictive_terms * (doc_id % 2)}")
        for doc_id in range(40)
    ]

    model = train_toxicity_model(
        make_corpus_df(spark, docs),
        make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(40)]),
    )

    assert set(extract_term_hashes([predictive_terms]).value) <= set(model.terms)


def test_edge_case_rows_are_scored_on_full_text(spark):
    docs = [
        (doc_id, f"{random_text(doc_id, 15)} {INSULTS[0] * (doc_id % 4 == 0)}")
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        make_corpus_df(spark, [*docs, docs[0], (None, "x"), (3, None)]),
        make_labels_df(spark, labels),
    )
    long_text = random_text(1, 200_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "GROLK!"),
        (3, "grolk"),
        (3, "grolk"),
        (4, long_text),
        (5, f"{long_text} grolk"),
    ]

    rows = collect_checked_rows(
        score_toxicity(
            make_corpus_df(spark, edge_cases).selectExpr("*", "'replaced' AS score"),
            model,
        )
    )

    assert [row.predicted for row in rows] == [0, 0, 1, 1, 1, 0, 1]
    assert 0 < rows[0].score == rows[1].score < 0.1


def test_model_trained_without_labels_scores_one_half(spark):
    model = train_toxicity_model(make_corpus_df(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_corpus_df(spark, [(1, "text")]), model).select(
        "score", "predicted"
    ).first() == (0.5, 0)
    assert score_toxicity(make_corpus_df(spark, []), model).isEmpty()
