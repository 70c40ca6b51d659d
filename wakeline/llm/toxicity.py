"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a weight and a low-rank latent vector, and every pair of terms in a text adds the dot product
of their vectors to the log odds. This lets the model learn interactions, such as an insult and the name
of a group being toxic together although neither is toxic alone.

Long texts contain thousands of harmless terms whose noise would outweigh the few informative ones, so feature
selection runs first in Spark. It keeps terms associated with the label, either across all training texts or
within the texts that contain such a term. The latter (interaction terms) may be uninformative on their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from wakeline.llm.arrays import (
    Items,
    bounded_slices,
    code_points,
    hash_runs,
    map_slices,
    counts_to_offsets,
    run_start_mask,
    to_list_array,
    expand_run_lengths,
)
from wakeline.llm.fitting import (
    labelled_sample,
    log_loss,
    minimize,
    sigmoid,
    sum_by_group,
)
from wakeline.llm.frames import valid_utf8_text, store, with_derived_columns

# A word's prefix of this length is also a term, so the model generalizes to other forms of the word.
_STEM_LENGTH = 5

# Approximate number of term pairs counted per batch, which bounds a task's memory usage.
_SLICE_PAIRS = 65_536


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Fitting uses at most ``sample_rows`` texts, with all their selected terms.

    ``min_evidence`` is the minimum G statistic for a term to count as associated with the label; the default
    corresponds to p = 0.001. In a large sample, common words with a negligible effect also reach it, so a term
    must also change the odds by ``min_odds_ratio`` in either direction. ``sparsity`` is an L1 penalty on the
    weights and vector norms.
    """

    sample_rows: int = 30_000
    min_evidence: float = 10.83
    min_odds_ratio: float = 2.0
    rank: int = 4
    sparsity: float = 0.3
    iterations: int = 200
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A vocabulary of sorted hashes (``terms``), with a weight and a column of ``vectors`` for each term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            self.log_odds(
                _lookup_term_indices(extract_term_hashes(texts), self.terms), len(texts)
            )[0]
        )

    def log_odds(
        self, features: Items, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds and the sum of latent vectors for each text, given its term indices in ``features``.

        Pairwise interactions are computed in linear time as half of (squared sum - sum of squares).
        """
        sums = np.array(
            [
                sum_by_group(features.owner, row[features.value], num_texts)
                for row in self.vectors
            ]
        )
        per_term = self.weights - 0.5 * np.sum(self.vectors**2, axis=0)
        return (
            self.bias
            + sum_by_group(features.owner, per_term[features.value], num_texts)
            + 0.5 * np.sum(sums**2, axis=0),
            sums,
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train on the ``docs`` that have a ``label`` (1 = toxic) in ``labels``, matched on ``doc_id``.

    Null labels are ignored and texts are deduplicated. With no labels, every score is 0.5.
    """

    @arrow_udf("array<int>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda batch: to_list_array(extract_term_hashes(batch), len(batch)), texts
        )

    sample = labelled_sample(docs, labels, config.sample_rows)
    examples = sample.select(extract_terms("text").alias("terms"), "label").distinct()
    examples = store(
        examples.withColumn("draw", xxhash64("terms", "label")), "toxicity-examples"
    )
    informative_terms = _select_informative_terms(examples, config)
    terms = np.union1d(
        informative_terms,
        _select_interaction_terms(examples, informative_terms, config),
    )
    _, features, targets = _collect_training_data(examples, terms, config.sample_rows)
    return _fit_factorization_machine(terms, features, targets, config)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``: 1 if the score is at least ``threshold``, otherwise 0.

    The score depends only on the text. An empty text scores the same as one with no known terms.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda batch: pa.array(model.probabilities(batch), pa.float64()), texts
        )

    def build_prediction_columns(probability: Column) -> dict[str, Column]:
        return {
            "score": probability,
            "predicted": (probability >= threshold).cast("int"),
        }

    return with_derived_columns(
        docs, score.asNondeterministic()(valid_utf8_text()), build_prediction_columns
    )


def extract_term_hashes(texts: list[str]) -> Items:
    """Return 31-bit hashes of each text's distinct terms: lowercase alphanumeric tokens and their stems."""
    characters = code_points([text.lower() for text in texts])
    text_indices, hashes = hash_runs(
        characters, np.char.isalnum(characters.value.view("U1")), _STEM_LENGTH
    )
    pairs = np.sort(text_indices.astype(np.int64) << 32 | (hashes >> 33).view(np.int64))
    pairs = pairs[run_start_mask(pairs)]
    return Items(pairs >> 32, pairs.astype(np.int32))


def _lookup_term_indices(hashes: Items, terms: np.ndarray) -> Items:
    """Map ``hashes`` to their indices in the sorted ``terms``, dropping unknown hashes."""
    indices = np.searchsorted(terms, hashes.value)
    is_known = np.append(terms, -1)[indices] == hashes.value
    return Items(hashes.owner[is_known], indices[is_known])


def _flatten_to_items(lists: pa.Array) -> Items:
    return Items(
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray, max_rows: int
) -> tuple[np.ndarray, Items, np.ndarray]:
    """Collect the examples' sampling hashes (``draw``), term indices and labels, sorted by hash."""

    @arrow_udf("array<long>")
    def encode_terms(lists: pa.Array) -> pa.Array:
        return to_list_array(
            _lookup_term_indices(_flatten_to_items(lists), terms), len(lists)
        )

    rows = examples.select(encode_terms("terms").alias("present"), "label", "draw")
    rows = rows.orderBy("draw").limit(max_rows).toArrow()
    return (
        rows["draw"].to_numpy(),
        _flatten_to_items(rows["present"].combine_chunks()),
        rows["label"].to_numpy(),
    )


def _select_informative_terms(
    examples: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Select terms associated with the label, using a G-test on each term's 2x2 contingency table."""
    num_texts, num_toxic = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    counts = examples.select(explode("terms").alias("term"), "label").groupBy("term")
    counts = counts.agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    def log_odds(toxic: Column, total: Column) -> Column:
        return log((toxic + 0.5) / (total - toxic + 0.5))

    with_term = (col("toxic"), col("texts"))
    without_term = (num_toxic - col("toxic"), num_texts - col("texts"))
    null_log_likelihood = log_likelihood(lit(num_toxic), lit(num_texts))
    g_statistic = 2 * (
        log_likelihood(*with_term) + log_likelihood(*without_term) - null_log_likelihood
    )
    has_min_effect = F.abs(log_odds(*with_term) - log_odds(*without_term)) >= math.log(
        config.min_odds_ratio
    )
    selected = counts.where(
        has_min_effect & (g_statistic >= config.min_evidence)
    ).select("term")
    return np.sort(np.array([row.term for row in selected.collect()], np.int32))


def _select_interaction_terms(
    examples: DataFrame, anchors: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select terms associated with the label within the texts that contain one of the ``anchors``.

    Every (term, anchor) pair is tested, but there are too many pairs to shuffle. Instead, each task receives
    its terms' posting lists and the anchors of every text, and counts its pairs in batches.
    """
    if not len(anchors):
        return anchors
    example_hashes, features, labels = _collect_training_data(
        examples, anchors, config.sample_rows
    )
    anchor_counts = np.bincount(features.owner, minlength=len(example_hashes))
    offsets = counts_to_offsets(anchor_counts)
    cells = 2 * features.value + labels[features.owner]
    totals = np.bincount(cells, minlength=2 * len(anchors)).reshape(-1, 2).T
    # Multiple-testing correction: a term is tested once per anchor, so keep its false positive rate that of one test.
    min_g_statistic = config.min_evidence + 2 * math.log(len(anchors))

    def find_significant_terms(
        term_indices: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        run, run_offset = expand_run_lengths(anchor_counts[text_indices])
        keys = np.sort(
            2 * len(anchors) * term_indices[run]
            + cells[offsets[text_indices][run] + run_offset]
        )
        pair_starts = np.flatnonzero(run_start_mask(keys >> 1))
        toxic_counts = np.add.reduceat(keys & 1, pair_starts)
        with_term = np.array(
            [np.diff(pair_starts, append=len(keys)) - toxic_counts, toxic_counts]
        )
        term, anchor = np.divmod(keys[pair_starts] >> 1, len(anchors))
        return term[
            _is_significant(
                with_term,
                totals[:, anchor] - with_term,
                min_g_statistic,
                config.min_odds_ratio,
            )
        ]

    @arrow_udf("boolean")
    def has_interaction(lists: pa.Array) -> pa.Array:
        postings = _lookup_term_indices(_flatten_to_items(lists), example_hashes)
        is_selected = np.zeros(len(lists), bool)
        for batch in bounded_slices(
            sum_by_group(postings.owner, anchor_counts[postings.value], len(lists)),
            _SLICE_PAIRS,
        ):
            posting_slice = slice(
                *np.searchsorted(postings.owner, [batch.start, batch.stop])
            )
            is_selected[
                find_significant_terms(
                    postings.owner[posting_slice], postings.value[posting_slice]
                )
            ] = True
        return pa.array(is_selected)

    by_term = examples.select(explode("terms").alias("term"), "draw").groupBy("term")
    selected = (
        by_term.agg(collect_list("draw").alias("draws"))
        .where(has_interaction("draws"))
        .select("term")
    )
    return np.array([row.term for row in selected.collect()], np.int32)


def _is_significant(
    with_term: np.ndarray,
    without_term: np.ndarray,
    min_g_statistic: float,
    min_odds_ratio: float,
) -> np.ndarray:
    """Check each 2x2 table against the G-test and odds ratio thresholds. Rows hold non-toxic and toxic counts."""

    def log_likelihood(counts: np.ndarray) -> np.ndarray:
        return np.sum(
            counts
            * np.log(np.maximum(counts, 1) / np.maximum(counts[0] + counts[1], 1)),
            axis=0,
        )

    g_statistic = 2 * (
        log_likelihood(with_term)
        + log_likelihood(without_term)
        - log_likelihood(with_term + without_term)
    )
    odds_ratio = (
        (with_term[1] + 0.5)
        * (without_term[0] + 0.5)
        / ((with_term[0] + 0.5) * (without_term[1] + 0.5))
    )
    return (g_statistic >= min_g_statistic) & (
        np.maximum(odds_ratio, 1 / odds_ratio) >= min_odds_ratio
    )


def _fit_factorization_machine(
    terms: np.ndarray, features: Items, targets: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    num_terms = len(terms)

    def unpack_model(params: np.ndarray) -> FactorizationMachine:
        (bias,), weights, vectors = np.split(params, [1, num_terms + 1])
        return FactorizationMachine(
            terms, bias, weights, vectors.reshape(config.rank, num_terms)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_model(params)
        margins, sums = model.log_odds(features, len(targets))
        loss, errors = log_loss(margins, targets)
        weight_grad = sum_by_group(features.value, errors[features.owner], num_terms)
        pair_grad = np.array(
            [
                sum_by_group(features.value, (errors * row)[features.owner], num_terms)
                for row in sums
            ]
        )
        vector_grad = (
            pair_grad.reshape(model.vectors.shape) - weight_grad * model.vectors
        )

        # Smooth the absolute values so that they are differentiable at zero.
        magnitudes = np.sqrt(model.weights**2 + 0.01)
        norms = np.sqrt(np.sum(model.vectors**2, axis=0) + 0.01)
        weight_grad = weight_grad + config.sparsity * model.weights / magnitudes
        vector_grad += config.sparsity * (model.vectors / norms + model.vectors)
        penalty = config.sparsity * (
            magnitudes.sum() + norms.sum() + 0.5 * np.sum(model.vectors**2)
        )
        return loss + penalty, np.concatenate(
            [[errors.sum()], weight_grad, vector_grad.ravel()]
        )

    vectors = np.random.default_rng(config.seed).normal(
        0, 0.05, config.rank * num_terms
    )
    return unpack_model(
        minimize(
            objective,
            np.concatenate([np.zeros(num_terms + 1), vectors]),
            config.iterations,
        )
    )
