"""Text quality filtering with length and repetition heuristics and a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams. Its margins are
converted to probabilities with Platt scaling, fitted on a held-out calibration set.
The heuristics and the classifier run over Arrow batches in a single pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, xxhash64

from wakeline.llm.arrays import (
    Items,
    code_points,
    combine_hashes,
    map_slices,
    hash_ngrams,
    run_start_mask,
    text_slices,
    to_struct_array,
    hash_words,
)
from wakeline.llm.fitting import (
    labelled_sample,
    log_loss,
    minimize,
    sigmoid,
    sum_by_group,
)
from wakeline.llm.frames import valid_utf8_text, share, store, with_derived_columns

# Word delimiters, and the characters counted as symbols.
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_NGRAMS = (1, 2)
_CHARACTER_NGRAMS = (1, 2, 3)
_FEATURE_BITS = 18
_REPEAT_WINDOW = 3

# Hold out one in every N labelled texts for calibration.
_CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format with ``count`` rows, one per text."""

    count: int
    owner: np.ndarray
    bucket: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of per-bucket weights."""
        return sum_by_group(self.owner, self.value * weights[self.bucket], self.count)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket weights, plus the slope and intercept that map margins to calibrated log odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(self.slope * features.times(self.weights) + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 8 * 1024**2,
    penalties: Sequence[float] = (3.0, 0.3, 0.03),
    iterations: int = 12,
) -> QualityModel:
    """Train a classifier on ``docs`` joined to ``labels`` on ``doc_id``. A ``label`` of 1 means high quality.

    Training uses a random sample of at most ``sample_rows`` untruncated texts and ``sample_bytes`` bytes. Null
    labels are ignored and duplicate texts count once. With no labels, every probability is 0.5.
    The L2 ``penalties`` are tried in order and the one with the lowest held-out loss is selected, since noisy
    labels need stronger regularization.
    """
    texts, targets = _collect_bounded_sample(
        labelled_sample(docs, labels, sample_rows), sample_rows, sample_bytes
    )
    batches = [
        (rows, _featurize_texts(texts[rows].to_pylist())) for rows in text_slices(texts)
    ]
    is_train = np.arange(len(targets)) % _CALIBRATION_SHARE != _CALIBRATION_SHARE - 1

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [[], *(features.times(weights) for _, features in batches)]
        )

    def objective(penalty: float, params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        residuals = np.zeros(len(targets))
        loss, residuals[is_train] = log_loss(
            compute_margins(weights)[is_train] + params[-1], targets[is_train]
        )
        gradient = np.append(penalty * weights, residuals.sum())
        for rows, features in batches:
            np.add.at(
                gradient,
                features.bucket,
                features.value * residuals[rows][features.owner],
            )
        return loss + 0.5 * penalty * np.sum(weights**2), gradient

    fitted_params = np.zeros(2**_FEATURE_BITS + 1)
    models_by_loss = {}
    for penalty in penalties:
        fitted_params = minimize(partial(objective, penalty), fitted_params, iterations)
        weights, bias = fitted_params[:-1].astype(np.float32), fitted_params[-1]
        loss, slope, intercept = _calibrate(
            compute_margins(weights)[~is_train] + bias, targets[~is_train]
        )
        models_by_loss[loss] = QualityModel(weights, slope, slope * bias + intercept)
    return models_by_loss[min(models_by_loss)]


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, a ``quality`` score from 0 to 1, ``base_failed`` and ``kept`` to ``docs``.

    Words are delimited by ``WHITE_SPACE``. ``word_chars`` counts their characters, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated
    trigram. ``base_failed`` flags texts with too few words or too much repetition. ``kept`` is true if a text
    passes these heuristics and meets the quality threshold. Empty texts have counts of 0 and fail.
    """
    shared_model = share(docs.sparkSession, model)

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", quality double")
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda batch: _compute_metrics(batch, shared_model.value), texts
        )

    def build_output_columns(metrics: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        failed = (metrics["n_words"] < thresholds.min_words) | is_repetitive
        is_kept = ~failed & (metrics["quality"] >= thresholds.min_quality)
        return {name: metrics[name] for name in (*COUNT_COLUMNS, "quality")} | {
            "base_failed": failed,
            "kept": is_kept,
        }

    return with_derived_columns(
        docs, metrics_udf.asNondeterministic()(valid_utf8_text()), build_output_columns
    )


def _compute_metrics(texts: list[str], model: QualityModel) -> pa.Array:
    characters = code_points(texts)
    words = hash_words(characters)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def is_in_charset(charset: str) -> np.ndarray:
        return np.isin(characters.value, [*map(ord, charset)], kind="sort")

    return to_struct_array(
        n_words=count_per_text(words.owner),
        word_chars=count_per_text(characters.owner[~is_in_charset(WHITE_SPACE)]),
        n_symbols=count_per_text(characters.owner[is_in_charset(SYMBOLS)]),
        n_dup_lines=np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        n_repeat_words=count_per_text(words.owner[_repeated_window_mask(words)]),
        quality=model.probabilities(
            _build_ngram_features(characters, words, len(texts))
        ),
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Items) -> np.ndarray:
    ngrams, starts = hash_ngrams(words, _REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        combine_hashes(ngrams.value, ngrams.owner),
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(words.value), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_repeated


def _build_ngram_features(
    characters: Items, words: Items, n_texts: int
) -> SparseFeatures:
    """Compute the square root of each n-gram bucket's relative frequency per text. Rows have unit L2 norm."""
    ngram_specs = [(characters, n) for n in _CHARACTER_NGRAMS] + [
        (words, n) for n in _WORD_NGRAMS
    ]
    flat_indices = []
    for items, n in ngram_specs:
        row, hashes = hash_ngrams(items, n)[0]
        flat_indices.append(
            row << _FEATURE_BITS | hashes.astype(np.int32) & (2**_FEATURE_BITS - 1)
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_starts = np.flatnonzero(run_start_mask(flat_indices))
    row, bucket = np.divmod(flat_indices[run_starts], 2**_FEATURE_BITS)
    counts = np.diff(run_starts, append=len(flat_indices))
    return SparseFeatures(
        n_texts,
        row,
        bucket,
        np.sqrt(counts / sum_by_group(row, counts, n_texts)[row], dtype=np.float32),
    )


def _featurize_texts(texts: list[str]) -> SparseFeatures:
    characters = code_points(texts)
    return _build_ngram_features(characters, hash_words(characters), len(texts))


def _collect_bounded_sample(
    sample: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect distinct (text, label) pairs in the sample's random order, up to ``max_rows`` and ``max_bytes``.

    Texts larger than 1% of ``max_bytes`` are skipped.
    """
    eligible = sample.where(octet_length("text") <= max_bytes // 100)
    sample = store(
        eligible.groupBy("text", "label").agg(F.min("draw").alias("draw")),
        "quality-examples",
    )
    ordered = sample.orderBy("draw", xxhash64("text"))
    sizes = [size for (size,) in ordered.select(octet_length("text")).take(max_rows)]
    table = ordered.limit(
        int(np.searchsorted(np.cumsum(sizes), max_bytes, "right"))
    ).toArrow()
    return table["text"].combine_chunks(), table["label"].to_numpy()


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit Platt scaling and return ``(loss, slope, intercept)``.

    Label smoothing and a weak prior keep the results finite on small samples.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    prior = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = log_loss(params[0] * margins + params[1], targets)
        deviation = params - prior
        return (
            loss + 0.5 * np.sum(deviation**2),
            np.array([np.sum(residuals * margins), residuals.sum()]) + deviation,
        )

    params = minimize(objective, prior, 50)
    return objective(params)[0], *params
