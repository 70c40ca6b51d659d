"""Shared training utilities for the text classifiers: bounded sampling of labelled rows and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from wakeline.llm.frames import valid_utf8_text

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return their ``text``, ``label`` and sampling hash (``draw``).

    ``labels`` has the columns ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are
    ignored, and an id with both labels counts as 1. Ids are sampled by hash, so the sample does not depend
    on partitioning. Their number is bounded, so they are broadcast and no text is shuffled.
    """
    valid = labels.select("doc_id", col("label").try_cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    doc_labels = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled = broadcast(doc_labels.orderBy("draw").limit(max_rows))
    return (
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(sampled, "doc_id")
        .drop("doc_id")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed binary cross-entropy and its gradient with respect to the logits."""
    return (
        float(np.sum(np.logaddexp(0, logits) - targets * logits)),
        sigmoid(logits) - targets,
    )


def sum_by_group(groups: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum ``values`` for each of ``num_groups`` groups. The result is a float array even if the input is empty."""
    return np.bincount(groups, values, num_groups).astype(np.float64, copy=False)


def minimize(
    objective: Objective, initial_point: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Find a local minimum using L-BFGS with backtracking line search. ``objective`` returns (value, gradient)."""
    point = initial_point
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -_dot(step, gradient)) > 1e-7 * (1 + abs(value)):
            next_value, next_gradient = objective(point + step)
            if next_value <= value - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return point
        gradient_delta = next_gradient - gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        point = point + step
        value = next_value
        gradient = next_gradient
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1.0)
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, result) / curvature)
        result -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    result *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        result += (alphas.pop() - _dot(gradient_delta, result) / curvature) * step
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without starting BLAS threads, which would compete with Spark's threads."""
    return float(np.einsum("i,i", left, right))
