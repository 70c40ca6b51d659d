"""Gradient-boosted decision trees, with training and scoring implemented using only the DataFrame API.

Features are binned by quantile, and rows with the same bins and label are collapsed into one weighted row.
Each tree level then takes one aggregation, which sums gradients per node, feature and bin. Only that
histogram is collected to the driver, and its size is independent of the row count. Splits and leaf values
use the second-order method of Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from wakeline.functions.names import quote
from wakeline.llm.frames import store


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``penalty`` is the L2 regularization strength for leaf values."""

    trees: int = 10
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 1.0
    max_step: float = 4.0


class Split(NamedTuple):
    """A split condition. Rows with ``feature <= threshold`` go left; all others, including nulls, go right."""

    feature: str
    threshold: float


@dataclass
class Tree:
    """A binary decision tree. The root is node 1, and a split node ``n`` has children ``2n`` and ``2n + 1``."""

    splits: dict[int, Split] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, node: int = 1, leaf_numbers: bool = False) -> str:
        """Build a SQL expression for a row's leaf value, or for its leaf node ID if ``leaf_numbers`` is set."""
        if node not in self.splits:
            return str(node) if leaf_numbers else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(2 * node, leaf_numbers)
        right = self.sql(2 * node + 1, leaf_numbers)
        return f"if({quote(feature)} <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts log odds as ``prior`` plus one leaf value from each tree."""

    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive class probability, computed from the feature columns used in training."""
        margin = " + ".join([f"{self.prior!r}D", *(tree.sql() for tree in self.trees)])
        return expr(f"1 / (1 + exp(-({margin})))")


def fit_boosted_trees(
    df: DataFrame, features: Sequence[str], config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit a classifier for the boolean ``label`` column from finite numeric ``features``, ignoring null labels.

    If there are no labeled rows, the model always predicts 0.5.
    """
    feature_cols = [col(quote(name)).cast("double").alias(name) for name in features]
    train_df = store(
        df.where("label IS NOT NULL").select(*feature_cols, "label"),
        "boosting-examples",
    )
    quantile_levels = [i / config.bins for i in range(config.bins)]
    quantiles = (percentile_approx(quote(name), quantile_levels) for name in features)
    num_rows, num_positive, *bin_edges = train_df.agg(
        count("*"), count_if("label"), *quantiles
    ).first()
    model = BoostedTrees(math.log((num_positive + 1) / (num_rows - num_positive + 1)))
    if num_positive in (0, num_rows):
        return model

    binned_cols = [
        _upper_bin_edge(name, sorted(set(edges or ())))
        for name, edges in zip(features, bin_edges, strict=True)
    ]
    binned_df = store(
        train_df.groupBy(*binned_cols, "label").agg(count("*").alias("_rows")),
        "boosting-cells",
    )
    for _ in range(config.trees):
        tree = _grow_tree(binned_df, features, model, config)
        if not tree.splits:
            break
        model = BoostedTrees(model.prior, (*model.trees, tree))
    return model


def _upper_bin_edge(col_name: str, edges: Sequence[float]) -> Column:
    """Round values up to their bin edge, preserving split decisions. Values above the last edge become null."""
    when_clauses = "".join(
        f" WHEN {quote(col_name)} <= {edge!r}D THEN {edge!r}D" for edge in edges
    )
    return expr(f"CASE{when_clauses} END" if edges else "double(NULL)").alias(col_name)


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    config: BoostingConfig,
) -> Tree:
    tree = Tree()
    for level in range(config.depth):
        histograms = defaultdict(lambda: defaultdict(list))
        for entry in _gradient_histogram(binned_df, features, model, tree, level):
            histograms[entry.node][features[entry.feature]].append(entry)
        prev_num_splits = len(tree.splits)
        for node, feature_histograms in histograms.items():
            _split_node(tree, node, feature_histograms, config)
        if len(tree.splits) == prev_num_splits:
            break
    return tree


def _gradient_histogram(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    tree: Tree,
    level: int,
) -> list[Row]:
    """Collect the gradient (``slope``) and Hessian (``bend``) sums for one tree level.

    Rows are grouped and sorted by ``node``, ``feature`` index and bin ``edge``.
    """
    scored_df = binned_df.select(
        expr(tree.sql(leaf_numbers=True)).alias("node"),
        model.probability().alias("p"),
        expr(f"array({', '.join(map(quote, features))}) AS bins"),
        "label",
        "_rows",
    )
    gradients_df = scored_df.where(f"node >= {2**level}").selectExpr(
        "node",
        "_rows * (p - int(label)) AS slope",
        "_rows * p * (1 - p) AS bend",
        "posexplode(bins) AS (feature, edge)",
    )
    histogram_df = gradients_df.groupBy("node", "feature", "edge").agg(
        F.sum("slope").alias("slope"), F.sum("bend").alias("bend")
    )
    return sorted(
        histogram_df.collect(),
        key=lambda entry: (entry.node, entry.feature, entry.edge is None, entry.edge),
    )


def _split_node(
    tree: Tree,
    node: int,
    feature_histograms: dict[str, list[Row]],
    config: BoostingConfig,
) -> None:
    """Apply the highest-gain split to ``node`` if its gain exceeds ``config.min_gain``."""
    best_gain = config.min_gain
    for feature, entries in feature_histograms.items():
        total_grad = sum(entry.slope for entry in entries)
        total_hess = sum(entry.bend for entry in entries)
        left_grad = left_hess = 0.0
        for entry in entries[:-1]:
            left_grad = left_grad + entry.slope
            left_hess = left_hess + entry.bend
            left_stats = left_grad, left_hess + config.penalty
            child_stats = left_stats, (
                total_grad - left_grad,
                total_hess - left_hess + config.penalty,
            )
            gain = sum(
                grad**2 / hess for grad, hess in child_stats
            ) - total_grad**2 / (total_hess + config.penalty)
            # The tolerance stops floating-point error in the sums from breaking ties between equally good splits.
            if gain > best_gain * (1 + 1e-9):
                best_gain, tree.splits[node] = gain, Split(feature, entry.edge)
                for child, (grad, hess) in enumerate(child_stats, start=2 * node):
                    step = max(-config.max_step, min(config.max_step, -grad / hess))
                    tree.values[child] = config.learning_rate * step
