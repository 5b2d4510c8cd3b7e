"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from tidemart.session import cached, measured


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: ``bins`` is the number of bins per feature, and ``l2`` regularises leaves with few examples."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 16
    l2: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n routes a row to 2n if feature <= threshold, otherwise to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaf_sql(self) -> str:
        return self._sql(1, str)

    def value_sql(self) -> str:
        return self._sql(1, lambda node: f"{self.values[node]!r}D")

    def _sql(self, node: int, render_leaf: Callable[[int], str]) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self._sql(2 * node, render_leaf)}, {self._sql(2 * node + 1, render_leaf)})"


@dataclass
class BoostedTrees:
    prior_log_odds: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from a row's feature columns."""
        log_odds = " + ".join(
            [f"{self.prior_log_odds!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_trees(
    train_df: DataFrame, features: Sequence[str], label: str, params: BoostingParams
) -> BoostedTrees:
    """Fit boosted trees that minimise the log loss of the boolean ``label``, one tree per Newton step.

    Features are bucketed by quantile, and examples with identical bins are aggregated. Each tree level
    takes one aggregation, whose result has at most nodes x features x bins rows. With no training
    examples, the model always predicts 0.5.
    """
    quantile_levels = [i / params.bins for i in range(1, params.bins)]
    quantiles = (
        percentile_approx(col(name).cast("double"), quantile_levels)
        for name in features
    )
    num_rows, num_positive, *edges = train_df.agg(
        count("*"), count_if(label), *quantiles
    ).first()
    model = BoostedTrees(
        math.log((num_positive + 0.5) / (num_rows - num_positive + 0.5))
    )
    if num_positive in (0, num_rows):
        return model
    binned_df = train_df.groupBy(*map(_bucketize, features, edges)).agg(
        count("*").alias("_count"), count_if(label).alias("_yes")
    )
    with cached(
        measured(binned_df).coalesce(
            train_df.sparkSession.sparkContext.defaultParallelism
        )
    ) as cached_df:
        for _ in range(params.trees):
            gradients_df = cached_df.withColumn("_p", model.probability()).selectExpr(
                "*",
                "_yes - _count * _p AS _residual",
                "_count * _p * (1 - _p) AS _weight",
            )
            tree = _grow_tree(gradients_df, features, params)
            if not tree.splits:
                break
            model.trees.append(tree)
    return model


def _bucketize(feature: str, edges: list[float]) -> Column:
    cases = " ".join(
        f"WHEN `{feature}` <= {edge!r}D THEN {edge!r}D" for edge in sorted(set(edges))
    )
    return expr(f"CASE {cases} ELSE double('inf') END").alias(feature)


def _grow_tree(
    gradients_df: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    tree = Tree()
    features_sql = ", ".join(f"`{name}`" for name in features)
    for level in range(params.depth):
        histogram_df = (
            gradients_df.withColumn("_node", expr(tree.leaf_sql()))
            .filter(f"_node >= {2**level}")
            .selectExpr(
                "_node",
                f"posexplode(array({features_sql})) AS (feature, edge)",
                "_residual",
                "_weight",
            )
            .groupBy("_node", "feature", "edge")
            .sum("_residual", "_weight")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature_index, *bin_stats in sorted(
            histogram_df.coalesce(1).collect()
        ):
            histograms[node][features[feature_index]].append(bin_stats)
        for node, histogram in histograms.items():
            if best_split := _find_best_split(histogram, params.l2):
                tree.splits[node], steps = best_split
                tree.values[2 * node], tree.values[2 * node + 1] = (
                    params.learning_rate * step for step in steps
                )
    return tree


def _find_best_split(
    histogram: dict[str, list], l2: float
) -> tuple[tuple[str, float], list[float]] | None:
    """Return the highest-gain feature and threshold with both children's Newton steps, or None if there is no gain."""
    best_split, best_gain = None, 0.0
    for feature, bins in histogram.items():
        total_residual, total_weight = (
            sum(bin_stats[i] for bin_stats in bins) for i in (1, 2)
        )
        left_residual = left_weight = 0.0
        for edge, residual, weight in bins[:-1]:
            left_residual += residual
            left_weight += weight
            children = [
                (left_residual, left_weight),
                (total_residual - left_residual, total_weight - left_weight),
            ]
            gain = sum(r * r / (w + l2) for r, w in children) - total_residual**2 / (
                total_weight + l2
            )
            # The tolerance stops floating-point summation order from breaking ties between equal splits.
            if gain > best_gain + 1e-6:
                best_split = (
                    (feature, edge),
                    [round(r / (w + l2), 8) for r, w in children],
                )
                best_gain = gain
    return best_split
