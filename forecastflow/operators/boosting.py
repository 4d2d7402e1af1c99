"""Boosted regression trees for a quantile, grown from sums over all rows.

The rows stay where Spark keeps them. For each level of a tree every task adds
up the gradients of its rows by tree node, feature and bin, and Spark adds up
the tasks. Only these sums reach the driver: nodes times features times bins
numbers, however many rows there are. A leaf takes the step with the least
total pinball loss from a fixed grid, which again needs nothing but sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a leaf may add to a forecast, smallest steps first so that they win ties.
STEPS = np.array(sorted(np.linspace(-1, 1, 41).round(2), key=abs))


@dataclass(frozen=True)
class Settings:
    """Size of the model; ``quantile`` is the one to forecast."""

    quantile: float = 0.2
    n_trees: int = 12
    depth: int = 3
    n_bins: int = 32      # cuts tried per feature, at its quantiles
    rate: float = 0.5     # share of a leaf's best step that is taken


@dataclass
class Tree:
    """A full binary tree whose node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    feature: np.ndarray   # read at each inner node ...
    cut: np.ndarray       # ... where greater values go right
    steps: np.ndarray     # added by each leaf

    def places(self, x: np.ndarray, depth: int) -> np.ndarray:
        """Which node of level ``depth`` each row of ``x`` reaches, from 0."""
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(depth):
            at = 2 * at + 1 + (x[rows, self.feature[at]] > self.cut[at])
        return at - (2 ** depth - 1)


@dataclass
class Model:
    """Trees whose steps add up to a forecast."""

    features: list[str]
    settings: Settings
    trees: list[Tree]

    def values(self, x: np.ndarray) -> np.ndarray:
        """The forecast for each row of a matrix with one column per feature."""
        total = np.zeros(len(x))
        for tree in self.trees:
            total += tree.steps[tree.places(x, self.settings.depth)]
        return total

    def forecast(self) -> Column:
        """The forecast as a column over the feature columns."""
        @F.pandas_udf("double")
        def values(features: pd.DataFrame) -> pd.Series:
            return pd.Series(self.values(features.to_numpy(float)))
        return values(F.struct(*self.features))


def losses(residual: np.ndarray, quantile: float) -> np.ndarray:
    """Pinball loss of each residual (truth minus forecast)."""
    return np.maximum(quantile * residual, (quantile - 1) * residual)


def summed(rows: DataFrame, shape: tuple[int, ...], measure: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``measure``, which turns a batch into an array of ``shape``."""
    def partial(batches):
        total = np.zeros(shape)
        for batch in batches:
            total += measure(batch)
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    total = np.zeros(shape)
    for at, value in rows.mapInPandas(partial, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        total.flat[at] = value
    return total


def best_cuts(sums: np.ndarray, edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(feature, cut) of the best split of each node.

    ``sums`` holds gradient and weight by node, feature and bin. A node that no
    cut divides gets an infinite one, so all of its rows go left.
    """
    left = sums.cumsum(axis=3)
    right = left[..., -1:] - left
    (g, w), (g_right, w_right) = left, right
    divides = (w > 0) & (w_right > 0)
    gain = np.where(divides, g ** 2 / np.where(divides, w, 1) + g_right ** 2 / np.where(divides, w_right, 1), -1.0)
    n_nodes, _, n_bins = gain.shape
    best = gain.reshape(n_nodes, -1).argmax(axis=1)
    feature, at = best // n_bins, best % n_bins
    cuts = [edges[f][b] if gain[node, f, b] >= 0 and b < len(edges[f]) else np.inf
            for node, (f, b) in enumerate(zip(feature, at))]
    return feature, np.array(cuts)


def fit(rows: DataFrame, features: Sequence[str], target: str, weight: str, settings: Settings = Settings()) -> Model:
    """Learn to forecast a quantile of ``target`` from ``features``.

    ``weight`` says how much a row's loss counts. Features are numbers without
    nulls. ``rows`` is read once for every level of every tree, so store it
    first. Without any rows the forecast is 0.
    """
    features, q, n_bins = list(features), settings.quantile, settings.n_bins
    shares = [i / n_bins for i in range(1, n_bins)]
    edges = [np.unique(cuts) for cuts in rows.approxQuantile(features, shares, 0.001)]
    model = Model(features, settings, [])

    def residuals(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = batch[features].to_numpy(float)
        return x, batch[target].to_numpy(float) - model.values(x), batch[weight].to_numpy(float)

    for _ in range(settings.n_trees):
        n_inner = 2 ** settings.depth - 1
        tree = Tree(np.zeros(n_inner, np.int64), np.full(n_inner, np.inf), np.zeros(n_inner + 1))
        for depth in range(settings.depth):
            n_nodes = 2 ** depth

            def gradients(batch: pd.DataFrame) -> np.ndarray:
                x, residual, w = residuals(batch)
                pull = w * np.where(residual > 0, q, np.where(residual < 0, q - 1, 0.0))
                node = tree.places(x, depth)
                sums = np.zeros((2, n_nodes, len(features), n_bins))
                for f, cuts in enumerate(edges):
                    cell = node * n_bins + np.searchsorted(cuts, x[:, f])
                    for part, values in enumerate((pull, w)):
                        sums[part, :, f] = np.bincount(cell, values, n_nodes * n_bins).reshape(n_nodes, n_bins)
                return sums

            sums = summed(rows, (2, n_nodes, len(features), n_bins), gradients)
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            tree.feature[level], tree.cut[level] = best_cuts(sums, edges)

        def step_losses(batch: pd.DataFrame) -> np.ndarray:
            x, residual, w = residuals(batch)
            leaf = tree.places(x, settings.depth)
            return np.stack([np.bincount(leaf, w * losses(residual - step, q), n_inner + 1) for step in STEPS])

        total = summed(rows, (len(STEPS), n_inner + 1), step_losses)
        tree.steps = settings.rate * STEPS[total.argmin(axis=0)]
        model.trees.append(tree)
    return model
