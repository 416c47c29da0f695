"""Quality classifier: gradient-boosted trees on histograms of document statistics.

The statistics of a bounded sample of labelled texts are cut into at most 64 bins.
Each tree is grown level by level to a fixed depth on the bins' sums of gradients, and
all trees are kept flat: one array of features, one of thresholds and one of leaf
values, so that a whole batch of rows walks down a tree with a few numpy look-ups.

NULL and empty texts have the statistics of a text without words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from courierlens.llm.common import map_texts, texts_of
from courierlens.llm.statistics import text_statistics

MAX_BINS = 64


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees: inner nodes in level order, then leaves from left to right."""

    base: float
    features: np.ndarray  # trees x (2**depth - 1)
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x 2**depth

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def features(texts: list[str | None]) -> np.ndarray:
    """Rates per word, line or character, and the size of each text."""
    found = np.array([text_statistics(text) for text in texts], float).reshape(-1, 10)
    words, chars, symbols, dup_lines, repeated, lines, distinct, upper, digits, marks = found.T
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack(
        [
            np.log1p(words), chars / some, symbols / some, dup_lines / np.maximum(lines, 1), repeated / some,
            words / np.maximum(lines, 1), distinct / some, upper / letters, digits / letters, marks / some,
        ]
    )


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, least: float = 5.0) -> FlatTrees:
    """Boost ``trees`` trees on the logistic loss; ``least`` is the least hessian sum of a child."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, MAX_BINS + 1)[1:-1])) for column in rows.T]
    bins = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    inner = 2**depth - 1
    all_features, all_thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    all_leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gain, split = np.zeros(width), [None] * width
            for feature, cuts in enumerate(edges):
                cell = (node - first) * MAX_BINS + bins[:, feature]
                g, h = (np.bincount(cell, w, width * MAX_BINS).reshape(width, -1).cumsum(axis=1) for w in (gradient, hessian))
                left, right = h, h[:, -1:] - h
                found = g**2 / (left + 1) + (g[:, -1:] - g) ** 2 / (right + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                found[(left < least) | (right < least)] = 0
                best = found[:, : len(cuts)].argmax(axis=1) if len(cuts) else np.zeros(width, int)
                for i in np.flatnonzero(found[np.arange(width), best] > gain + 1e-9) if len(cuts) else ():
                    gain[i], split[i] = found[i, best[i]], (feature, cuts[best[i]])
            for i, cut in enumerate(split):
                if cut:
                    all_features[tree, first + i], all_thresholds[tree, first + i] = cut
            node = 2 * node + 1 + (rows[np.arange(len(rows)), all_features[tree, node]] > all_thresholds[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, hessian))
        all_leaves[tree] = rate * g / (h + 1)
        total += all_leaves[tree][leaf]
    return FlatTrees(base, all_features, all_thresholds, all_leaves)


def fit_texts(texts: list[tuple[str | None, int]]) -> FlatTrees:
    """Fit on labelled texts (text, 1 if good); without any, every text scores one half."""
    if not texts:
        return FlatTrees(0.0, np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)))
    return fit(features([text for text, _ in texts]), np.array([label for _, label in texts], float))


def quality(docs: DataFrame, model: FlatTrees) -> DataFrame:
    """doc_id and a quality ``score`` from 0 to 1 for the whole text of every document."""
    return map_texts(texts_of(docs), "score double", lambda texts: [model.score(features(texts))])
