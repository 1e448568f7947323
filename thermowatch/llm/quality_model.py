"""Quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.batches import add_text_columns, mix, utf8
from thermowatch.llm.samples import labelled_sample
from thermowatch.llm.shingles import word_hashes

BINS = 64


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: sizes, shares of character classes, and repetition of words."""
    data, offsets = utf8(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    histogram = np.bincount(owner << 8 | data, minlength=n << 8).reshape(n, 256)
    size = np.maximum(histogram.sum(axis=1), 1)
    groups = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#*$%&|<>", b"!?", b".,;:",
              b"\n", b" ", b"@/\\_=+~^{}[]()\"'`-"]
    shares = [histogram[:, list(g)].sum(axis=1) / size for g in groups]
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(n), counts)
    repeats = np.bincount(text[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])], minlength=n)
    first = np.unique(words ^ mix(text), return_index=True)[1]
    distinct = np.bincount(text[first], minlength=n)
    some = np.maximum(counts, 1)
    return np.stack([np.log1p(size), np.log1p(counts), size / some, repeats / some, distinct / some,
                     histogram[:, 128:].sum(axis=1) / size, *shares], axis=1)


class BoostedTrees:
    """Trees of equal depth, each an array of split features, thresholds and leaf values."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
                 least_weight: float = 2.0, penalty: float = 1.0, weights: np.ndarray | None = None):
        """Boost the logistic loss of 0/1 labels; splits come from histograms of BINS bins per feature.

        A row counts as many times as ``weights`` says, once by default.
        """
        self.depth = depth
        weights = np.ones(len(labels)) if weights is None else weights
        mean = np.clip(np.average(labels, weights=weights) if len(labels) else 0.5, 0.01, 0.99)
        self.start = float(np.log(mean / (1 - mean)))
        self.features = np.zeros((0, 2 ** depth - 1), np.int64)
        self.thresholds, self.leaves = np.zeros((0, 2 ** depth - 1)), np.zeros((0, 2 ** depth))
        if len(labels) == 0:
            return
        edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        bins = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])], axis=1)
        margin = np.full(len(labels), self.start)
        features, thresholds, leaves = [], [], []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = weights * (labels - chance), weights * chance * (1 - chance)
            node = np.zeros(len(labels), np.int64)
            split_on, split_at = [], []
            for level in range(depth):
                for i in range(2 ** level):
                    feature, cut = self._split(bins, slope, curve, node == i, least_weight, penalty)
                    split_on.append(feature)
                    split_at.append(edges[cut, feature] if cut < BINS - 1 else np.inf)
                first = 2 ** level - 1
                at = first + node
                node = 2 * node + (rows[np.arange(len(rows)), np.array(split_on)[at]] > np.array(split_at)[at])
            total = [np.bincount(node, x, minlength=2 ** depth) for x in (slope, curve)]
            leaf = rate * total[0] / (total[1] + penalty)
            margin += leaf[node]
            features.append(split_on), thresholds.append(split_at), leaves.append(leaf)
        self.features, self.thresholds, self.leaves = np.array(features), np.array(thresholds), np.array(leaves)

    @staticmethod
    def _split(bins, slope, curve, inside, least_weight, penalty) -> tuple[int, int]:
        """Feature and bin edge with the highest gain; the edge BINS - 1 sends all rows left."""
        count = bins.shape[1]
        place = (bins[inside] + BINS * np.arange(count)).ravel()
        g, h = (np.bincount(place, np.repeat(x[inside], count), minlength=BINS * count).reshape(count, BINS)
                .cumsum(axis=1) for x in (slope, curve))
        rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
        gain = g ** 2 / (h + penalty) + rest_g ** 2 / (rest_h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty)
        gain[(h < least_weight) | (rest_h < least_weight)] = 0
        best = int(gain.argmax())
        return (best // BINS, best % BINS) if gain.flat[best] > 1e-9 else (0, BINS - 1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1: all rows walk down all trees together."""
        trees = np.arange(len(self.features))[None, :]
        node = np.zeros((len(rows), len(self.features)), np.int64)
        for _ in range(self.depth):
            value = rows[np.arange(len(rows))[:, None], self.features[trees, node]]
            node = 2 * node + 1 + (value > self.thresholds[trees, node])
        leaves = self.leaves[trees, node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-self.start - leaves.sum(axis=1)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 5000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> BoostedTrees:
    """Learn from up to ``per_label`` whole texts of each of the labels 0 and 1.

    All labels are counted, and the rows of a label that is cut to the limit
    weigh as much more as it was cut.  So scores follow the true share of each
    label and don't shift as the data grow.
    """
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    cut = {r[label_col]: max(1.0, r["count"] / per_label) for r in labels.groupBy(label_col).count().collect()}
    sample = labelled_sample(labels, per_label, id_col, label_col)
    rows = docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
    found = add_text_columns(rows, text_col, "statistics binary", lambda: lambda texts: [
        pa.array([s.tobytes() for s in statistics(texts)], pa.binary())])
    found = found.select(id_col, label_col, "statistics").orderBy(id_col).collect()
    data = np.frombuffer(b"".join(r["statistics"] for r in found)).reshape(len(found) or 1, -1)[:len(found)]
    weights = np.array([cut[r[label_col]] for r in found], float)
    return BoostedTrees(data, np.array([r[label_col] for r in found], float),
                        weights=weights * len(found) / max(1.0, weights.sum()))


def score_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``threshold`` on, else 0).

    Null texts are scored like empty ones.  Input columns with these names are replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        score = model.probabilities(statistics(texts))
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return add_text_columns(docs, text_col, "score double, predicted int", lambda: compute)
