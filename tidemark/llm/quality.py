"""Quality scores from gradient-boosted trees over statistics of each document.

The trees are grown on histograms: every statistic is cut into a few dozen bins,
and a split is chosen from the summed gradients of the bins. A fitted model is
three flat arrays with a complete binary tree per row, so numpy sends whole
batches of documents down each tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import SAMPLE, held_out, labelled_texts
from tidemark.llm.tables import read_corpus_table
from tidemark.workspace import ship_package

GOOD_FROM = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_SENTENCE = np.isin(_BYTES, list(b".,;:?'"))
_SIGN = (_BYTES < 128) & ~(_UPPER | _LOWER | _DIGIT | _SPACE | _SENTENCE)


def text_statistics(text: bytes) -> list[float]:
    """Length, character classes, words and repetition of one UTF-8 text; zeros for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * 12
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = len(text), len(words)
    letters = max(1, int(counts[_LOWER].sum() + counts[_UPPER].sum()))
    lines = [x for x in text.split(b"\n") if x]
    return [
        float(np.log1p(n)),
        size / n,
        counts[_UPPER].sum() / letters,
        counts[_DIGIT].sum() / size,
        counts[_SIGN].sum() / n,
        counts[_SENTENCE].sum() / n,
        counts[33] / n,
        counts[124] / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)),
    ]


def batch_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; NULL counts as empty."""
    rows = [text_statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    return np.array(rows, float).reshape(-1, 12)


@dataclass
class BoostedTrees:
    """Trees of one depth as arrays (tree, node); the children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), int)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 48, rate: float = 0.15, least: float = 2.0
) -> BoostedTrees:
    """Boosted trees for labels 0 and 1 with logistic loss.

    ``least`` is the smallest summed curvature in a leaf. With labels of one kind
    only, every score is close to that label.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if not len(y) or y.min() == y.max():
        return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    total = np.full(len(y), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            split = np.full(width, bins)
            for f, (column, edge) in enumerate(zip(binned, edges, strict=True)):
                if not len(edge):
                    continue
                slot = (node - first) * (bins + 1) + column
                g = np.bincount(slot, gradient, width * (bins + 1)).reshape(width, -1).cumsum(1)
                h = np.bincount(slot, curvature, width * (bins + 1)).reshape(width, -1).cumsum(1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(h < least) | (h[:, -1:] - h < least)] = 0
                gain = gain[:, : len(edge)]
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                split[better] = at[better]
                feature[first : first + width][better] = f
                threshold[first : first + width][better] = edge[at[better]]
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(y))] > split[node - first])
        place = node - inner
        value = rate * np.bincount(place, gradient, inner + 1) / (np.bincount(place, curvature, inner + 1) + 1)
        total += value[place]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(value)
    return BoostedTrees(base, np.array(features), np.array(thresholds), np.array(leaves))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Fit the trees on at most ``sample`` labelled documents outside the held-out fifth.

    The statistics are computed on the executors; the driver gets a dozen numbers
    for each sampled document.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch_statistics(batch.column(0))
            rows = pa.array(x.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], names=["x", "label"])

    ship_package(docs.sparkSession)
    texts = labelled_texts(docs, labels, "quality", sample)
    rows = sorted(texts.mapInArrow(measure, "x array<double>, label int").collect())
    return fit_trees(np.array([r.x for r in rows], float).reshape(-1, 12), np.array([r.label for r in rows], float))


def quality(text: Column, trees: BoostedTrees) -> Column:
    """Score of each text from 0 to 1; NULL scores as an empty text."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(trees.score(batch_statistics(batch)), pa.float64())

    return score(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; the held-out fifth shows how well the scores carry over."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    trees = learn_quality(docs, read_corpus_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
