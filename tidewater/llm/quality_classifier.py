"""Quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms: each feature is cut into at most 64 bins once,
and splits are found from sums per bin.  A tree of fixed depth is stored flat,
with the children of node i at 2i+1 and 2i+2, so all rows of a batch walk down
together in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.text_statistics import COUNTS, text_statistics

#: At most this many labelled documents, those with the lowest hash of their id, train the trees.
TRAINING_ROWS = 50_000
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
RIDGE = 1.0
MIN_WEIGHT = 2.0


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Size of the text, and shares that do not depend on it."""
    c = {k: np.asarray(v, np.float64) for k, v in counts.items()}
    chars, words, lines = (np.maximum(c[k], 1) for k in ("n_chars", "n_words", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, words / lines, c["longest_word"] / chars,
        c["n_symbols"] / chars, c["n_upper"] / chars, c["n_digits"] / chars, c["n_punctuation"] / chars,
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_distinct_words"] / words,
        c["n_symbols"] / words,
    ])


@dataclass
class Trees:
    """``feature`` and ``limit`` of inner nodes and ``value`` of leaves, one row per tree."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> Trees:
    """Boost trees for the log loss. Without both labels, every score is the share of label 1, smoothed."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    model = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), np.int64), np.zeros((0, inner)),
                  np.zeros((0, leaves)))
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)])
    total = np.full(len(y), model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            cut = np.full(width, BINS)
            for f in range(x.shape[1]):
                at = (node - first) * BINS + binned[:, f]
                g = np.bincount(at, slope, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(at, weight, width * BINS).reshape(width, BINS).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + RIDGE) + (g_all - g) ** 2 / (h_all - h + RIDGE) - g_all**2 / (h_all + RIDGE)
                gain[(h < MIN_WEIGHT) | (h_all - h < MIN_WEIGHT)] = 0
                gain[:, len(edges[f]) :] = 0
                k = gain.argmax(1)
                better = gain[np.arange(width), k] > best
                best[better] = gain[better, k[better]]
                cut[better] = k[better]
                feature[first : first + width][better] = f
                limit[first : first + width][better] = edges[f][k[better]]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[own])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + RIDGE)
        total += value[leaf]
        model = Trees(model.base, np.vstack([model.feature, feature]), np.vstack([model.limit, limit]),
                      np.vstack([model.value, value]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", threshold: float = 0.3,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score each document by trees that learned from labelled documents outside ``held_out``.

    Returns one row per input row: the id, ``held_out``, ``score`` (probability
    of label 1) and ``predicted``.  A null or empty text is scored by its zero
    counts.  Null labels and labels without a document are ignored; of several
    labels of a document the lowest counts.  Without labels all scores are 0.5.
    """
    statistics = stage(
        text_statistics(docs, id_col, text_col).withColumn("held_out", F.coalesce(held_out, F.lit(False))),
        "text-statistics")
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("labelled")).agg(
        F.min(label_col).alias("label"))
    sample = (
        statistics.filter(~F.col("held_out")).join(known, F.col(id_col) == F.col("labelled"))
        .orderBy(F.xxhash64(id_col), *COUNTS).limit(training_rows).select("label", *COUNTS).toPandas())
    model = train(features({c: sample[c] for c in COUNTS}), sample["label"].to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(features({c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), batch.column("held_out"), pa.array(scores),
                 pa.array((scores >= threshold).astype(np.int32))],
                [id_col, "held_out", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return statistics.mapInArrow(score, f"`{id_col}` {kind}, held_out boolean, score double, predicted int")
