"""A quality classifier whose every decision can be read from tables.

The model is a generalised additive model with pairwise interactions. Each
feature has a table with one score per bin, and so has each chosen pair of
features; a document's score is the sum of its entries. The tables are learnt by
boosting in cycles: one small tree per feature and round, on that feature alone,
then the same for the pairs on what is left.

Features come from the measurements of the quality rules; a document's language,
source or id is never one.

Defined cases: a null text counts as empty and gets a score; without labels, or
with labels of one kind, all scores are that share; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.llm.quality_rules import measure
from shopledger.llm.texts import free_name, whole_text

# The model is fitted on this many labelled documents at most, those with the smallest hash of their id.
FIT_ROWS = 50_000

FEATURES = {
    "log_words": lambda m: F.log1p(m["n_words"]),
    "word_length": lambda m: m["word_chars"] / F.greatest(m["n_words"], F.lit(1)),
    "symbols": lambda m: m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)),
    "repeated_lines": lambda m: m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    "repeated_words": lambda m: m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)),
    "capitals": lambda m: m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
    "line_length": lambda m: m["n_words"] / F.greatest(m["n_lines"], F.lit(1)),
    "letter_words": lambda m: m["n_letter_words"] / F.greatest(m["n_words"], F.lit(1)),
    "common_words": lambda m: m["n_common_words"] / F.greatest(m["n_words"], F.lit(1)),
}


def _cuts(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, int]:
    """Gain and place of the best cut of one row of bins."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    gain = g**2 / (w + smooth) + (total_g - g) ** 2 / (total_w - w + smooth) - total_g**2 / (total_w + smooth)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def small_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2, smooth: float = 5.0) -> np.ndarray:
    """Scores per bin from a tree of ``depth`` cuts, over one row of bins or a grid of them."""
    cuts = [(*_cuts(gradient.sum(axis=other), weight.sum(axis=other), smooth), axis)
            for axis in range(gradient.ndim) for other in [tuple(a for a in range(gradient.ndim) if a != axis)]]
    gain, at, axis = max(cuts)
    if not depth or gain <= 0:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + smooth))
    return np.concatenate([small_tree(g, w, depth - 1, smooth) for g, w in zip(
        np.split(gradient, [at], axis), np.split(weight, [at], axis))], axis)


@dataclass
class Additive:
    """Bin edges per feature, and one table of scores per feature and per pair."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)])

    def scores(self, bins: np.ndarray) -> np.ndarray:
        return self.base + sum((t[tuple(bins[list(k)])] for k, t in self.tables.items()), np.zeros(bins.shape[1]))

    def predict(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.scores(self.bins(values))))


def fit(values: np.ndarray, labels: np.ndarray, n_bins: int = 32, rounds: int = 150, rate: float = 0.1,
        n_pairs: int = 5) -> Additive:
    """Learn the tables of all features, then those of the ``n_pairs`` pairs that explain most of what is left."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(v) else np.array([]) for v in values.T]
    model = Additive(edges)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(values)
    score = np.full(len(labels), model.base)

    def histograms(key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        shape = tuple(len(edges[i]) + 1 for i in key)
        flat = np.ravel_multi_index(tuple(bins[list(key)]), shape)
        p = 1 / (1 + np.exp(-score))
        return tuple(np.bincount(flat, x, int(np.prod(shape))).reshape(shape) for x in (labels - p, p * (1 - p)))

    def boost(keys: list[tuple[int, ...]], depth: int) -> None:
        for key in keys:
            model.tables[key] = np.zeros(tuple(len(edges[i]) + 1 for i in key))
        for _ in range(rounds):
            for key in keys:
                step = rate * small_tree(*histograms(key), depth)
                model.tables[key] += step
                score[:] += step[tuple(bins[list(key)])]

    def gain(key: tuple[int, ...]) -> float:
        gradient, weight = histograms(key)
        return float((small_tree(gradient, weight) * gradient).sum())

    boost([(i,) for i in range(len(edges))], 2)
    boost(sorted(combinations(range(len(edges)), 2), key=gain, reverse=True)[:n_pairs], 2)
    return model


def add_features(docs: DataFrame, column: str = "features", text: str = "text") -> DataFrame:
    """Add ``column``, an array of the features' values, as the last column; a name that is taken gets underscores behind it."""
    m, column = free_name(docs, "measures"), free_name(docs, column)
    measured = docs.withColumn(m, measure(whole_text(text)))
    return measured.withColumn(column, F.array(*[f(F.col(m)).cast("double") for f in FEATURES.values()])).drop(m)


def fit_on(labelled: DataFrame, id_col: str, features: str = "features", label: str = "quality", rows: int = FIT_ROWS) -> Additive:
    """Fit on at most ``rows`` labelled rows; null labels are left out."""
    chosen = labelled.where(F.col(label).isNotNull()).select(features, label, F.xxhash64(id_col).alias("h"))
    sample = chosen.orderBy("h").limit(rows).collect()
    values = np.array([r[0] for r in sample], "f8").reshape(-1, len(FEATURES))
    return fit(values, np.array([r[1] for r in sample], "f8"))


def add_score(featured: DataFrame, model: Additive, column: str = "score", features: str = "features") -> DataFrame:
    """Add ``column``, the probability of a good document, from 0 to 1; a name that is taken gets underscores behind it."""
    at, column = featured.columns.index(features), free_name(featured, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.predict(values))], [*batch.schema.names, column])
    return featured.mapInArrow(run, T.StructType([*featured.schema.fields, T.StructField(column, T.DoubleType())]))
