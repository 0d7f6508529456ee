"""A quality classifier of lookup tables: an additive model with pairwise terms.

Every measure of a text is cut into bins. Boosting visits the measures in
turn, round after round, and each time adds a small step from a shallow tree on
that measure alone to the measure's table of scores. Then the pairs of measures
that still explain most of the error get tables of their own in the same way.
The log-odds of a text are the sum of its bins' entries, so each measure's part
in a score can be read off its table.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .measures import SHARES, with_measures

FEATURES = ["n_words", *SHARES]
BINS, PAIR_BINS, PAIRS = 32, 6, 3
ROUNDS, RATE, LEAF_WEIGHT = 120, 0.2, 1.0
#: Labelled texts the model learns from at most; a model of so few numbers gains nothing from more.
TRAINING_TEXTS = 20_000


def tree_step(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Newton steps of a tree of that depth over the bins along the first axis."""
    total = gradient.sum(axis=0) / (weight.sum(axis=0) + LEAF_WEIGHT)
    if not depth or len(gradient) < 2:
        return np.broadcast_to(total, gradient.shape)
    g, w = np.cumsum(gradient, axis=0), np.cumsum(weight, axis=0)
    right_g, right_w = g[-1] - g, w[-1] - w
    gain = (g**2 / (w + LEAF_WEIGHT) + right_g**2 / (right_w + LEAF_WEIGHT))[:-1]
    cut = int(gain.reshape(len(gain), -1).sum(axis=1).argmax()) + 1
    return np.concatenate([tree_step(gradient[:cut], weight[:cut], depth - 1), tree_step(gradient[cut:], weight[cut:], depth - 1)])


class QualityModel(NamedTuple):
    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of feature values."""
        odds = np.full(len(features), self.start)
        for column, edges, table in zip(features.T, self.edges, self.tables, strict=True):
            odds += table[np.searchsorted(edges, column, side="right")]
        for (a, b), table in self.pairs.items():
            odds += table[tuple(np.searchsorted(self.pair_edges[f], features[:, f], side="right") for f in (a, b))]
        return 1 / (1 + np.exp(-odds))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    """Edges between bins of about equally many rows; the smallest value has a bin of its own."""
    quantiles = np.quantile(column, np.linspace(0, 1, bins)[1:-1])
    return np.unique(np.append(quantiles, np.nextafter(column.min(), np.inf)))


def fit_model(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the tables; without rows of both labels every score is the labels' share
    (a half without any rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        none = [np.zeros(0)] * features.shape[1]
        return QualityModel(start, none, [np.zeros(1)] * features.shape[1], none, {})
    columns = range(features.shape[1])
    edges, pair_edges = ([_cuts(features[:, f], n) for f in columns] for n in (BINS, PAIR_BINS))
    bins, coarse = ([np.searchsorted(e[f], features[:, f], side="right") for f in columns] for e in (edges, pair_edges))
    odds = np.full(len(labels), start)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    tables = [np.zeros(len(e) + 1) for e in edges]
    for _ in range(ROUNDS):
        for f in columns:
            step = RATE * tree_step(*sums(bins[f], len(tables[f])))
            tables[f] += step
            odds += step[bins[f]]

    def cells(pair: tuple[int, int]) -> tuple[np.ndarray, tuple[int, int]]:
        shape = tuple(len(pair_edges[f]) + 1 for f in pair)
        return coarse[pair[0]] * shape[1] + coarse[pair[1]], shape

    def left_error(pair: tuple[int, int]) -> float:
        place, (rows, width) = cells(pair)
        gradient, weight = sums(place, rows * width)
        return float((gradient**2 / (weight + LEAF_WEIGHT)).sum())

    pairs = {}
    for pair in sorted(combinations(columns, 2), key=left_error)[-PAIRS:]:
        pairs[pair] = np.zeros(cells(pair)[1])
    for _ in range(ROUNDS // 4):
        for pair, table in pairs.items():
            place, shape = cells(pair)
            gradient, weight = (x.reshape(shape) for x in sums(place, table.size))
            step = RATE * tree_step(gradient, weight, depth=1)
            table += step
            odds += step.ravel()[place]
    return QualityModel(start, edges, tables, pair_edges, pairs)


def _features(measures: str = "measures") -> list[Column]:
    return [F.col(measures)[name].cast("double").alias(name) for name in FEATURES]


def learn_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> QualityModel:
    """Fit a model on the texts of ``docs`` that ``labels`` (``key`` and ``label``) covers.

    Rows with a null label are left out, and equal texts count once. At most
    ``TRAINING_TEXTS`` texts are used, those with the smallest hashes. They are chosen by hash
    and key alone, so no text but theirs is moved or measured.
    """
    known = labels.select(key, F.col(label).cast("double").alias("_label")).filter("_label is not null")
    hashes = docs.select(key, F.xxhash64(text).alias("_hash")).join(known, key)
    distinct = hashes.groupBy("_hash").agg(F.min(F.struct(key, "_label")).alias("_first"))
    chosen = distinct.orderBy("_hash").limit(TRAINING_TEXTS).select("_hash", f"_first.{key}", "_first._label")
    texts = docs.select(key, text, F.xxhash64(text).alias("_hash")).join(F.broadcast(chosen), [key, "_hash"])
    rows = with_measures(texts.dropDuplicates(["_hash"]), text).select("_label", *_features()).orderBy("_label", *FEATURES).toPandas()
    return fit_model(rows[FEATURES].to_numpy(float), rows["_label"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, to every row.

    Null and empty texts are scored like any other, by measures of 0. A column
    named ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack(columns)))

    measured = with_measures(docs.drop("score"), text)
    return measured.withColumn("score", score(*_features())).drop("measures")
