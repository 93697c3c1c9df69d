"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, use: Column, most: int
) -> DataFrame:
    """``key, text, label`` of at most ``most`` labelled documents.

    ``use`` is a condition on the labels' rows.  Rows with a null key or label
    are left out.  The sample is drawn by a hash of the key, so reruns agree,
    and only its keys (bounded by ``most``) are broadcast."""
    chosen = (
        labels.where(use & labels[key].isNotNull() & labels[label].isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key", "_label")
        .limit(most)
    )
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return texts.join(F.broadcast(chosen), "_key")


class Adam:
    """Adam steps on a dictionary of parameter arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradient: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradient.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
