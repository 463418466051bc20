"""Bounded samples of labelled documents, and probabilities from raw scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climawatch.llm.batches import in_small_batches


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Text and label (0 or 1) of at most ``rows`` labelled documents, an even sample of all.

    ``labels`` holds the rows that may be learned from. Null labels are left out. Only the
    chosen ids are sent to every task, never more than ``rows``.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return in_small_batches(documents).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method.

    Labels are smoothed by their counts, so that separable classes give finite weights.
    """
    n1, n0 = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(50):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - target) + penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)), gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w
