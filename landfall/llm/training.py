"""Bounded training samples from labelled documents, and small linear fits.

Models are fitted on the driver from samples whose size is a parameter; only
scoring runs over whole tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import bound_batches

_STEPS = 1 << 30


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sampled(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """A share of ``rows`` picked by a hash of ``doc_id``, the same every time."""
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_STEPS)) < int(min(1.0, share) * _STEPS))


def one_per_id(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The least ``value`` of each ``key``, so that a repeated id cannot swell a sample."""
    return rows.groupBy(key).agg(F.min(value).alias(value))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, target: str, folds: int, held_fold: int, rows: int, max_chars: int
) -> tuple[DataFrame, float]:
    """About ``rows`` labelled texts with their ``label``, and the share of ones.

    Labels are read only outside the held-out fold; NULL and other values than
    0 and 1 are no labels, and a document labelled both ways counts as 1.
    Texts over ``max_chars`` take no part in training, and of rows that share
    a ``doc_id`` one does.
    """
    bound_batches(docs.sparkSession)
    known = (
        labels.where(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_fold))
        .groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
    )
    count, ones = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    picked = sampled(known, rows / max(1, count), 1)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    # At most about ``rows`` ids: small enough to broadcast whatever the input.
    picked = F.broadcast(picked)
    texts = one_per_id(texts.join(picked, "doc_id", "left_semi"), "doc_id", "text")
    return texts.join(picked, "doc_id"), ones / count if count else 0.5


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def descend(
    features: np.ndarray, gradient: Callable[[np.ndarray], np.ndarray], steps: int, rate: float = 0.05, l2: float = 1e-4
) -> np.ndarray:
    """Weights, then bias, of a linear score, by full-batch Adam.

    ``gradient`` gives the risk's derivative by each row's score.
    """
    weights = np.zeros(features.shape[1] + 1, np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        by_score = gradient(features @ weights[:-1] + weights[-1]).astype(np.float32)
        slope = np.append(by_score @ features + np.float32(l2) * weights[:-1], by_score.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def logistic(features: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.05, l2: float = 1e-4) -> np.ndarray:
    """Logistic regression; weights, then bias."""
    return descend(features, lambda s: (sigmoid(s) - labels) / len(labels), steps, rate, l2)


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities (Platt).

    Labels are smoothed by one row of either class, so that separable scores
    keep a finite slope; with one class the share of ones is all there is.
    """
    ones = labels.sum()
    if ones in (0, len(labels)):
        share = (ones + 1) / (len(labels) + 2)
        return 0.0, float(np.log(share / (1 - share)))
    center, scale = float(scores.mean()), float(scores.std() + 1e-6)
    smooth = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    slope, bias = logistic(((scores - center) / scale)[:, None].astype(np.float32), smooth, 400, 0.1, 0).tolist()
    return slope / scale, bias - slope * center / scale
