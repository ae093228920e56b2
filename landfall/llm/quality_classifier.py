"""Quality scores learned from trusted pages and unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import text_stats
from landfall.llm.training import calibration, descend, labelled_sample, one_per_id, sampled, sigmoid

FOLDS, HELD_FOLD = 3, 1
TRUSTED_ROWS = 4000
UNLABELLED_ROWS = 4000
MAX_TRAINING_CHARS = 50_000
KEEP_SCORE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A linear score of standardised text shape, and its calibration."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    bias: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.center) / self.scale) @ self.weights[:-1] + self.weights[-1]

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.raw(features) + self.bias)


def features_of(texts: pd.Series) -> np.ndarray:
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8")
        rows.append(text_stats.shape_features(data, data.split()))
    return np.stack(rows) if rows else np.zeros((0, 264), np.float32)


def _collected(texts: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Features (computed by the tasks) and labels of a bounded sample."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [f.tobytes() for f in features_of(batch["text"])], "label": batch["label"]})

    rows = texts.selectExpr("text", f"{label} AS label").mapInPandas(run, "features binary, label int").toPandas()
    if rows.empty:
        return np.zeros((0, 264), np.float32), np.zeros(0)
    return np.stack([np.frombuffer(f, np.float32) for f in rows["features"]]), rows["label"].to_numpy(float)


def pu_weights(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> np.ndarray:
    """Minimise the non-negative unbiased risk of a linear score.

    The risk of calling good text bad comes from the trusted rows, weighted by
    the class prior; that of calling bad text good comes from the unlabelled
    rows less the part the good ones among them explain.  Where that
    difference turns negative the fit is overfitting, and the step goes
    against it.
    """
    both = np.concatenate([trusted, unlabelled])
    n, m = len(trusted), len(unlabelled)

    def gradient(scores: np.ndarray) -> np.ndarray:
        chance = sigmoid(scores)
        bad_risk = np.logaddexp(0, scores[n:]).mean() - prior * np.logaddexp(0, scores[:n]).mean()
        good, rest, whole = prior * (chance[:n] - 1) / n, prior * chance[:n] / n, chance[n:] / m
        return np.concatenate([good - rest, whole] if bad_risk >= 0 else [rest, -whole])

    return descend(both, gradient, steps)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on rows outside the held-out fold (see ``labelled_sample``).

    Trusted positives are documents of quality 1; the unlabelled rows are a
    hash sample of all documents with no label looked at.  The class prior is
    the share of good documents among the labelled ones, which also calibrate
    the score.  Without any trusted or unlabelled rows every text scores the
    prior, a half if nothing is labelled.
    """
    sample, prior = labelled_sample(docs, labels, "quality", FOLDS, HELD_FOLD, TRUSTED_ROWS, MAX_TRAINING_CHARS)
    known, label = _collected(sample, "label")
    web = sampled(docs.where("doc_id IS NOT NULL"), UNLABELLED_ROWS / max(1, docs.count()), 2)
    unlabelled, _ = _collected(one_per_id(web.where(F.length("text") <= MAX_TRAINING_CHARS), "doc_id", "text"), "0")
    trusted = known[label == 1]
    if not len(trusted) or not len(unlabelled):
        share = min(max(prior, 0.001), 0.999)
        zero = np.zeros(264, np.float32)
        return QualityModel(zero, zero + 1, np.zeros(265, np.float32), 0.0, float(np.log(share / (1 - share))))
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + np.float32(1e-3)
    weights = pu_weights((trusted - center) / scale, (unlabelled - center) / scale, prior)
    model = QualityModel(center, scale, weights, 1.0, 0.0)
    return QualityModel(center, scale, weights, *calibration(model.raw(known), label))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Chance (0 to 1) that a text is good; a NULL text scores as an empty one."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(features_of(texts)), dtype=float)

    return F.pandas_udf(score, "double").asNondeterministic()(text)
