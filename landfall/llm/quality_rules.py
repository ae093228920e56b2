"""Rule counts of each text and a trained verdict against fixed thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import text_stats
from landfall.llm.training import calibration, labelled_sample, logistic, sigmoid

FOLDS, HELD_FOLD = 3, 1
TRAINING_ROWS = 3000
MAX_TRAINING_CHARS = 50_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
KEEP_SCORE = 0.5
RULES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, score double, kept boolean"
)


@dataclass(frozen=True)
class RuleModel:
    """Logistic regression over hashed n-grams, with its calibration."""

    weights: np.ndarray
    slope: float
    bias: float

    def score(self, features: np.ndarray) -> float:
        return float(sigmoid(self.slope * (features @ self.weights[:-1] + self.weights[-1]) + self.bias))


def _features(data: bytes) -> np.ndarray:
    return text_stats.ngram_features(data, text_stats.word_hashes(data.split()))


def train_rule_model(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit on a bounded sample of rows labelled for quality.

    Three quarters of the sample fit the n-gram weights, the rest calibrate
    them.  Without labels of both classes every text scores the share of good
    ones, a half if nothing is labelled.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_features(text.encode("utf-8")).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"features": rows, "label": batch["label"], "doc_id": batch["doc_id"]})

    sample, _ = labelled_sample(docs, labels, "quality", FOLDS, HELD_FOLD, TRAINING_ROWS, MAX_TRAINING_CHARS)
    rows = sample.mapInPandas(run, "features binary, label int, doc_id bigint").toPandas().sort_values("doc_id")
    label = rows["label"].to_numpy(float)
    size = 2 << text_stats.HASH_BITS
    fit = np.arange(len(rows)) % 4 != 3
    if len(rows) < 8 or len(set(label[fit])) < 2:
        return RuleModel(np.zeros(size + 1, np.float32), *calibration(np.zeros(len(rows)), label))
    features = np.stack([np.frombuffer(f, np.float32) for f in rows["features"]])
    weights = logistic(features[fit], label[fit], steps=150, rate=0.1)
    raw = features[~fit] @ weights[:-1] + weights[-1]
    return RuleModel(weights, *calibration(raw, label[~fit]))


def quality_rules(model: RuleModel, text: Column) -> Column:
    """A struct of rule counts, calibrated score and verdict for a text.

    ``n_words`` counts words, ``word_chars`` their code points, ``n_symbols``
    characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an
    earlier one and ``n_repeat_words`` words in five-word windows found twice
    or more.  ``base_failed`` marks texts under ten words or repeating over a
    fifth of them; ``kept`` asks for a good score besides.  A NULL text counts
    as empty, and each row is judged on its own.
    """

    def judge(text: str | None) -> tuple:
        text = text or ""
        data = text.encode("utf-8")
        words = data.split()
        hashes = text_stats.word_hashes(words)
        repeated = text_stats.repeated_window_words(words, hashes)
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
        score = model.score(text_stats.ngram_features(data, hashes))
        return (
            len(words), text_stats.word_chars(text, data), text_stats.symbol_count(data),
            text_stats.repeated_lines(data), repeated, failed, score, not failed and score >= KEEP_SCORE,
        )

    names = [field.split()[0] for field in RULES.split(", ")]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(text) for text in texts], columns=names)

    return F.pandas_udf(run, RULES).asNondeterministic()(text)
