"""Toxic spans tagged by a linear-chain conditional random field.

Token labels come from document labels: a word form that occurs almost only in
toxic documents, in too many of them for chance, marks its tokens as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.storage import stored
from landfall.llm.token_counts import text_slices
from landfall.llm.training import calibration, labelled_sample, sigmoid

FOLDS, HELD_FOLD = 4, 2
TRAINING_ROWS = 8000
MAX_TRAINING_CHARS = 10_000
CRF_DOCUMENTS = 600
MAX_CRF_CHARS = 3000
REJECT_SCORE = 0.3
MIN_EVIDENCE = 12.0
MIN_TOXIC_DOCUMENTS = 4
MIN_TOXIC_SHARE = 0.9
SPAN_CHANCE = 0.5
# Smaller chances are left out of a score: in a long clean text they add up to a toxic word.
MIN_CHANCE = 0.05
FEATURE_BITS = 18
# Texts tagged at once; a longer text stands alone.
BATCH_CHARS = 2_000_000
SCORES = "score double, span_starts array<int>, span_ends array<int>"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_forms(word: str) -> list[str]:
    """The word's letters in lower case, and its beginnings of 4 to 8 letters."""
    letters = _NOT_LETTERS.sub("", word.lower())
    return [letters, *(letters[:n] + "-" for n in range(4, 9) if len(letters) > n)] if letters else []


def toxic_forms(sample: DataFrame) -> list[str]:
    """Word forms that give toxic documents away, counted by Spark.

    The evidence is the log-likelihood ratio of the form's toxic share against
    that of all documents.  Near copies count once, by a sketch of their words.
    """

    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                words = text.split()
                pairs = map(" ".join, zip(words, words[1:], words[2:]))
                sketch = min((crc32(p.encode()) for p in pairs), default=crc32(text.encode()))
                rows.append((sketch, label, sorted({f for w in set(words) for f in word_forms(w)})))
            yield pd.DataFrame(rows, columns=["sketch", "label", "forms"])

    docs = sample.select("text", "label").mapInPandas(forms, "sketch bigint, label int, forms array<string>")
    docs = stored(docs.dropDuplicates(["sketch", "label"]))
    found: list[str] = []
    while True:
        told = F.arrays_overlap("forms", F.lit(found).cast("array<string>")) & (F.col("label") == 1)
        left = docs.where(~told)
        total = left.agg(F.avg("label")).first()[0] or 0.0
        if not 0 < total < 1:
            return found
        counts = left.selectExpr("explode(forms) AS form", "label").groupBy("form").agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
        )
        evidence = (
            f"toxic * ln(toxic / ((toxic + clean) * {total})) "
            f"+ if(clean > 0, clean * ln(clean / ((toxic + clean) * {1 - total})), 0)"
        )
        new = counts.where(
            f"toxic >= {MIN_TOXIC_DOCUMENTS} AND toxic >= {MIN_TOXIC_SHARE} * (toxic + clean) AND {evidence} >= {MIN_EVIDENCE}"
        )
        forms_found = [row["form"] for row in new.select("form").collect()]
        if not forms_found:
            return found
        found = sorted({*found, *forms_found})


class Chains:
    """Words of many texts laid out by position, longest text first.

    One step along the chain is then one operation on all texts that reach it.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        ranked = lengths[self.order]
        steps = int(ranked[0]) if len(ranked) else 0
        self.active = len(ranked) - np.searchsorted(ranked[::-1], np.arange(steps), side="right")
        self.begin = np.concatenate([[0], np.cumsum(self.active)]).astype(np.int64)
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        starts = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
        self.index = self.begin[place] + np.repeat(rank, lengths)

    def marginals(self, emission: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each word is toxic, and expected moves between labels.

        ``emission`` holds a word's log-odds and ``moves`` the 2 x 2 log
        weights from label to label.  Forward and backward messages are kept
        as probabilities, so texts of any length stay in range.
        """
        odds = np.empty(len(emission))
        odds[self.index] = np.exp(np.clip(emission, -30, 30))
        w = np.exp(moves)
        forward, backward = np.empty(len(odds)), np.full(len(odds), 0.5)
        steps = len(self.active)
        for t in range(steps):
            low, high = self.begin[t], self.begin[t + 1]
            if t:
                one = forward[self.begin[t - 1] : self.begin[t - 1] + high - low]
                toxic = odds[low:high] * (w[0, 1] + one * (w[1, 1] - w[0, 1]))
                clean = w[0, 0] + one * (w[1, 0] - w[0, 0])
                forward[low:high] = toxic / (toxic + clean)
            else:
                forward[low:high] = odds[low:high] / (1 + odds[low:high])
        for t in range(steps - 2, -1, -1):
            low, n = self.begin[t], self.active[t + 1]
            later = slice(self.begin[t + 1], self.begin[t + 2])
            toxic, clean = odds[later] * backward[later], 1 - backward[later]
            one, zero = w[1, 1] * toxic + w[1, 0] * clean, w[0, 1] * toxic + w[0, 0] * clean
            backward[low : low + n] = one / (one + zero)
        toxic, clean = forward * backward, (1 - forward) * (1 - backward)
        chance = toxic / (toxic + clean)
        expected = np.zeros((2, 2))
        for t in range(steps - 1):
            low, later = self.begin[t], slice(self.begin[t + 1], self.begin[t + 2])
            f, e, b = forward[low : low + self.active[t + 1]], odds[later], backward[later]
            pairs = np.array([[(1 - f) * w[0, 0] * (1 - b), (1 - f) * w[0, 1] * e * b], [f * w[1, 0] * (1 - b), f * w[1, 1] * e * b]])
            expected += (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)
        return chance[self.index], expected


def _feature_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed forms of each word, flat, and the word each belongs to."""
    forms = [word_forms(word) for word in words]
    flat = np.fromiter((crc32(f.encode()) >> (32 - FEATURE_BITS) for fs in forms for f in fs), np.int64)
    return flat, np.repeat(np.arange(len(words)), np.fromiter(map(len, forms), np.int64, len(words)))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of hashed word forms, of label moves, and the calibration."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    slope: float
    intercept: float

    def emissions(self, words: list[str]) -> np.ndarray:
        flat, owner = _feature_table(words)
        return self.bias + np.bincount(owner, self.weights[flat], len(words))

    def evidence(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log of the expected number of toxic words of each text, of those with ``MIN_CHANCE``."""
        ends = np.concatenate([[0], np.cumsum(np.where(chances >= MIN_CHANCE, chances, 0))])
        stops = np.cumsum(lengths)
        return np.log(np.maximum(ends[stops] - ends[stops - lengths], 0) + 0.01)


def fit_chain(texts: list[str], toxic: list[bool], forms: set[str], steps: int = 40) -> ToxicityModel:
    """Maximise the likelihood of the token labels; calibration is left open."""
    split = [_WORD.findall(text) for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    known = {w: i for i, w in enumerate(sorted({w for words in split for w in words}))}
    word = np.fromiter((known[w] for words in split for w in words), np.int64)
    flat, owner = _feature_table(list(known))
    marked = np.fromiter((not forms.isdisjoint(word_forms(w)) for w in known), bool, len(known))
    label = marked[word] & np.repeat(np.array(toxic, bool), lengths)
    chains = Chains(lengths)
    inside = np.ones(len(word), bool)
    inside[np.cumsum(lengths)[lengths > 0] - 1] = False
    first = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[first].astype(int), label[first + 1].astype(int)), 1)

    size = 1 << FEATURE_BITS
    theta, mean, square = np.zeros(size + 5), np.zeros(size + 5), np.zeros(size + 5)
    theta[size] = -3.0
    for step in range(1, steps + 1):
        emission = theta[size] + np.bincount(owner, theta[flat], len(known))
        chance, expected = chains.marginals(emission[word], theta[size + 1 :].reshape(2, 2))
        by_word = np.bincount(word, chance - label, len(known))
        slope = np.concatenate([np.bincount(flat, by_word[owner], size), [by_word.sum()], (expected - seen).ravel()])
        slope = slope / max(1, label.sum()) + 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(theta[:size].astype(np.float32), float(theta[size]), theta[size + 1 :].reshape(2, 2), 1.0, 0.0)


def _log_odds(share: float) -> float:
    share = min(max(float(share), 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of rows outside the held-out fold.

    Where no word form gives toxic documents away (no labels, or one class),
    no word is tagged and every text scores 0.05.
    """
    sample, toxic_share = labelled_sample(docs, labels, "toxic", FOLDS, HELD_FOLD, TRAINING_ROWS, MAX_TRAINING_CHARS)
    forms = set(toxic_forms(sample))
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    short = sample.where(F.length("text") <= MAX_CRF_CHARS)
    rows = short.withColumn("turn", turn).where(F.col("turn") <= CRF_DOCUMENTS).toPandas() if forms else None
    if rows is None or rows.empty:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -20.0, np.zeros((2, 2)), 0.0, _log_odds(0.05))
    texts, label = rows["text"].tolist(), rows["label"].to_numpy()
    model = fit_chain(texts, (label == 1).tolist(), forms)
    chances, lengths = tag_words(model, texts)
    slope, intercept = calibration(model.evidence(chances, lengths), label.astype(float))
    # The chain saw the classes in other numbers than the labels have them.
    shift = _log_odds(toxic_share) - _log_odds(label.mean())
    return ToxicityModel(model.weights, model.bias, model.moves, slope, intercept + shift)


def tag_words(model: ToxicityModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each word of the texts to be toxic, and words per text."""
    split = [text.encode("utf-8").split() for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    words = list(set().union(*split))
    known = dict(zip(words, model.emissions([w.decode("utf-8") for w in words]).tolist()))
    emission = np.fromiter((known[w] for ws in split for w in ws), float, int(lengths.sum()))
    return Chains(lengths).marginals(emission, model.moves)[0], lengths


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A struct of a text's toxicity score and its offending spans.

    The score (0 to 1) rises with the expected number of toxic words.  Spans
    are the words more likely toxic than not, as code point offsets (end
    exclusive).  Texts of any length are tagged whole; repeated rows get equal
    results and an empty table none.  A NULL text counts as empty, which has no spans.
    """

    def spans(text: str, chances: np.ndarray) -> tuple[list[int], list[int]]:
        toxic = np.flatnonzero(chances >= SPAN_CHANCE)
        if not len(toxic):
            return [], []
        wanted = set(toxic.tolist())
        found = [m.span() for i, m in enumerate(_WORD.finditer(text)) if i in wanted]
        return [a for a, _ in found], [b for _, b in found]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in (part for batch in batches for part in text_slices((text or "" for text in batch), BATCH_CHARS)):
            chances, lengths = tag_words(model, texts)
            score = sigmoid(model.slope * model.evidence(chances, lengths) + model.intercept)
            parts = np.split(chances, np.cumsum(lengths)[:-1])
            found = [spans(text, part) for text, part in zip(texts, parts)]
            yield pd.DataFrame({"score": score, "span_starts": [s for s, _ in found], "span_ends": [e for _, e in found]})

    return F.pandas_udf(run, SCORES).asNondeterministic()(text)
