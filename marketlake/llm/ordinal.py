"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

One weight per word is shared by all thresholds: the chance that a text's grade is above k is
sigmoid(score - threshold k). The output is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.decontamination import NORMALISED
from marketlake.llm.words import mix, word_edges, word_hashes

# Labelled texts that the model is fitted on at most.
SAMPLE_ROWS = 8000
# Words in fewer texts, or in a larger share of them, get no weight.
MIN_TEXTS = 5
MAX_SHARE = 0.3
SPARSITY = 0.0005
STEPS = 250
# Bytes of a word that count as its beginning.
BEGINNING = 5


def text_features(text: bytes | None) -> np.ndarray:
    """Hashes of what a text holds: its distinct words, without case and punctuation, and the
    beginnings that one, two or four of its words share."""
    text = (text or b"").translate(NORMALISED)
    starts, ends = edges = word_edges(np.frombuffer(text, np.uint8))
    beginnings, times = np.unique(word_hashes(text, (starts, np.minimum(ends, starts + BEGINNING))), return_counts=True)
    shared = [mix(beginnings[times >= least] + np.uint64(least)) for least in (1, 2, 4)]
    return np.concatenate([np.unique(word_hashes(text, edges)), *shared]).view(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def features_of(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(text.as_py()) for text in texts], pa.list_(pa.int64()))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


@dataclass
class OrdinalModel:
    words: np.ndarray  # sorted hashes of the words that have a weight
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, words: np.ndarray) -> float:
        """Expected grade of a text with these distinct words."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1) if len(self.words) else []
        score = self.weights[at][self.words[at] == words].sum() if len(self.words) else 0.0
        return float(sigmoid(score - self.thresholds).sum())


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, sparsity: float = SPARSITY,
                steps: int = STEPS) -> OrdinalModel:
    """Fit weights and thresholds by proximal gradient steps on the cumulative likelihood.

    The penalty ``sparsity`` on absolute weights leaves only words that matter. Without texts or
    with a single grade every text gets that grade's severity.
    """
    highest = int(grades.max()) if len(grades) else 0
    words, owner = np.concatenate([*texts, np.empty(0, np.int64)]), np.repeat(np.arange(len(texts)), [*map(len, texts)])
    known, column, seen = np.unique(words, return_inverse=True, return_counts=True)
    often = (seen >= MIN_TEXTS) & (seen <= MAX_SHARE * len(texts))
    column, owner = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]]
    known = known[often]
    shares = np.array([(grades > k).mean() for k in range(highest)])
    thresholds = -np.log(np.clip(shares, 1e-6, 1 - 1e-6) / np.clip(1 - shares, 1e-6, 1))
    weights = ahead = np.zeros(len(known))
    # A step for each word that is safe for the number of words a text holds.
    rate = 4 * len(texts) / np.maximum(seen[often], 1) / max(1.0, 2 * len(column) / max(1, len(texts)))
    momentum = 1.0
    for _ in range(steps if highest else 0):
        score = np.bincount(owner, ahead[column], len(texts))
        above = sigmoid(score[:, None] - np.concatenate([[-40], thresholds, [40]]))
        chance = np.maximum(above[np.arange(len(grades)), grades] - above[np.arange(len(grades)), grades + 1], 1e-9)
        slopes = above * (1 - above)
        upper, lower = slopes[np.arange(len(grades)), grades], slopes[np.arange(len(grades)), grades + 1]
        gradient = np.bincount(column, ((upper - lower) / chance)[owner], len(known)) / len(texts)
        stepped = ahead + rate * gradient
        fitted = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * sparsity, 0)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = fitted + (momentum - 1) / following * (fitted - weights)
        weights, momentum = fitted, following
        moves = [((grades == k) * lower - (grades == k + 1) * upper) / chance for k in range(highest)]
        thresholds = np.sort(thresholds + np.array([move.mean() for move in moves]))
    used = weights != 0
    return OrdinalModel(known[used], weights[used], thresholds)


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grades for yes/no labels: 0 for clean texts, equal shares of 1 up to ``grades`` for toxic ones
    by how many markers they hold.

    Markers are features that are over 20 times as frequent in toxic texts as in clean ones.
    """
    words, owner = np.concatenate([*texts, np.empty(0, np.int64)]), np.repeat(np.arange(len(texts)), [*map(len, texts)])
    known, column = np.unique(words, return_inverse=True)
    bad, good = (np.bincount(column, chosen[owner], len(known)) for chosen in (toxic, 1 - toxic))
    marker = (bad >= MIN_TEXTS) & (bad * max(1, (1 - toxic).sum()) > 20 * (good + 1) * max(1, toxic.sum()))
    held = np.bincount(owner, marker[column], len(texts))
    if not toxic.any():
        return toxic
    limits = np.quantile(held[toxic == 1], np.arange(1, grades) / grades)
    return toxic * (1 + np.searchsorted(limits, held))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` labelled documents, chosen by the hash of their id.

    Labels without an id or a value are left out; of repeated ones the higher counts. Of several
    texts under one id, that with the smallest hash counts.
    """
    sample = (labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull())
              .groupBy(F.col(doc_id).alias("labelled")).agg(F.max(toxic).alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(rows))
    found = (docs.select(F.col(doc_id).alias("labelled"), F.col(text).cast("binary").alias("text"))
             .join(F.broadcast(sample), "labelled").groupBy("labelled", "toxic")
             .agg(F.min(F.struct(F.xxhash64("text").alias("hash"), "text"))["text"].alias("text"))
             .select("toxic", features_of("text").alias("features")).toArrow())
    texts = [features.values.to_numpy() for features in found["features"]]
    grades = severity_grades(texts, np.array(found["toxic"], np.int64))
    return fit_ordinal(texts, grades)


def with_severity(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade from 0 (clean) up.

    NULL and blank texts hold no words, so they get the severity of a text without known words.
    An input column named severity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        score = shared.value.severity
        return pa.array([score(text_features(text.as_py())) for text in texts], pa.float64())

    return docs.withColumn("severity", severity(F.col(text).cast("binary")))
