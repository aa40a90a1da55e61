"""Quality scores from a sparse ensemble of rules on text statistics.

Small trees, each fitted to what the trees before it leave unexplained, propose rules: every
path from a root is a conjunction of comparisons. A lasso logistic regression keeps the few
rules that matter, and the result is one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.repetition import SYMBOLS, repeated_words
from marketlake.llm.words import word_edges, word_hashes

# Labelled texts that the model is fitted on at most.
SAMPLE_ROWS = 20_000
TREES = 40
DEPTH = 3
MIN_LEAF = 20
SPLITS = 32
SPARSITY = 0.001
STEPS = 500

STATISTICS = ["n_words", "mean_word", "longest_word", "symbols", "capitals", "digits", "points", "distinct_words",
              "same_as_previous", "in_repeated_runs", "words_per_line", "lines_without_point", "repeated_lines",
              "single_symbols"]
STATISTICS_TYPE = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])


def statistics(text: bytes | None) -> list[float]:
    """The figures in STATISTICS for one text; a missing or blank text has zeros."""
    text = text or b""
    codes = np.frombuffer(text, np.uint8)
    starts, ends = edges = word_edges(codes)
    if not len(starts):
        return [0.0] * len(STATISTICS)
    words, lengths = word_hashes(text, edges), ends - starts
    size, count = len(codes), len(starts)
    found = np.bincount(codes, minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        float(count), size / count, float(lengths.max()), found[list(SYMBOLS)].sum() / size,
        found[65:91].sum() / size, found[48:58].sum() / size, found[list(b".,;:!?")].sum() / size,
        len(np.unique(words)) / count, float((words[1:] == words[:-1]).sum()) / count,
        float(repeated_words(words, 5).sum()) / count, count / len(lines),
        sum(not line.rstrip().endswith((b".", b"!", b"?")) for line in lines) / len(lines),
        1 - len(set(lines)) / len(lines), float(((lengths == 1) & np.isin(codes[starts], list(SYMBOLS))).sum()) / count,
    ]


@F.arrow_udf(STATISTICS_TYPE)
def text_statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([statistics(text.as_py()) for text in texts], float).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], STATISTICS)


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    limit: float

    def column(self, values: Column) -> Column:
        return values[self.name] > self.limit if self.above else values[self.name] <= self.limit

    def holds(self, table: np.ndarray) -> np.ndarray:
        values = table[:, STATISTICS.index(self.name)]
        return values > self.limit if self.above else values <= self.limit


Rule = tuple[Condition, ...]


@dataclass
class RuleModel:
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, values: Column) -> Column:
        """The chance of label 1 as an expression over a struct of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(reduce(and_, [part.column(values) for part in rule]), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def best_split(table: np.ndarray, rest: np.ndarray) -> tuple[float, int, float]:
    """Gain, column and limit of the split that explains most of ``rest``."""
    best = (0.0, 0, 0.0)
    for k in range(table.shape[1]):
        limits = np.unique(np.quantile(table[:, k], np.linspace(0, 1, SPLITS + 1)[1:-1], method="nearest"))
        above = table[:, k][:, None] > limits
        count, total = above.sum(0), rest @ above
        valid = (count >= MIN_LEAF) & (len(rest) - count >= MIN_LEAF)
        gains = np.where(valid, total**2 / np.maximum(count, 1)
                         + (rest.sum() - total)**2 / np.maximum(len(rest) - count, 1) - rest.sum()**2 / len(rest), 0)
        if len(gains) and gains.max() > best[0] + 1e-9:
            best = (float(gains.max()), k, float(limits[gains.argmax()]))
    return best


def grow(table: np.ndarray, rest: np.ndarray, path: Rule, rules: dict[Rule, None], fitted: np.ndarray,
         rows: np.ndarray) -> None:
    """Split the rows of a node, note the paths to its children and fit the leaves."""
    gain, k, limit = best_split(table[rows], rest[rows]) if len(path) < DEPTH and len(rows) else (0.0, 0, 0.0)
    if not gain:
        fitted[rows] = rest[rows].mean() if len(rows) else 0
        return
    for above in (False, True):
        longer = (*path, Condition(STATISTICS[k], above, limit))
        rules[longer] = None
        grow(table, rest, longer, rules, fitted, rows[longer[-1].holds(table[rows])])


def fit_rules(table: np.ndarray, labels: np.ndarray) -> RuleModel:
    """Propose rules by boosted trees, then weigh them by lasso logistic regression.

    With no rows, or rows of one label only, the score is the same for every text.
    """
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    intercept = float(np.log(share / (1 - share)))
    rules: dict[Rule, None] = {}
    score = np.full(len(labels), intercept)
    for _ in range(TREES if 0 < labels.sum() < len(labels) else 0):
        fitted = np.zeros(len(labels))
        grow(table, labels - 1 / (1 + np.exp(-score)), (), rules, fitted, np.arange(len(labels)))
        score += fitted
    if not rules:
        return RuleModel(intercept, [])
    held = np.array([np.all([part.holds(table) for part in rule], axis=0) for rule in rules], float).T
    weights = ahead = np.zeros(held.shape[1])
    rate, momentum = 4 / np.linalg.norm(held, 2)**2 * len(labels), 1.0
    for _ in range(STEPS):
        wrong = labels - 1 / (1 + np.exp(-(held @ ahead + intercept)))
        stepped = ahead + rate * (wrong @ held) / len(labels)
        now = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * SPARSITY, 0)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = now + (momentum - 1) / following * (now - weights)
        weights, momentum = now, following
        intercept += float(wrong.mean())
    return RuleModel(intercept, [(rule, float(weight)) for rule, weight in zip(rules, weights) if weight])


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                quality: str = "quality", rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on at most ``rows`` labelled documents, chosen by the hash of their id.

    Labels without an id or a value are left out; of repeated ones the higher counts. Of several
    texts under one id, that with the smallest hash counts.
    """
    sample = (labels.where(F.col(doc_id).isNotNull() & F.col(quality).isNotNull())
              .groupBy(F.col(doc_id).alias("labelled")).agg(F.max(quality).alias("quality"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(rows))
    found = (docs.select(F.col(doc_id).alias("labelled"), F.col(text).cast("binary").alias("text"))
             .join(F.broadcast(sample), "labelled").groupBy("labelled", "quality")
             .agg(F.min(F.struct(F.xxhash64("text").alias("hash"), "text"))["text"].alias("text"))
             .select("labelled", "quality", text_statistics("text").alias("found"))
             .select("labelled", "quality", "found.*").orderBy("labelled").toPandas())
    return fit_rules(found[STATISTICS].to_numpy(float), found["quality"].to_numpy(float))


def with_quality(docs: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """Add ``statistics`` and ``score``, the chance of label 1.

    NULL and blank texts are scored with all statistics at zero. Input columns with these two
    names are replaced.
    """
    return (docs.withColumn("statistics", text_statistics(F.col(text).cast("binary")))
            .withColumn("score", model.score(F.col("statistics"))))
