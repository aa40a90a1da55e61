"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.words import window_hashes, word_edges, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Largest share of a text's word characters inside word runs of each length that occur
# more than once, and inside lines that occur more than once.
MAX_RUN_SHARE = {5: 0.35, 8: 0.30, 12: 0.25}
MAX_LINE_SHARE = 0.30

MEASURES = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                      ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                      *[(f"run_{size}_chars", pa.int64()) for size in MAX_RUN_SHARE],
                      ("dup_line_chars", pa.int64())])
MEASURES_TYPE = T.StructType([T.StructField(field.name, T.LongType()) for field in MEASURES])


def repeated_words(words: np.ndarray, size: int) -> np.ndarray:
    """Marks the words inside runs of ``size`` words that occur at least twice."""
    marks = np.zeros(len(words), bool)
    runs = window_hashes(words, size)
    ordered = np.sort(runs)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated):
        steps = np.zeros(len(words) + 1, np.int64)
        starts = np.flatnonzero(np.isin(runs, repeated))
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + size, -1)
        marks = np.cumsum(steps[:-1]) > 0
    return marks


def measure(text: bytes | None) -> dict[str, int]:
    """The repetition figures of one text; a missing text has no words."""
    text = text or b""
    codes = np.frombuffer(text, np.uint8)
    starts, ends = edges = word_edges(codes)
    words = word_hashes(text, edges)
    characters = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])
    lengths = characters[ends] - characters[starts]
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    seen: set[bytes] = set()
    again = [line for line in lines if line in seen or seen.add(line)]
    return {
        "n_words": len(words),
        "word_chars": int(lengths.sum()),
        "n_symbols": sum(map(text.count, (SYMBOLS[k:k + 1] for k in range(len(SYMBOLS))))),
        "n_dup_lines": len(again),
        "n_repeat_words": int(repeated_words(words, REPEAT_WINDOW).sum()),
        **{f"run_{size}_chars": int(lengths[repeated_words(words, size)].sum()) for size in MAX_RUN_SHARE},
        "dup_line_chars": sum(len(b"".join(line.split()).decode("utf-8", "replace")) for line in again),
    }


@F.arrow_udf(MEASURES_TYPE)
def repetition_measures(texts: pa.Array) -> pa.Array:
    return pa.array([measure(text.as_py()) for text in texts], MEASURES)


def repetition_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``repetition`` and the booleans ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in 8-word runs that
    occur twice or more. ``kept``: not failed, and no share of characters in repeated runs
    or lines over its limit. A NULL or blank text has no words and fails. Rows are judged
    one by one, so repeated rows get equal verdicts; input columns with these three names
    are replaced.
    """
    found = docs.withColumn("repetition", repetition_measures(F.col(text).cast("binary")))

    def value(name: str) -> Column:
        return F.col("repetition")[name]

    failed = ((value("n_words") < MIN_WORDS)
              | (100 * value("n_repeat_words") > MAX_REPEAT_PERCENT * value("n_words")))
    excess = value("dup_line_chars") > MAX_LINE_SHARE * value("word_chars")
    for size, share in MAX_RUN_SHARE.items():
        excess |= value(f"run_{size}_chars") > share * value("word_chars")
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~excess)
