"""SimHash fingerprints of texts and the groups that near-equal fingerprints form.

Two fingerprints are linked if they differ in at most ``limit`` bits. Candidates come from
pigeonring filtering: cut the 64 bits into ``limit + 1`` segments on a ring. Some segment then
starts a chain in which the first segment has no difference, the first two have at most one,
the first three at most two, and so on. A segment with at most d differences has an equal piece
among any d + 1 pieces of it, so every chain turns into bit masks: two linked fingerprints are
equal under one of them. Candidates share a masked value and are then compared in full.

A masked value that many fingerprints share would cost the square of their number. Such
fingerprints are linked through the values halfway between them instead, which costs the same
for each fingerprint however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.llm.components import connected_groups
from marketlake.llm.hot_keys import join_groups
from marketlake.llm.storage import store

SHINGLE_WORDS = 4
SEED = 42
LIMIT = 4
CHAIN = 3
# From this many fingerprints under one masked value on, they are linked through halfway values.
CROWD = 256
BYTES_AT_ONCE = 1 << 20
_BLANK = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every ``size`` consecutive words in lower case (A-Z), joined by spaces, about
    a megabyte of text at a time. Fewer words are one shingle."""
    words, at, hashed = [], 0, False
    while at < len(text):
        cut = _BLANK.search(text, at + BYTES_AT_ONCE)
        end = cut.start() if cut else len(text)
        words = words[len(words) - size + 1 if hashed else 0:] + text[at:end].lower().split()
        at = end
        if len(words) >= size:
            joined = b" ".join(words)
            starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
            edges = zip(starts[:-size].tolist(), (starts[size:] - 1).tolist())
            yield np.array([xxhash.xxh64_intdigest(joined[start:stop], SEED) for start, stop in edges], np.uint64)
            hashed = True
    if words and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the shingle hashes, as a signed 64-bit number; zero
    without words."""
    counts, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or b"", size):
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; a NULL text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(content.as_py(), size) for content in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
            .mapInArrow(compute, "doc_id long, fingerprint long"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def chain_masks(limit: int = LIMIT, chain: int = CHAIN) -> list[int]:
    """Bit masks under one of which any two fingerprints within ``limit`` bits are equal.

    A longer chain gives more masks with more bits: fewer chance candidates for more rows.
    """
    edges = [64 * k // (limit + 1) for k in range(limit + 2)]
    masks = []
    for first in range(limit + 1):
        segments = [range(edges[k % (limit + 1)], edges[k % (limit + 1) + 1]) for k in range(first, first + chain)]
        for budget in product(range(chain), repeat=chain - 1):
            if sum(budget) != chain - 1 or any(sum(budget[:k]) > k for k in range(1, chain)):
                continue
            pieces = [[segment[len(segment) * k // (differing + 1):len(segment) * (k + 1) // (differing + 1)]
                       for k in range(differing + 1)] for segment, differing in zip(segments, (0, *budget))]
            masks += [_signed(sum(1 << bit for piece in chosen for bit in piece)) for chosen in product(*pieces)]
    return masks


def masked_values(value: Column, masks: list[int]) -> Column:
    """One number per mask for the bits that the mask keeps."""
    listed = F.array(*map(F.lit, masks))
    return F.transform(listed, lambda mask, k: F.xxhash64(k, value.bitwiseAND(mask)))


def halfway_links(fingerprints: DataFrame, limit: int) -> DataFrame:
    """Links among fingerprints that meet in a value within half of ``limit`` bits of both.

    All that meet in one value are within ``limit`` bits of each other, so linking each with the
    next one connects them. Any two within ``limit`` bits meet in some value.
    """
    flips = [_signed(sum(1 << bit for bit in bits)) for count in range(limit // 2 + 1)
             for bits in combinations(range(64), count)]
    listed = F.array(*map(F.lit, flips))
    meeting = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(F.transform(
        listed, lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("value"))
    before = F.lag("b").over(Window.partitionBy("value").orderBy("b"))
    return meeting.select(before.alias("a"), "b").where("a is not null").distinct()


def fingerprint_links(fingerprints: DataFrame, limit: int = LIMIT, chain: int = CHAIN, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``limit`` bits of each other."""
    if limit % 2:
        raise ValueError("limit must be even")
    keyed = fingerprints.select("fingerprint", F.explode(masked_values(F.col("fingerprint"), chain_masks(limit, chain)))
                                .alias("masked"))
    shared = keyed.groupBy("masked").agg(F.count("*").alias("n")).where("n > 1")
    crowded = store(shared.where(F.col("n") > crowd).select("masked"), "crowded-values")
    left, right = (keyed.join(crowded, "masked", "left_anti").select("masked", F.col("fingerprint").alias(name)) for name in "ab")
    # Spark's size estimate leaves out that each fingerprint has a row per mask; without the hint
    # it would gather one side in the driver's memory to broadcast it.
    near = (left.join(right.hint("merge"), "masked").where("a < b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= limit)
            .select("a", "b").distinct())
    dense = keyed.join(crowded, "masked", "left_semi").select("fingerprint").distinct()
    return near.union(halfway_links(dense, limit))


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                       limit: int = LIMIT, chain: int = CHAIN, crowd: int = CROWD) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint and component_id.

    component_id is the smallest doc_id that links reach, the row's own included. Texts without
    words, NULL among them, have fingerprint zero and are linked like any other. Rows under one
    doc_id stay apart unless their fingerprints are linked; NULL doc_ids are passed over when a
    group is named, and a group without any id has none. Other columns are ignored.
    """
    found = store(with_fingerprint(docs, doc_id, text, size), "fingerprints")
    distinct = store(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")),
                     "distinct-fingerprints")
    links = store(fingerprint_links(distinct.select("fingerprint"), limit, chain, crowd), "fingerprint-links")
    grouped = (distinct.join(connected_groups(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("group", F.coalesce("group", "fingerprint")))
    names = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return join_groups(found, grouped.join(names, "group").select("fingerprint", "n_rows", "component_id"), "fingerprint")
