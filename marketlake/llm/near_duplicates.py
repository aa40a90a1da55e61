"""Exact Jaccard similarity join on word shingles, and the groups that its links form.

Two texts whose shingle sets overlap by the threshold must share a shingle among the first
few of each set, under *any* order of all shingles. Three orders filter the candidates:
rare shingles first (its posting lists are short, as frequent passages come last), then
ascending and descending hashes. Only pairs that pass all three are compared in full.

Groups need links, not all pairs of copies. Texts with equal sets are one node. In each
posting list every node is first compared with one hub; after that, only nodes that are still
in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from marketlake.llm.components import connected_groups
from marketlake.llm.hot_keys import join_groups
from marketlake.llm.storage import drop_stored, store
from marketlake.llm.words import mix, window_hashes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
# Size of the table of frequent shingles that the first order puts last. Any size gives the
# same links; it only shortens posting lists.
FREQUENT_SHINGLES = 1 << 17
# A map task reports a shingle as frequent from this many texts on.
FREQUENT_IN_TASK = 2
COUNT_BUFFER = 2_000_000
SKETCH_WORDS = 8
BITS = [f"bits{k}" for k in range(SKETCH_WORDS)]
# Words of 64 bits in the filter that tells which texts are read again (2 MB).
FILTER_WORDS = 1 << 18


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles: every ``size`` consecutive words in
    lower case (A-Z), or the whole text if it has fewer words; empty without words."""
    words = word_hashes((text or b"").lower())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def prefix_length(count: int, percent: int = PERCENT) -> int:
    """How many first shingles of a set, under any order, must hold a common one."""
    return (100 - percent) * count // 100 + 1


def frequent_shingles(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Hashes of the most frequent shingles, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, held = [], 0

        def frequent() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(buffered), return_counts=True)
            often = counts >= FREQUENT_IN_TASK
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                              ["shingle", "texts"])

        for batch in batches:
            for content in batch.column(0):
                buffered.append(shingle_set(content.as_py(), size))
                held += len(buffered[-1])
                if held > COUNT_BUFFER:
                    yield frequent()
                    buffered, held = [], 0
        if held:
            yield frequent()

    counts = store(docs.select(F.col(text).cast("binary")).mapInArrow(count, "shingle long, texts long")
                   .groupBy("shingle").agg(F.sum("texts").alias("texts")), "shingle-counts")
    # Take whole levels of frequency from the top, and of the last one the share that still fits.
    room, least, share = FREQUENT_SHINGLES, 0, 1.0
    for level in counts.groupBy("texts").agg(F.count("*").alias("n")).orderBy(F.desc("texts")).collect():
        if level.n > room:
            least, share = level.texts, room / level.n
            break
        room -= level.n
    chosen = (F.col("texts") > least) | ((F.col("texts") == least) & (F.pmod("shingle", F.lit(1 << 20)) < int(share * (1 << 20))))
    top = counts.where(chosen).toArrow().sort_by([("texts", "ascending"), ("shingle", "descending")])
    drop_stored(counts)
    return top["shingle"].to_numpy().view(np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """At least two bits a shingle: whether an odd number of shingles falls on each bit. Two
    sketches differ in at most as many bits as the sets differ in shingles."""
    width = 64 * SKETCH_WORDS
    while width < 2 * len(shingles):
        width *= 2
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % width, minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has with fewer words."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


@F.arrow_udf(T.LongType())
def differing_bits(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for one, other in zip(left, right):
        one, other = one.values.to_numpy(), other.values.to_numpy()
        words = min(len(one), len(other))
        found.append(int(np.bitwise_count((folded(one, words) ^ folded(other, words)).view(np.uint64)).sum()))
    return pa.array(found, pa.int64())


def node_of(shingles: np.ndarray) -> int:
    """One number for a shingle set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def profile_texts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: doc_id, text_key, node (hash of the shingle set), n_shingles, n_rare, the
    sketch, its short form and prefix (first shingles, rare ones first). A task gives the prefix of equal sets once."""
    frequent = frequent_shingles(docs, "text", size)
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, ranks), seen = shared.value, set()
        for batch in batches:
            nodes, counts, rare, prefixes, sketches = [], [], [], [], []
            for content in batch.column(2):
                found = shingle_set(content.as_py(), size)
                counts.append(len(found))
                sketches.append(sketch(found))
                if not len(found):
                    nodes.append(None)
                    rare.append(0)
                    prefixes.append(None)
                    continue
                nodes.append(node_of(found))
                rank = np.zeros(len(found), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    rank = np.where(known[at] == found, ranks[at] + 1, 0)
                first = np.argsort(rank, kind="stable")[:prefix_length(len(found), percent)]
                rare.append(int((rank[first] == 0).sum()))
                prefixes.append(None if nodes[-1] in seen else found[first].view(np.int64))
                seen.add(nodes[-1])
            bits = np.array([folded(long, SKETCH_WORDS) for long in sketches], np.int64).reshape(-1, SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(rare, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64())), *map(pa.array, bits.T)],
                ["doc_id", "text_key", "node", "n_shingles", "n_rare", "prefix", "sketch", *BITS])

    bits = ", ".join(f"{name} long" for name in BITS)
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")).mapInArrow(
        profile, f"doc_id long, text_key long, node long, n_shingles long, n_rare long, prefix array<long>, "
                 f"sketch array<long>, {bits}")


def posting_lists(profiles: DataFrame) -> DataFrame:
    """(shingle, node) for prefix shingles that several nodes share, with each node's figures.

    A passage gives many shingles with the same nodes; one of them stands for all, as the others
    would only give the same pairs again.
    """
    entries = profiles.select("node", F.explode("prefix").alias("shingle"))
    by_node = Window.partitionBy("shingle").orderBy("node")
    shared = (entries.withColumn("before", F.lag("node").over(by_node)).withColumn("after", F.lead("node").over(by_node))
              .where("before <> node or after <> node").select("shingle", "node").distinct())
    members = F.count("*").alias("n"), F.bit_xor("node").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("hashes")
    first = shared.groupBy("shingle").agg(*members).groupBy("n", "nodes", "hashes").agg(F.min("shingle").alias("shingle"))
    shared = shared.join(first, "shingle", "left_semi")
    figures = ["n_shingles", "n_rare"]
    nodes = profiles.where("prefix is not null").groupBy("node").agg(*[F.first(name).alias(name) for name in figures])
    return shared.join(nodes, "node")


def similar_sizes(a: str, b: str, percent: int) -> Column:
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return 100 * F.least(*sizes) >= percent * F.greatest(*sizes)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches allow the overlap; true for every pair that has it."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum(F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))) for name in BITS)
    return (similar_sizes(a, b, percent)
            & ((100 + percent) * differing <= (100 - percent) * (sizes[0] + sizes[1])))


def hub_pairs(postings: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Each node with the hub of each of its posting lists."""
    return (postings.alias("p").join(hubs.alias("h"), "shingle")
            .where(F.col("p.node") != F.col("h.node")).where(similar_sizes("p", "h", percent))
            .select(F.least("p.node", "h.node").alias("a"), F.greatest("p.node", "h.node").alias("b")))


def remaining_pairs(postings: DataFrame, hubs: DataFrame, groups: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs within a posting list whose nodes are still in different groups.

    One side is always a node outside the hub's group, so a large group of copies costs only
    its outsiders times its size.
    """
    hub_groups = (hubs.select("shingle", "node").join(groups, "node", "left")
                  .select("shingle", F.coalesce("group", "node").alias("hub_group")))
    members = (postings.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
               .join(hub_groups, "shingle").withColumn("outside", F.col("group") != F.col("hub_group")))
    mixed = members.where("outside").select("shingle").distinct()
    sketches = (profiles.where("prefix is not null").groupBy("node").agg(*[F.first(name).alias(name) for name in BITS]))
    members = members.join(mixed, "shingle", "left_semi").join(sketches, "node").checkpoint()
    return (members.where("outside").alias("o")
            .join(members.alias("m"), (F.col("o.shingle") == F.col("m.shingle"))
                  & (F.col("o.group") != F.col("m.group"))
                  & (~F.col("m.outside") | (F.col("o.node") < F.col("m.node")))
                  & may_be_similar("o", "m", percent))
            .select(F.least("o.node", "m.node").alias("a"), F.greatest("o.node", "m.node").alias("b")))


def shingle_sets(docs: DataFrame, profiles: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the given nodes, and of few others, from a second pass over the texts.

    A bit filter of fixed size on the hashes of the texts tells which ones are needed, so no
    text is shuffled.
    """
    keys = profiles.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("key"))
    place = F.pmod("key", F.lit(64 * FILTER_WORDS))
    words = (keys.select(F.floor(place / 64).alias("word"), F.expr("shiftleft(1L, int(pmod(key, 64)))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    wanted = np.zeros(FILTER_WORDS, np.int64)
    wanted[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = shared.value, set()
        for batch in batches:
            key = batch.column(0).to_numpy()
            place = key % (64 * FILTER_WORDS)
            rows = []
            for k in np.flatnonzero(bits[place >> 6] >> (place & 63) & 1).tolist():
                if key[k] not in seen:
                    seen.add(key[k])
                    found = shingle_set(batch.column(1)[k].as_py(), size)
                    if len(found):
                        rows.append((node_of(found), found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([node for node, _ in rows], pa.int64()),
                                              pa.array([found for _, found in rows], pa.list_(pa.int64()))],
                                             ["node", "shingles"])

    return (docs.select(F.xxhash64("text"), F.col("text").cast("binary"))
            .mapInArrow(read, "node long, shingles array<long>").join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def similar_sketches(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sketches allow the overlap; this spares long texts a comparison."""
    sketches = (profiles.where("prefix is not null").groupBy("node")
                .agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")))
    sides = [sketches.select(F.col("node").alias(name), F.struct("size", "sketch").alias(f"{name}_set"))
             for name in ("a", "b")]
    a, b = F.col("a_set"), F.col("b_set")
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .where((100 + percent) * differing_bits(a["sketch"], b["sketch"]) <= (100 - percent) * (a["size"] + b["size"]))
            .select("a", "b"))


def linked_pairs(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that pass the other two orders and overlap by the threshold."""
    pairs = similar_sketches(pairs.distinct(), profiles, percent).checkpoint()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = store(shingle_sets(docs, profiles, nodes, size), "shingle-sets")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))

    def length(name: str) -> Column:
        return F.floor((100 - percent) * F.size(name) / 100).cast("int") + 1

    def first(name: str) -> Column:
        return F.slice(name, F.lit(1), length(name))

    def last(name: str) -> Column:
        return F.slice(name, F.size(name) - length(name) + 1, length(name))

    common = F.size(F.array_intersect("left", "right"))
    links = (both.where(F.arrays_overlap(first("left"), first("right")))
             .where(F.arrays_overlap(last("left"), last("right")))
             .where((100 + percent) * common >= percent * (F.size("left") + F.size("right")))
             .select("a", "b").checkpoint())
    drop_stored(sets)
    return links


def similarity_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles, component_id and group.

    Two texts are linked if their sets of ``size``-word shingles share at least ``percent``
    percent of their union. component_id is the smallest doc_id that links reach, the row's own
    included. A NULL or blank text has no shingles and no links. Rows with equal texts, also
    under one doc_id, are linked; NULL doc_ids are passed over when a group is named.
    text_key (the hash of the text) tells rows with one doc_id apart. Unrelated texts under one
    doc_id share a component_id, but not the group (a hash, NULL without shingles). Other columns
    are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiles = store(profile_texts(docs, size, percent), "shingle-profiles")
    postings = store(posting_lists(profiles), "shingle-postings")
    figures = ["n_rare", "node", "n_shingles"]
    hubs = (postings.groupBy("shingle").agg(F.min(F.struct(*figures)).alias("hub")).select("shingle", "hub.*"))
    links = linked_pairs(hub_pairs(postings, hubs, percent), docs, profiles, size, percent)
    groups = connected_groups(links)
    rest = remaining_pairs(postings, hubs, groups, profiles, percent)
    links = groups.select(F.col("node").alias("a"), F.col("group").alias("b")).union(linked_pairs(rest, docs, profiles, size, percent))
    drop_stored(postings)

    nodes = (profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
             .join(connected_groups(links), "node", "left").withColumn("group", F.coalesce("group", "node")))
    names = nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(names, "group").select("node", "n_rows", "component_id", "group")
    return (join_groups(profiles.select("doc_id", "text_key", "node", "n_shingles"), named, "node")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group"))
