"""Merkle manifests against a tree built in Python."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm import merkle
from marketlake.llm.jobs import verified_documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def tree(nodes):
    """The root, and for each leaf the siblings left and right of its way up."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(first, min(first + 3, len(nodes))) for first in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                siblings = "".join(nodes[run.start:node]), "".join(nodes[node + 1:run.stop])
                for k in below[node]:
                    paths[k].append(siblings)
        below = [[k for node in run for k in below[node]] for run in runs]
        nodes = [digest("".join(nodes[run.start:run.stop])) for run in runs]
    return nodes[0], paths


def fold(node, path):
    for left, right in path:
        node = digest(left + node + right)
    return node


def test_stored_documents(spark, odd):
    found = {row.doc_id: tuple(row) for row in verified_documents(spark, odd).collect()}
    groups = {}
    for doc in spark.read.parquet(os.path.join(odd, "documents.parquet")).orderBy("doc_id").collect():
        groups.setdefault(doc.source, []).append(doc)
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = [tree([leaf(doc.doc_id, doc.source, doc.lang, doc.n_chars, doc.text) for doc in groups[source]]) for source in order]
    root, last = tree([subroot for subroot, _ in trees])
    wanted = {}
    for source, (subroot, paths), rest in zip(order, trees, last):
        for doc, path in zip(groups[source], paths):
            path = path + rest
            stripped = doc.text is not None and zlib.crc32(str(doc.doc_id).encode()) % 2 == 0
            copied = leaf(doc.doc_id, doc.source, doc.lang, doc.n_chars, doc.text.replace("\n", "") if stripped else doc.text)
            wanted[doc.doc_id] = (doc.doc_id, leaf(doc.doc_id, doc.source, doc.lang, doc.n_chars, doc.text), subroot, root,
                                  digest("".join(left + right for left, right in path)), fold(copied, path), fold(copied, path) == root)
    assert found == wanted


@pytest.mark.parametrize("count", [1, 2, 3, 4, 242, 243, 244, 730])
def test_one_tree_of_any_size(spark, count):
    rows = spark.range(count).select("id", F.lit("g").alias("g"), merkle.row_digest(F.col("id")).alias("leaf"))
    root, paths = tree([leaf(k) for k in range(count)])
    found = {row.id: row.proof for row in merkle.merkle_proofs(rows, "g", "id", "leaf").collect()}
    assert {proof.root for proof in found.values()} == {proof.subroot for proof in found.values()} == {root}
    assert [[tuple(step) for step in found[k].steps] for k in range(count)] == paths


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, None, "é", {"a": 1}, 1)] * 3 + [(1, None, "", None, 2), (1, "s", None, None, 3), (2, "", "x", {}, 4)],
                                 "id long, source string, text string, tree map<string,int>, proof int")
    leaves = rows.withColumn("digest", merkle.row_digest(F.col("id"), F.col("source"), F.col("text")))
    found = merkle.merkle_proofs(leaves, "source", "id", "digest")
    assert found.columns == ["id", "source", "text", "tree", "digest", "proof"]
    kept = found.withColumn("folded", merkle.fold(F.col("digest"), F.col("proof.steps"))).collect()
    assert len(kept) == 6 and all(row.folded == row.proof.root for row in kept) and kept[0].tree in ({"a": 1}, None, {})
    assert len({row.proof.root for row in kept}) == 1 and len({row.proof.subroot for row in kept}) == 3
    assert merkle.merkle_proofs(leaves.limit(0), "source", "id", "digest").count() == 0
