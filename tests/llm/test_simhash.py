"""SimHash fingerprints and groups against all pairs in Python."""

import os
import random
import re

import pytest
import xxhash

from marketlake.llm.jobs import documents_by_fingerprint
from marketlake.llm.simhash import chain_masks, fingerprint, fingerprint_groups, fingerprint_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, values, limit=4):
    """The smallest id that links reach from each row, by comparing all pairs."""
    names = list(range(len(values)))

    def top(k):
        while names[k] != k:
            k = names[k]
        return k

    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= limit:
                names[max(top(a), top(b))] = min(top(a), top(b))
    least = {}
    for k, name in enumerate(ids):
        least[top(k)] = min(name, least.get(top(k), name))
    return [least[top(k)] for k in range(len(values))]


def test_groups_of_stored_documents(spark, odd):
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in documents_by_fingerprint(spark, odd).collect()}
    docs = sorted(spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect())
    values = [plain_fingerprint(doc.text) for doc in docs]
    groups = smallest_reachable([doc.doc_id for doc in docs], values)
    assert found == {doc.doc_id: (f"{value:016x}", group) for doc, value, group in zip(docs, values, groups)}


@pytest.mark.parametrize("crowd", [256, 2])
def test_links_connect_all_near_fingerprints(spark, crowd):
    draw = random.Random(3)
    values = {0, 15, -1}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(6):
            values.add(value - (1 << 64) if value >> 63 else value)
            for bit in draw.sample(range(64), draw.randint(1, 6)):
                value ^= 1 << bit
    values = sorted(values)
    rows = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    links = fingerprint_links(rows, crowd=crowd).collect()
    unsigned = [value % (1 << 64) for value in values]
    assert all((link.a % (1 << 64) ^ link.b % (1 << 64)).bit_count() <= 4 for link in links)
    groups = {value: value for value in values}

    def top(value):
        return value if groups[value] == value else top(groups[value])

    for link in links:
        groups[max(top(link.a), top(link.b))] = min(top(link.a), top(link.b))
    assert [top(value) for value in values] == smallest_reachable(values, unsigned)


def test_candidates_are_not_broadcast(spark):
    rows = spark.createDataFrame([(value,) for value in (0, 1, 3, 1 << 40)], "fingerprint long")
    links = fingerprint_links(rows)
    assert len(links.collect()) == 6
    joins = re.findall(r"(\w+Join)\b.*\bInner\b", links._jdf.queryExecution().executedPlan().toString())
    assert set(joins) == {"SortMergeJoin"}


def test_masks_keep_a_whole_segment_and_parts_of_the_next():
    masks = chain_masks()
    assert len(masks) == len(set(masks)) == 35
    assert min((mask % (1 << 64)).bit_count() for mask in masks) >= 24


def test_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(300_000))
    texts = [None, "", " \n ", "One two", "one\ttwo", long, long.upper(), "a" * 3_000_000]
    rows = [(k if k else None, text, 1, "x") for k, text in enumerate(texts)] + [(4, "one\ttwo", 2, "y"), (None, "three", 3, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component_id string")
    found = fingerprint_groups(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(found.select("doc_id", "component_id").collect(), key=str) == sorted(
        [(None, 1), (1, 1), (2, 1), (3, 3), (4, 3), (4, 3), (5, 5), (6, 5), (7, 7), (None, None)], key=str)
    assert fingerprint(long.encode()) % (1 << 64) == plain_fingerprint(long)
    assert fingerprint_groups(docs.limit(0)).count() == 0
