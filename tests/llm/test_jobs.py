"""Registered corpus jobs against plain Python over the stored documents, column by column."""

import hashlib
import os
import re
import zlib

import pytest

from marketlake.llm import jobs

BENCHMARK_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return dict(spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect())


def folded(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def columns(job, spark, root, *names):
    return {row[0]: tuple(row)[1:] for row in job(spark, root).select("doc_id", *names).collect()}


def test_contaminated_documents(spark, odd, texts):
    windows = {}
    for item, text in spark.read.parquet(os.path.join(odd, "benchmark.parquet")).select("item_id", "text").collect():
        words = BENCHMARK_WORD.findall(folded(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    sizes, wanted = {len(window) for window in windows}, {}
    for name, text in texts.items():
        words = BENCHMARK_WORD.findall(folded(text))
        hit, items = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    items |= windows[window]
        listed = ",".join(sorted(str(item) for item in items if item is not None))
        wanted[name] = (len(words), len(hit), len(items - {None}), sha256(listed), bool(hit))
    assert columns(jobs.contaminated_documents, spark, odd, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == wanted


def test_sharded_documents(spark, odd, texts):
    found = columns(jobs.sharded_documents, spark, odd, "size", "text_crc32", "shard", "slot")
    for name, text in texts.items():
        content = (text or "").encode()
        assert found[name][:2] == (len(content) + 1, zlib.crc32(content))
    filled = [[row for row in found.values() if row[2] == shard] for shard in range(16)]
    assert all(sorted(row[3] for row in rows) == list(range(len(rows))) for rows in filled) and len(found) == len(texts)
    sizes = [sum(row[0] for row in rows) for rows in filled]
    assert max(sizes) - min(sizes) <= max(row[0] for row in found.values())


def spans_digest(text, rules):
    """Counts by kind and the digest of (start, kind, end) in order."""
    spans = [(match.start(), k, match.end(), kind) for k, (kind, pattern, right) in enumerate(rules)
             for match in re.finditer(pattern, text or "") if right(match)]
    return (*(sum(span[1] == k for span in spans) for k in range(len(rules))),
            sha256(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))))


def test_documents_with_secrets(spark, odd, texts):
    assign = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    rules = [("assign", assign, lambda match: len(match[2]) >= 8), ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
             ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 32)]
    found = columns(jobs.documents_with_secrets, spark, odd, "n_assign", "n_access", "n_hex", "base_sha256")
    assert found == {name: spans_digest(text, rules) for name, text in texts.items()}


def passes_luhn(digits):
    doubled = [int(digit) * (1 + k % 2) for k, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def test_documents_with_personal_data(spark, odd, texts):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda match: all(int(part) <= 255 for part in match[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda match: 14 <= len(digits(match)) <= 19 and passes_luhn(digits(match))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15)]
    found = columns(jobs.documents_with_personal_data, spark, odd, "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert found == {name: spans_digest(text, rules) for name, text in texts.items()}


def test_repetitive_documents(spark, odd, texts):
    wanted = {}
    for name, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k:k + 8]), []).append(k)
        repeated = {k + n for starts in places.values() if len(starts) > 1 for k in starts for n in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        wanted[name] = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                        len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    assert columns(jobs.repetitive_documents, spark, odd, *names) == wanted


def test_classifiers_on_labels(spark, odd):
    labels = {row.doc_id: row for row in spark.read.parquet(os.path.join(odd, "labels.parquet")).collect()}
    scored = columns(jobs.scored_documents, spark, odd, "held_out", "score", "predicted")
    assert all(row[0] == (zlib.crc32(str(name).encode()) % 5 == 0) and row[2] == (row[1] >= 0.3) for name, row in scored.items())
    held = [(scored[name][2], label.quality) for name, label in labels.items() if name in scored and scored[name][0] and label.quality is not None]
    assert sum(a == b for a, b in held) >= 0.95 * len(held) > 0
    toxic = columns(jobs.toxic_documents, spark, odd, "toxic")
    known = [(toxic[name][0], label.toxic) for name, label in labels.items() if name in toxic and label.toxic is not None]
    assert sum(a == bool(b) for a, b in known) >= 0.95 * len(known) > 0
