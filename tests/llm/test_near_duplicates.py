"""Groups of similar documents against all pairs in Python."""

import os
import re

from marketlake.llm import near_duplicates
from marketlake.llm.jobs import similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_by_pairs(texts, percent=80):
    """{id: (size of its set, smallest id that links reach)}."""
    sets = {name: shingles(text) for name, text in texts.items()}
    group = {name: name for name in sets}

    def top(name):
        return name if group[name] == name else top(group[name])

    places = {}
    for name in sorted(sets):
        near = {other for shingle in sets[name] for other in places.get(shingle, ())}
        for other in near:
            if 100 * len(sets[name] & sets[other]) >= percent * len(sets[name] | sets[other]):
                group[max(top(name), top(other))] = min(top(name), top(other))
        for shingle in sets[name]:
            places.setdefault(shingle, []).append(name)
    return {name: (len(sets[name]), top(name)) for name in sets}


def test_stored_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_documents(spark, odd).collect()}
    assert found == groups_by_pairs(dict(docs.collect()))


def test_texts_that_share_passages_or_chain_up(spark):
    # Made-up texts: unrelated ones around one passage, and a chain whose ends are not similar.
    passage = " ".join(f"p{k}" for k in range(60))
    texts = {k: " ".join(f"t{k}w{n}" for n in range(200)) + f" {passage} end{k}" for k in range(30)}
    words = [f"c{k}" for k in range(300)]
    texts |= {100 + k: " ".join(words[8 * k:8 * k + 160]) for k in range(15)}
    texts |= {200 + k: f"{passage} {k % 3}" for k in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.similarity_groups(docs).collect()}
    assert found == groups_by_pairs(texts)
    assert found[114][1] == 100 and found[211][1] == 200 and found[29][1] == 29
