"""Jobs over the ``documents`` table: each applies one operator to the whole table.

Every job is ``job(spark, root)`` and returns a DataFrame with one row per document, piece or
sequence. Tables are read from ``root/{table}.parquet``. Jobs that need token ids read the
tokenizer file ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.centroids import clustered
from marketlake.llm.decontamination import benchmark_hits
from marketlake.llm.merkle import fold, merkle_proofs, row_digest, siblings_digest
from marketlake.llm.near_duplicates import similarity_groups
from marketlake.llm.ordinal import fit_toxicity, with_severity
from marketlake.llm.packing import pack_sequences
from marketlake.llm.personal_data import KINDS, find_personal_data
from marketlake.llm.repetition import repetition_rules
from marketlake.llm.rule_ensemble import fit_quality, with_quality
from marketlake.llm.secret_scan import RULES, find_secrets
from marketlake.llm.sharding import assign_shards
from marketlake.llm.simhash import fingerprint_groups
from marketlake.llm.spans import listed
from marketlake.llm.storage import new_folder, use_small_batches
from marketlake.llm.training_order import write_training_shards
from marketlake.sources.tables import read_table

SHARDS = 16
TRAINING_KEY = 20_240_603
# A document is toxic from this expected grade on.
TOXIC_SEVERITY = 0.3
GOOD_QUALITY = 0.3
BASE_SECRETS = ["assign", "access", "hex"]
BASE_PERSONAL = ["email", "ip", "card", "phone"]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_texts(spark: SparkSession, root: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, root, "documents").select("doc_id", "text")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = benchmark_hits(document_texts(spark, root), read_table(spark, root, "benchmark"))
    hits = F.col("hits")
    n_hit = F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), hits["longest"].alias("longest_match"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document among 16 of nearly equal bytes, and its place there."""
    text = F.col("text")
    records = document_texts(spark, root).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    placed = assign_shards(records, ["doc_id", "text_crc32", "size"], "size", SHARDS, new_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of each document's language, and whether it counts as toxic."""
    docs = document_texts(spark, root)
    scored = with_severity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))


def span_counts(spans: Column, kinds: list[str]) -> list[Column]:
    found = F.transform(spans, lambda span: span["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in each document, by kind and position."""
    secrets = F.col("secrets")
    return find_secrets(document_texts(spark, root)).select(
        "doc_id", *span_counts(secrets, BASE_SECRETS), F.sha2(listed(secrets, BASE_SECRETS), 256).alias("base_sha256"),
        listed(secrets, [rule.kind for rule in RULES]).alias("spans"))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Addresses, numbers and accounts of people in each document, by kind and position."""
    personal = F.col("personal")
    return find_personal_data(document_texts(spark, root)).select(
        "doc_id", *span_counts(personal, BASE_PERSONAL), F.sha2(listed(personal, BASE_PERSONAL), 256).alias("base_sha256"),
        listed(personal, [kind.name for kind in KINDS]).alias("spans"),
        F.array_max(F.transform(personal, lambda span: span["score"])).alias("highest_score"))


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary shards in training order; one row per sequence."""
    return write_training_shards(document_texts(spark, root), tokenizer_file(),
                                 new_folder(spark, "training-shards"), TRAINING_KEY)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document; a fifth of the labels is held out from the fit."""
    docs = document_texts(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = pack_sequences(document_texts(spark, root), tokenizer_file())
    return packed_digest(pieces)


def packed_digest(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repetitive_documents(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of each document and whether the quality rules keep it."""
    found = repetition_rules(document_texts(spark, root))
    return found.select("doc_id", *[F.col("repetition")[name].alias(name) for name in
                                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        "base_failed", "kept")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity_groups(document_texts(spark, root)).select("doc_id", "n_shingles", "component_id")


def documents_by_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-equal ones it belongs to."""
    found = fingerprint_groups(document_texts(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Check a copy of the documents, half of which lost their line breaks, against the manifest.

    The manifest is made from the documents as they are: a leaf per document, a tree per
    source, one root. ``verified`` tells whether a copy still leads to that root.
    """
    docs = read_table(spark, root, "documents")
    stripped = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(stripped, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", row_digest(*others, F.col("text")).alias("leaf"),
                         row_digest(*others, copied).alias("copied_leaf"))
    proof = F.col("proof")
    return (merkle_proofs(leaves, "source", "doc_id", "leaf")
            .select("doc_id", "leaf", proof["subroot"].alias("subroot"), proof["root"].alias("root"),
                    siblings_digest(proof["steps"]).alias("proof_sha256"),
                    fold(F.col("copied_leaf"), proof["steps"]).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding, its distance from the centroid, and how tight clusters are."""
    return clustered(read_table(spark, root, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
