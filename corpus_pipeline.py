"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on what the stage before it kept and takes its own decisions: toxic documents
go, one document of each group of near copies stays, benchmark passages are cut out, secrets
are masked, and the rest is packed. ``run`` writes every stage's result as Parquet beneath
``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import jobs
from marketlake.llm.decontamination import decontaminate
from marketlake.llm.near_duplicates import similarity_groups
from marketlake.llm.ordinal import fit_toxicity, with_severity
from marketlake.llm.packing import pack_sequences
from marketlake.llm.secret_scan import find_secrets, redact
from marketlake.llm.storage import store, use_small_batches
from marketlake.sources.tables import read_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one struct beside its text, so that no stage meets its other columns."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is below the toxic grade."""
    use_small_batches(spark)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return with_severity(whole_rows(docs), model).where(F.col("severity") < jobs.TOXIC_SEVERITY).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; one row if that id repeats in it.

    A document without an id is chosen only if its group holds no id. Documents without words
    are in no group and all stay.
    """
    use_small_batches(spark)
    groups = similarity_groups(docs)
    first = (groups.where("n_shingles > 0").groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select("first.*"))
    keyed = whole_rows(docs).select("row", "text", F.col("row.doc_id").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    wordless = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    worded = keyed.where(~wordless)
    chosen = worded.join(first.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")),
                         F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text_key"]).union(keyed.where(wordless)).select("row.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; mostly copied ones go."""
    use_small_batches(spark)
    return with_length(decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark."""
    found = find_secrets(whole_rows(docs))
    masked = F.col("row").withField("text", redact(F.col("text"), F.col("secrets")))
    return with_length(found.select(masked.alias("row")).select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    use_small_batches(spark)
    return jobs.packed_digest(pack_sequences(docs, jobs.tokenizer_file()))


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
