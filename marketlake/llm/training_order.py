"""Training data as binary shards in one global random order that needs no sort key table.

Texts become token sequences of fixed length. A keyed Feistel permutation of 0..n-1 gives each
sequence its slot; values outside the range walk along their cycle until they fall inside.
Shards hold ranges of slots as records of one fixed length, so any slot can be read directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from marketlake.llm.storage import new_folder
from marketlake.llm.tokens import encoder
from marketlake.llm.words import mix

LENGTH = 2048
END_ID = 1
SHARD_SEQUENCES = 16_384
# Sequences in one file of a shard (16 MB): a reader that starts late skips the files before.
FILE_SEQUENCES = 4096
ROUNDS = 4
SEQUENCES_IN_BATCH = 1000

SEQUENCES = pa.schema([("task", pa.int64()), ("number", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                       ("n_tokens", pa.int64()), ("tokens", pa.binary())])
SEQUENCES_TYPE = "task long, number long, doc_ids array<long>, n_tokens long, tokens binary"


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of the given numbers in a permutation of 0..count-1 chosen by ``key``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    slots = numbers.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        slots[outside] = left << half | right
        outside = slots >= count
    return slots.astype(np.int64)


def fixed_sequences(docs: DataFrame, tokenizer_file: str, doc_id: str, text: str, length: int,
                    end_id: int) -> DataFrame:
    """Texts joined end to end in each task and cut every ``length`` tokens (16 bits each).
    The last sequence of a task is filled up with ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(definition.value).encode_column, TaskContext.get().partitionId()
        width, end = 2 * length, end_id.to_bytes(2, "little")
        rows, number, held, names = [], 0, bytearray(), []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in
                                               zip(zip(*rows), SEQUENCES)], schema=SEQUENCES)

        for given in batches:
            for name, text_ids in zip(given.column(0).to_pylist(), encode(given.column(1))):
                held += np.frombuffer(text_ids, "<u4").astype("<u2").tobytes() + end
                names.append(name)
                while len(held) >= width:
                    rows.append((task, number, names, length, bytes(held[:width])))
                    del held[:width]
                    number, names = number + 1, [name] if held else []
                if len(rows) >= SEQUENCES_IN_BATCH:
                    yield batch()
                    rows = []
        if held:
            n_tokens = len(held) // 2
            rows.append((task, number, names, n_tokens, bytes(held) + end * (length - n_tokens)))
        if rows:
            yield batch()

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(cut, SEQUENCES_TYPE)


def write_training_shards(docs: DataFrame, tokenizer_file: str, path: str, key: int, doc_id: str = "doc_id",
                          text: str = "text", length: int = LENGTH, end_id: int = END_ID,
                          shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all texts to ``path/shard=k/first=n`` in the order of ``key``; returns one row per sequence.

    A file holds up to ``FILE_SEQUENCES`` records, the first of them is record n of its shard.
    Columns: slot, shard, record (its place in the shard), doc_ids (documents with tokens in
    it, in order), n_tokens (without padding) and ids_crc32. A record is ``length``
    little-endian 16-bit ids and a newline that guards its end: ``2 * length + 1`` bytes.
    NULL and empty texts are ``end_id`` alone; repeated rows are written each; an empty table
    writes no shard. A vocabulary of over 65,536 ids is refused. Other columns are ignored.
    """
    if Tokenizer.from_file(tokenizer_file).get_vocab_size() > 1 << 16:
        raise ValueError("token ids do not fit 16 bits")
    spark = docs.sparkSession
    folder = new_folder(spark, "token-sequences")
    (fixed_sequences(docs, tokenizer_file, doc_id, text, length, end_id)
     .write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "6").parquet(folder))
    sequences = spark.read.schema(SEQUENCES_TYPE).parquet(folder)
    tasks = sequences.groupBy("task").agg(F.count("*").alias("sequences"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("task", F.coalesce(F.sum("sequences").over(earlier), F.lit(0)).alias("first"))
    count = sequences.count()

    @F.arrow_udf("long")
    def slot_of(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), count, key))

    placed = (sequences.join(F.broadcast(starts), "task")  # one row for each task of the first pass
              .withColumn("slot", slot_of(F.col("first") + F.col("number")))
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int")))
    record = F.col("slot") % shard_sequences
    (placed.select("shard", (record - record % FILE_SEQUENCES).alias("first"), "slot", F.col("tokens").cast("string").alias("value"))
     .repartitionByRange("shard", "first").sortWithinPartitions("shard", "first", "slot").select("shard", "first", "value")
     .write.partitionBy("shard", "first").text(path))
    return placed.select("slot", "shard", (F.col("slot") % shard_sequences).alias("record"), "doc_ids", "n_tokens",
                         F.crc32("tokens").alias("ids_crc32"))


def read_shard(spark: SparkSession, path: str, shard: int, first_record: int = 0, length: int = LENGTH) -> DataFrame:
    """The sequences of a shard from a record on: record and ids. Files that end before it are not read."""
    width = 2 * length + 1

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                records = np.frombuffer(content.as_py(), np.uint8).reshape(-1, width)
                for start in range(max(0, first_record - first), len(records), SEQUENCES_IN_BATCH):
                    some = records[start:start + SEQUENCES_IN_BATCH, :-1]
                    ids = pa.array(np.ascontiguousarray(some).view("<u2").ravel().astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first + start + np.arange(len(some))), pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * length, ids)],
                        ["record", "ids"])

    return (spark.read.format("binaryFile").option("basePath", path).load(f"{path}/shard={shard}")
            .where(F.col("first") > first_record - FILE_SEQUENCES).select(F.col("first").cast("long"), "content")
            .mapInArrow(decode, "record long, ids array<int>"))
