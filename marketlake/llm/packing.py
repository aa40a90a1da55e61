"""Sequence packing by minimum bin slack.

Each task cuts its documents into full sequences and one remainder, and keeps a pool of
remainders. For every sequence it takes the longest remainder and the multiset of others that
comes closest to the capacity: a subset sum over the pool's lengths, held as the bits of one
integer, and traced back to counts per length. Nothing is shuffled or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tokens import encoder

CAPACITY = 2048
END_ID = 1
# Remainders in a task's pool (at most 16 MB of ids); sequences are filled when it is full.
POOL = 2048
ROWS_IN_BATCH = 1000

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECES_TYPE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best.

    ``counts`` holds how many pieces of each length there are. Bit s of ``sums`` says that some
    of them add up to s. The search ends early once the capacity itself can be reached.
    """
    sums, steps, limit = 1, [], (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, share = min(counts[length], capacity // length), 1
        while left:
            share = min(share, left)
            steps.append((length, share, sums))
            sums |= sums << length * share & limit
            left -= share
            share *= 2
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + share
            total -= length * share
    return chosen


class Packer:
    """The pool of remainders of one task, and its sequences so far."""

    def __init__(self, first_sequence: int, capacity: int):
        self.sequence, self.capacity = first_sequence, capacity
        self.pool: dict[int, list[tuple]] = {}
        self.counts: dict[int, int] = {}  # of the pool, by length
        self.waiting = 0

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, ids, total, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total, width = len(ids) // 4, 4 * self.capacity
        for start in range(0, len(ids), width):
            piece = (doc_id, start // 4, ids[start:start + width], total)
            if len(piece[2]) == width:
                yield from self.place([piece])
            else:
                length = len(piece[2]) // 4
                self.pool.setdefault(length, []).append(piece)
                self.counts[length] = len(self.pool[length])
                self.waiting += 1

    def fill(self, until: int) -> Iterator[tuple]:
        """Fill sequences while more than ``until`` remainders wait."""
        while self.waiting > until:
            longest = max(self.pool)
            chosen = [self._take(longest)]
            for length, count in fullest(self.counts, self.capacity - longest).items():
                chosen += [self._take(length) for _ in range(count)]
            yield from self.place(chosen)

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        self.waiting -= 1
        self.counts[length] -= 1
        if not self.pool[length]:
            del self.pool[length], self.counts[length]
        return piece


def pack_sequences(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: doc_id, start, ids, doc_tokens, sequence_id, offset.

    A document is its token ids and ``end_id``; a NULL or empty text is ``end_id`` alone. Pieces
    of at most ``capacity`` ids share a sequence of that capacity; ``start`` counts the ids of
    the document before the piece, ``offset`` those of the sequence. ``ids`` are little-endian
    unsigned 32-bit numbers. Repeated rows are packed each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode_column
        packer = Packer(TaskContext.get().partitionId() << 33, capacity)
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in
                                               zip(zip(*rows), PIECES)], schema=PIECES)

        for given in batches:
            for name, ids in zip(given.column(0).to_pylist(), encode(given.column(1))):
                rows += packer.add(name, ids + end)
                if packer.waiting >= POOL:
                    rows += packer.fill(POOL // 2)
                if len(rows) >= ROWS_IN_BATCH:
                    yield batch()
                    rows = []
        rows += packer.fill(0)
        if rows:
            yield batch()

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(pack, PIECES_TYPE)
