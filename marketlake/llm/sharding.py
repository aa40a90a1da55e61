"""Shards of nearly equal size through fixed virtual slots.

Records hash into a fixed number of slots. A small table maps slots to shards; balancing moves
whole slots by editing that table, and every edit is a new version of it. Records never
change their slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.llm.storage import store

SLOTS = 8192


def with_slots(records: DataFrame, key: list[str], size: str, slots: int = SLOTS) -> DataFrame:
    """Each record as the struct ``row``, with its size, key hash, copy number and virtual slot.

    The slot is a hash of the key columns (NULLs included). Further records with the same key are
    its copies 1, 2, ... and hash their number too, so they spread over the slots. Copies are
    counted task by task, so that no task takes all records of a key. The records are stored
    first: their task and place in it stay the same however often they are read.
    """
    rows = store(records.select(F.struct("*").alias("row"), F.col(size).alias("size"), F.xxhash64(*key).alias("key"),
                                F.monotonically_increasing_id().alias("id")), "shard-records")
    rows = rows.withColumn("task", F.shiftright("id", 33))
    earlier_tasks = Window.partitionBy("key").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("key", "task").agg(F.count("*").alias("n"))
               .select("key", "task", F.coalesce(F.sum("n").over(earlier_tasks), F.lit(0)).alias("earlier")))
    in_task = F.row_number().over(Window.partitionBy("key", "task").orderBy("id"))
    spread = F.when(F.col("copy") == 0, F.col("key")).otherwise(F.xxhash64("key", "copy"))
    return (rows.join(earlier, ["key", "task"]).select("row", "size", "key", (F.col("earlier") + in_task - 1).alias("copy"))
            .withColumn("virtual_slot", F.pmod(spread, F.lit(slots)).cast("int")))


def slot_totals(records: DataFrame) -> DataFrame:
    """Rows and bytes of each slot that has records: at most as many rows as there are slots."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def balanced_map(totals: dict[int, int], shards: int, current: dict[int, int] | None = None,
                 slots: int = SLOTS) -> dict[int, int]:
    """The shard of every slot, with nearly equal bytes in each shard.

    Without a current map, slots go to the emptiest shard, largest first. With one, slots move
    from the fullest shard to the emptiest for as long as a move narrows their gap, so most
    slots stay where they are.
    """
    if current is None:
        heap = [(0, shard) for shard in range(shards)]
        chosen = {}
        for slot in sorted(range(slots), key=lambda s: (-totals.get(s, 0), s)):
            filled, shard = heapq.heappop(heap)
            chosen[slot] = shard
            heapq.heappush(heap, (filled + totals.get(slot, 0), shard))
        return chosen
    chosen = dict(current)
    members: dict[int, set[int]] = {shard: set() for shard in range(shards)}
    for slot, shard in chosen.items():
        members[shard].add(slot)
    filled = {shard: sum(totals.get(slot, 0) for slot in own) for shard, own in members.items()}
    while True:
        full, empty = max(filled, key=filled.get), min(filled, key=filled.get)
        gap = filled[full] - filled[empty]
        fitting = [slot for slot in members[full] if 0 < totals.get(slot, 0) < gap]
        if not fitting:
            return chosen
        slot = min(fitting, key=lambda s: (abs(gap - 2 * totals[s]), s))
        chosen[slot] = empty
        members[full].remove(slot)
        members[empty].add(slot)
        filled[full] -= totals[slot]
        filled[empty] += totals[slot]


def save_map(spark: SparkSession, path: str, version: int, chosen: dict[int, int]) -> None:
    """Add a version of the slot map; earlier versions stay."""
    (spark.createDataFrame(sorted(chosen.items()), "virtual_slot int, shard int").coalesce(1)
     .write.parquet(f"{path}/version={version}"))


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A version of the slot map (virtual_slot, shard), the newest by default."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    wanted = F.lit(version) if version is not None else versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == wanted).select("virtual_slot", "shard")


def assign_shards(records: DataFrame, key: list[str], size: str, shards: int, map_path: str,
                  rebalance: bool = False, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` (gapless from 0 in each shard) to records.

    A new ``map_path`` gets version 1 of its map. With ``rebalance``, the newest version there is
    edited for the records given, and saved as the next version if a slot moved. Records with equal
    keys spread over the slots like any others. An empty table gets an empty result and a map all the same. Records
    are numbered slot by slot, so no task sorts a whole shard. Input columns named virtual_slot,
    shard or position are replaced.
    """
    spark = records.sparkSession
    kept = [F.col("row")[name].alias(name) for name in records.columns if name not in ("virtual_slot", "shard", "position")]
    placed = with_slots(records, key, size, slots)
    found = {row.virtual_slot: row for row in slot_totals(placed).collect()}
    totals = {slot: row.bytes or 0 for slot, row in found.items()}
    version, current = 0, None
    if rebalance:
        version = spark.read.parquet(map_path).agg(F.max("version")).first()[0]
        current = {row.virtual_slot: row.shard for row in load_map(spark, map_path, version).collect()}
    chosen = balanced_map(totals, shards, current, slots)
    if chosen != current:
        save_map(spark, map_path, version + 1, chosen)
    before, rows = dict.fromkeys(range(shards), 0), []
    for slot in sorted(found):
        rows.append((slot, chosen[slot], before[chosen[slot]]))
        before[chosen[slot]] += found[slot].rows
    starts = spark.createDataFrame(rows, "virtual_slot int, shard int, first_position long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key", "copy"))
    return (placed.withColumn("in_slot", in_slot - 1).join(F.broadcast(starts), "virtual_slot")
            .select(*kept, "virtual_slot", "shard", (F.col("in_slot") + F.col("first_position")).alias("position")))


def write_shards(records: DataFrame, path: str) -> None:
    """Write records with ``shard`` and ``position`` as one folder per shard, in order of position.

    Shards are dealt out by ranges of position, so a shard is written by several tasks.
    """
    (records.repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")
     .write.partitionBy("shard").parquet(path))
