"""Deals documents over shards of nearly equal size by way of fixed virtual slots.

A document's slot is a hash of its id and never changes. A small table maps slots to shards.
Balancing edits that table and moves whole slots, never single documents, and each edit is
stored as a new version.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelfwise.llm.common import saved
from shelfwise.session import new_work_folder

SHARDS = 24
SLOTS = 4096
ROW_OVERHEAD = 8  # bytes of a record besides its text
MAP_SCHEMA = T.StructType([T.StructField("virtual_slot", T.IntegerType()),
                           T.StructField("shard", T.IntegerType()),
                           T.StructField("first_slot", T.LongType())])


def assign_slots(sizes: dict[int, int], shards: int,
                 current: dict[int, int] | None = None) -> dict[int, int]:
    """Maps each slot to one of `shards` so that the summed sizes are nearly equal.

    Slots stay where `current` has them unless their shard is gone or above its share; then
    its smallest slots move until it fits. Freed slots go, largest first, to the shard that
    has least. Without `current` all slots are dealt this way.
    """
    share = sum(sizes.values()) / shards
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    free = []
    for slot in sizes:
        held.get((current or {}).get(slot, -1), free).append(slot)
    placed, filled = {}, []
    for shard, slots in held.items():
        slots.sort(key=lambda slot: (-sizes[slot], slot))
        total = sum(sizes[slot] for slot in slots)
        while slots and total > share:
            free.append(slots.pop())
            total -= sizes[free[-1]]
        placed.update(dict.fromkeys(slots, shard))
        filled.append((total, shard))
    heapq.heapify(filled)
    for slot in sorted(free, key=lambda slot: (-sizes[slot], slot)):
        total, shard = filled[0]
        placed[slot] = shard
        heapq.heapreplace(filled, (total + sizes[slot], shard))
    return placed


class SlotMap:
    """The versions of a slot-to-shard map, each a small table in one folder."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder

    def store(self, version: int, rows: list[tuple[int, int, int]]) -> DataFrame:
        path = f"{self.folder}/version={version}"
        self.spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
        return self.read(version)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(MAP_SCHEMA).parquet(f"{self.folder}/version={version}")


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS,
                    slot_map: SlotMap | None = None, version: int = 1) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard, slot (its place there) and virtual_slot.

    The map is balanced by bytes and stored as `version`; the version before it, if there is
    one, is edited rather than replaced. A NULL text has the size and checksum of an empty
    one. Rows that repeat an id share a virtual slot; rows without an id share one as well,
    spread by their text. Only doc_id and text are read.
    """
    slot_map = slot_map or SlotMap(docs.sparkSession, new_work_folder(docs.sparkSession, "slots"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    spread = F.when(F.col("doc_id").isNull(), F.crc32(text))
    digest = saved(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("long"), spread), F.lit(slots)).cast("int")
        .alias("virtual_slot")), "record-sizes")
    # At most `slots` rows, however many documents there are.
    totals = digest.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    sizes, counts = ({row[0]: row[i] for row in totals} for i in (1, 2))
    before = ({row["virtual_slot"]: row["shard"] for row in slot_map.read(version - 1).collect()}
              if version > 1 else None)
    rows, filled = [], dict.fromkeys(range(shards), 0)
    for slot, shard in sorted(assign_slots(sizes, shards, before).items()):
        rows.append((slot, shard, filled[shard]))
        filled[shard] += counts[slot]
    placed = slot_map.store(version, rows)
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (digest.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(placed), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("place")).alias("slot"), "virtual_slot"))
