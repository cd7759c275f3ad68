"""Shards of near-equal size through a fixed number of virtual slots.

Every record hashes to one of thousands of slots, for good. A slot-to-shard map, a
table of one row per slot, says where each slot is stored; only the map changes when
shards are added or drift apart, and then only the slots that must move. Maps are
stored by version, so a reader can tell which map its shards were written under.

The map is made from the summed size per slot: thousands of numbers, whatever the
number of records. Null ids and texts hash and weigh like empty ones; repeated rows
share a slot. An empty table gives empty shards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 8192


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def balanced_map(sizes: Mapping[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Slot to shard: the largest slots first, each to the shard that holds least so far."""
    held, result = [0] * shards, {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        result[slot] = shard = min(range(shards), key=held.__getitem__)
        held[shard] += sizes.get(slot, 0)
    return result


def rebalanced_map(current: Mapping[int, int], sizes: Mapping[int, int], shards: int) -> dict[int, int]:
    """``current`` edited for ``shards`` shards and new sizes, moving slots from the fullest
    shard to the emptiest as long as that brings the two closer together."""
    result, held = dict(current), [0] * shards
    orphans = [s for s, shard in result.items() if shard >= shards]
    for slot, shard in result.items():
        if shard < shards:
            held[shard] += sizes.get(slot, 0)
    for slot in sorted(orphans, key=lambda s: (-sizes.get(s, 0), s)):
        result[slot] = min(range(shards), key=held.__getitem__)
        held[result[slot]] += sizes.get(slot, 0)
    while True:
        full, empty = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        gap = held[full] - held[empty]
        fitting = [s for s, shard in result.items() if shard == full and 0 < sizes.get(s, 0) < gap]
        if not fitting:
            return result
        slot = min(fitting, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        result[slot] = empty
        held[full] -= sizes[slot]
        held[empty] += sizes[slot]


def store_map(spark: SparkSession, slot_map: Mapping[int, int], folder: str, version: int) -> DataFrame:
    """Write the map as ``folder/version=N``, which must be new, and read it back."""
    path = f"{folder}/version={version}"
    spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int").coalesce(1).write.parquet(path)
    return spark.read.schema("virtual_slot int, shard int").parquet(path)


def slot_sizes(sized: DataFrame) -> dict[int, int]:
    """Summed ``size`` per ``virtual_slot``: at most as many entries as there are slots."""
    return {s: int(n) for s, n in sized.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def place(sized: DataFrame, slot_map: DataFrame, order_by: list[str]) -> DataFrame:
    """``sized`` with ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.

    Records are numbered within their virtual slot and moved on by what the shard's
    earlier slots hold, so no task has to order a whole shard.
    """
    counts = slot_map.join(sized.groupBy("virtual_slot").count(), "virtual_slot", "left")
    rows = "PARTITION BY shard ORDER BY virtual_slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    starts = counts.select("virtual_slot", "shard", F.expr(f"coalesce(sum(count) OVER ({rows}), 0)").alias("first"))
    within = F.expr(f"row_number() OVER (PARTITION BY virtual_slot ORDER BY {', '.join(order_by)}) - 1")
    numbered = sized.withColumn("slot", within.cast("bigint"))
    # One row per slot: small enough to send to every task at any size of the data.
    return numbered.join(F.broadcast(starts), "virtual_slot").withColumn("slot", F.col("slot") + F.col("first")).drop("first")
