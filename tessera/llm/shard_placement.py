"""Placement of rows on shards through a table that the shards fill in turns.

Each shard prefers the slots of a prime-sized table in an order of its own, a
permutation set by its name. The shards take turns, each claiming its next
preferred free slot, until the table is full; so they get equal parts, or parts
in proportion to their weights. A row goes to the shard that owns the slot of
its hashed key. When a shard leaves or joins, few rows of the others move.
"""

from __future__ import annotations

from collections.abc import Mapping

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# A prime. Shards' parts differ by about (number of shards) / SLOTS.
SLOTS = 65_537


def fill_slots(shards: Mapping[str, float], slots: int = SLOTS) -> list[str]:
    """The owner of each slot. ``shards`` maps names to weights over 0; ``slots`` is prime.

    The order of ``shards`` doesn't matter.
    """
    if not shards or min(shards.values()) <= 0:
        raise ValueError("shards with weights over 0 are needed")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be a prime of at least {len(shards)}, not {slots}")
    names = sorted(shards)
    most = max(shards.values())
    place = {n: xxhash.xxh3_64_intdigest(n, 1) % slots for n in names}
    step = {n: xxhash.xxh3_64_intdigest(n, 2) % (slots - 1) + 1 for n in names}
    turns = dict.fromkeys(names, 0.0)
    owners: list[str | None] = [None] * slots
    free = slots
    while True:
        for name in names:
            turns[name] += shards[name] / most  # lighter shards sit some turns out
            if turns[name] < 1:
                continue
            turns[name] -= 1
            while owners[place[name]] is not None:
                place[name] = (place[name] + step[name]) % slots
            owners[place[name]] = name
            free -= 1
            if not free:
                return owners


def place_rows(df: DataFrame, owners: list[str], key: Column) -> DataFrame:
    """``df`` with ``slot`` and ``shard``, by the hash of ``key``.

    ``owners`` comes from :func:`fill_slots`; it has as many rows as the table
    has slots, whatever the size of ``df``, and so is broadcast. Equal keys
    share a shard. Columns that already have one of the new names are replaced.
    """
    table = df.sparkSession.createDataFrame(list(enumerate(owners)), "slot int, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(len(owners))).cast("int")
    return df.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def document_shards(spark: SparkSession, base_dir: str, shards: int = 64) -> DataFrame:
    """The shard of every document: ``doc_id``, ``slot``, ``shard``.

    Documents are placed by id; those without one by source and length, so that
    they don't all meet in one shard.
    """
    docs = read_table(spark, base_dir, "documents")
    key = F.coalesce(F.col("doc_id"), F.xxhash64("source", "n_chars"))
    owners = fill_slots({f"shard-{i:04d}": 1.0 for i in range(shards)})
    return place_rows(docs, owners, key).select("doc_id", "slot", "shard")
