"""For each row, the rows whose sets have most in common with its own.

Equal sets are handled once: rows with the same set have the same neighbours,
but for themselves. Different sets are compared in rounds of falling similarity.
Two sets that are similar enough for a round must share one of their rarest
items, so only sets that do are compared. What has found enough neighbours is
done; the last round compares the rest with every set that shares any item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import saved

# The least similarity of each round, in tenths.
ROUNDS = (7, 4, 0)


def _rarest(items: str, tenths: int) -> Column:
    """The items of which a set shares one with each set that is at least so similar."""
    size = F.size(items)
    return F.slice(items, 1, size - F.ceil(size * tenths / F.lit(10)).cast("int") + 1)


def _ordered_by_rarity(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``items``, the rarest first."""
    each = sets.select("set_id", F.explode("items").alias("item"))
    uses = each.groupBy("item").agg(F.count("*").alias("uses"))
    ordered = F.sort_array(F.collect_list(F.struct("uses", "item")))
    return each.join(uses, "item").groupBy("set_id").agg(ordered["item"].alias("items"))


def _neighbours(wanted: DataFrame, sets: DataFrame, members: DataFrame, tenths: int, count: int) -> DataFrame:
    """Up to ``count`` nearest members for each set of ``wanted``, of those that are similar enough for the round."""
    key = _rarest("items", tenths)
    # Few rows can make many pairs, so they are spread over more tasks than their size asks for.
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = wanted.repartition(tasks).select("set_id", "items", key.alias("keys")).withColumn("key", F.explode("keys"))
    right = sets.select(F.col("set_id").alias("other_id"), F.col("items").alias("other"), key.alias("other_keys"))
    right = right.withColumn("key", F.explode("other_keys"))
    shared = F.size(F.array_intersect("items", "other"))
    union = F.size("items") + F.size("other") - shared
    # Two sets meet at each key that both have; the first one counts.
    once = F.array_intersect("keys", "other_keys")[0] == F.col("key")
    pairs = left.join(right, "key").where(once).select("set_id", "other_id", shared.alias("shared"), union.alias("union"))
    near = pairs.where(F.col("shared") * 10 >= F.col("union") * tenths).join(members, "other_id")
    near = near.select("set_id", "id", "shared", (F.col("shared") / F.col("union")).alias("similarity"))
    # The planner keeps the best of each task before the shuffle.
    order = Window.partitionBy("set_id").orderBy(F.desc("similarity"), "id")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def most_similar(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other rows most similar to each row of ``rows`` (``id``, ``items``), best first.

    Similarity is the number of items that both have, divided by the number that
    at least one has. Ids are unique, and items are distinct and not missing. Equally
    similar rows come in order of their ids. Rows that share no item are never
    similar, so some rows have fewer than ``k``; those without items have none.

    Columns: ``id``, ``rank`` (from 1), ``similar_id``, ``shared`` and ``similarity``.
    """
    rows = rows.select("id", F.sort_array("items").alias("items")).where(F.size("items") > 0)
    sets = rows.groupBy("items").agg(F.min("id").alias("set_id"))
    placed = saved(rows.join(sets, "items").select("id", "set_id"), "set-members")
    sets = saved(_ordered_by_rarity(sets), "sets")
    # One more than k of each set, as a row's own is left out.
    order = Window.partitionBy("set_id").orderBy("id")
    members = placed.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    members = saved(members.select(F.col("set_id").alias("other_id"), "id"), "nearest-members")
    wanted, found = sets, []
    for tenths in ROUNDS:
        near = saved(_neighbours(wanted, sets, members, tenths, k + 1), "neighbours")
        full = near.where(F.col("place") == k + 1).select("set_id")
        found.append(near.join(full, "set_id", "left_semi") if tenths else near)
        wanted = saved(wanted.join(full, "set_id", "left_anti"), "sets-left")
    lists = reduce(DataFrame.union, found).groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("id").alias("similar_id"), "shared", "similarity"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda n: n["similar_id"] != F.col("id")), 1, k)
    ranked = placed.join(saved(lists, "neighbour-lists"), "set_id").select("id", F.posexplode(others).alias("pos", "n"))
    return ranked.select("id", (F.col("pos") + 1).alias("rank"), "n.similar_id", "n.shared", "n.similarity")
