"""Walking parent links (employee -> manager) at any depth.

Two distributed algorithms, both a short driver loop of DataFrame joins
whose number of rounds grows with the depth of the hierarchy, never with the
number of rows:

* :func:`chain_tops` uses pointer jumping: every round each unresolved node
  jumps to its ancestor's ancestor, doubling the distance covered, so a chain
  of length L resolves in about log2(L) rounds. A node still unresolved after
  its jump distance exceeds the number of nodes sits on or leads into a
  cycle.
* :func:`descendant_counts` sums subtree sizes bottom-up, one tree level per
  round, touching every node once, and takes each cycle as one node.

Every round's state is cut from its lineage with ``checkpoint()`` into the
session's shared checkpoint folder, so plans stay small and a lost executor
recomputes one round, not the whole loop. Joins on the ancestor key can be
skewed (a top manager is everyone's ancestor); adaptive execution splits the
hot partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir, work_root

ROOT, BROKEN, OPEN, CYCLE = "root", "broken", "open", "cycle"


def _edges(df: DataFrame, node: str, parent: str) -> DataFrame:
    return df.select(F.col(node).alias("node"), F.col(parent).alias("parent")).dropDuplicates(["node"])


def chain_tops(df: DataFrame, node: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """Per node: the top of its parent chain and the steps to reach it.

    Columns ``node``, ``top``, ``depth``, ``status``. ``status`` is ``root``
    when a node with NULL parent was reached (``depth`` 0 for such a node),
    ``broken`` when the chain reaches a parent that is not a node, and
    ``cycle`` when it returns to a node already visited; ``top`` and ``depth``
    are NULL unless the status is ``root``. ``level`` is the number of steps to
    the last known node of the chain (NULL for ``cycle``).
    """
    spark = df.sparkSession
    work_root(spark)
    edges = _edges(df, node, parent).checkpoint()
    n_nodes = edges.count()
    known = edges.select(F.col("node").alias("_p"), F.lit(True).alias("_known"))
    state = (
        edges.join(known, edges.parent == known._p, "left")
        .select(
            "node",
            F.when(F.col("parent").isNull(), F.lit(ROOT))
            .when(F.col("_known").isNull(), F.lit(BROKEN))
            .otherwise(F.lit(OPEN))
            .alias("status"),
            F.when(F.col("parent").isNull(), F.col("node")).alias("top"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
            F.col("parent").alias("anc"),
        )
        .checkpoint()
    )
    while not state.filter(F.col("status") == OPEN).isEmpty():
        done = state.filter(F.col("status") != OPEN)
        open_ = state.filter(F.col("status") == OPEN).alias("o")
        a = state.alias("a")
        stepped = open_.join(a, F.col("o.anc") == F.col("a.node")).select(
            F.col("o.node").alias("node"),
            F.col("a.status").alias("_as"),
            F.col("a.top").alias("_at"),
            (F.col("o.dist") + F.col("a.dist")).alias("dist"),
            F.col("a.anc").alias("_aa"),
        )
        nxt = stepped.select(
            "node",
            F.when(F.col("_as") == OPEN, F.when(F.col("dist") > n_nodes, F.lit(CYCLE)).otherwise(F.lit(OPEN)))
            .otherwise(F.col("_as"))
            .alias("status"),
            F.when(F.col("_as") == ROOT, F.col("_at")).alias("top"),
            "dist",
            F.when(F.col("_as") == OPEN, F.col("_aa")).alias("anc"),
        )
        state = done.unionByName(nxt).checkpoint()
    return state.select(
        "node",
        F.when(F.col("status") == ROOT, F.col("top")).alias("top"),
        F.when(F.col("status") == ROOT, F.col("dist")).cast("int").alias("depth"),
        "status",
        # Steps to the last known node of the chain (the root, or the node whose parent is unknown).
        F.when(F.col("status") == ROOT, F.col("dist"))
        .when(F.col("status") == BROKEN, F.col("dist") - 1)
        .cast("int")
        .alias("level"),
    )


def _acyclic_counts(links: DataFrame, tops: DataFrame, work: str) -> DataFrame:
    """All descendants of nodes whose chains end (no cycle), bottom-up by level.

    A node's count is the sum over its children of one plus the child's
    count. Nodes are stored partitioned by level, so each round reads one
    level and every node is handled once; rounds equal the tree height.
    """
    spark = links.sparkSession
    acyclic = tops.filter(F.col("status") != CYCLE).select("node", "level")
    levels = acyclic.join(links.select("node", "parent"), "node", "left")
    path = f"{work}/levels"
    levels.write.partitionBy("level").parquet(path)
    stored = spark.read.parquet(path)
    top_level = stored.agg(F.max("level")).collect()[0][0]
    carry = None
    parts = []
    for level in range(top_level or 0, 0, -1):
        nodes = stored.filter(F.col("level") == level).select("node", "parent")
        sized = nodes if carry is None else nodes.join(carry, "node", "left")
        size = F.lit(0).cast("long") if carry is None else F.coalesce(F.col("all"), F.lit(0).cast("long"))
        carry = (
            sized.filter(F.col("parent").isNotNull())
            .groupBy(F.col("parent").alias("node"))
            .agg(F.sum(size + 1).alias("all"))
            .checkpoint()
        )
        parts.append(carry)
    if not parts:
        return spark.createDataFrame([], "node bigint, all bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _cycles(links: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Cycles among nodes whose chains all enter one: each member's ``cycle``, and each cycle's ``all``.

    Every node jumps along its chain, twice as far each round, until it must be
    on a cycle; the places where nodes land are then the members, and the least
    node seen on the way round names the cycle. ``all`` counts the nodes whose
    chains enter the cycle, without the one that asks.
    """
    jumps = links.select("node", F.col("parent").alias("far"), F.col("node").alias("least")).checkpoint()
    reach = 1
    while reach < 2 * size:
        ahead = jumps.select(F.col("node").alias("far"), F.col("far").alias("next"), F.col("least").alias("other"))
        jumps = jumps.join(ahead, "far").select("node", F.col("next").alias("far"), F.least("least", "other").alias("least"))
        jumps, reach = jumps.checkpoint(), 2 * reach
    landed = jumps.groupBy("far").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("far", "node")
    members = landed.join(jumps.select("node", F.col("least").alias("cycle")), "node")
    sizes = members.groupBy("cycle").agg((F.sum("n") - 1).alias("all"))
    return members.select("node", "cycle"), sizes


def descendant_counts(df: DataFrame, node: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """Per node that is the parent of another node: direct and all descendants.

    ``direct`` counts distinct other nodes whose parent it is; ``all`` counts
    distinct nodes reachable downward any number of steps, never the node
    itself even inside a cycle. Nodes are counted bottom-up, one tree level per
    round. The members of a cycle all have the same descendants, every node whose
    chain enters it, so a cycle is counted as one node, and the trees below it
    like any other.
    """
    spark = df.sparkSession
    work_root(spark)
    work = new_work_dir(spark, "descendants")
    edges = _edges(df, node, parent).checkpoint()
    nodes = edges.select(F.col("node").alias("_n"))
    # Only links to known nodes can be followed.
    links = edges.join(nodes, edges.parent == nodes._n, "left_semi").checkpoint()
    tops = chain_tops(edges, "node", "parent").checkpoint()
    cyclic = tops.filter(F.col("status") == CYCLE).select("node")
    caught = cyclic.count()
    if caught:
        members, sizes = _cycles(links.join(cyclic, "node", "left_semi"), caught)
        members = members.join(sizes, "cycle").select("node", "all").checkpoint()
        # With their own links cut, the members are the tops of the trees below them.
        trees = links.join(members, "node", "left_anti")
        cut = members.select("node", F.lit(None).cast("long").alias("parent"))
        below = chain_tops(trees.join(cyclic, "node", "left_semi").union(cut), "node", "parent")
        tops = tops.filter(F.col("status") != CYCLE).union(below).checkpoint()
        counts = _acyclic_counts(trees, tops, work).join(members, "node", "left_anti").union(members)
    else:
        counts = _acyclic_counts(links, tops, work)
    others = links.filter(F.col("node") != F.col("parent"))
    direct = others.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("direct"))
    return direct.join(counts, "node", "left").select(
        "node", "direct", F.coalesce(F.col("all"), F.lit(0)).cast("long").alias("all")
    )
