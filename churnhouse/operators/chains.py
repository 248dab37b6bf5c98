"""Resolving replacement chains by pointer doubling.

Each invoice may name an earlier invoice it replaces; following those links
leads back to the original. Walking a chain one link per join would take as
many joins as the longest chain. Pointer doubling instead lets every node
jump to its pointer's pointer each round, so a chain of length L resolves in
about log2(L) rounds of one shuffle join each.

Only invoices that link, or are linked to, take part; every other invoice is
its own root at depth 0. Most invoices replace none, and in a join their NULL
links would all meet in one task. Each round's state is checkpointed
to the shared checkpoint folder, so lineage stays short and a lost executor
costs one round, not the whole history.

Cycles: a node still unresolved after ``k`` rounds has walked ``2**k`` links
without reaching an end. All nodes on the first half of that walk were
unresolved a round earlier, so once ``2**(k-1)`` reaches the number of nodes
unresolved a round earlier, the walk must have repeated a node: every
remaining node is on or leads into a cycle, and the loop stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.session import materialize

CHAIN_SCHEMA = "id bigint, root bigint, depth bigint, dangling bigint"


def resolve_chains(nodes: DataFrame, node: str, previous: str) -> DataFrame:
    """Resolve the chain of every node.

    ``nodes`` has one row per node id (``node``) and the id it links back to
    (``previous``, may be NULL or absent). Returns ``id, root, depth,
    dangling``: the node reached by following links until a link is NULL or
    absent, the number of links followed, and the last node's link when it
    names an absent node. Nodes on or leading into a cycle get NULL root,
    depth and dangling.
    """
    ids = nodes.select(F.col(node).alias("id")).filter("id is not null")
    links = materialize(_links(nodes, node, previous))
    present = materialize(ids.join(links.select(F.col("prev").alias("id")).distinct(), "id", "left_semi").distinct())
    found = present.select(F.col("id").alias("prev"), F.lit(True).alias("_present"))
    linked = materialize(
        links.join(found, "prev", "left").select("id", "prev", F.when(F.col("_present"), F.col("prev")).alias("nxt"))
    )

    # State: current pointer, links walked so far, and whether the pointer
    # has reached an end (a node without a present link).
    state = linked.select(
        "id",
        F.coalesce("nxt", "id").alias("ptr"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        F.col("nxt").isNull().alias("done"),
    )
    originals = present.join(linked, "id", "left_anti")
    state = materialize(
        state.unionByName(
            originals.select(
                "id", F.col("id").alias("ptr"), F.lit(0).cast("bigint").alias("dist"), F.lit(True).alias("done")
            )
        )
    )

    unresolved_before = state.filter(~F.col("done")).count()
    walked = 1  # links each unresolved node has walked so far
    while unresolved_before > 0:
        active = state.filter(~F.col("done"))
        lookup = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("_ptr2"),
            F.col("dist").alias("_dist2"),
            F.col("done").alias("_done2"),
        )
        jumped = active.join(lookup, "ptr", "inner").select(
            "id",
            F.col("_ptr2").alias("ptr"),
            (F.col("dist") + F.col("_dist2")).alias("dist"),
            F.col("_done2").alias("done"),
        )
        state = materialize(state.filter(F.col("done")).unionByName(jumped))
        walked *= 2
        unresolved = state.filter(~F.col("done")).count()
        if unresolved == 0 or walked // 2 >= unresolved_before:
            break
        unresolved_before = unresolved

    dangling = linked.filter("nxt is null").select(F.col("id").alias("ptr"), F.col("prev").alias("dangling"))
    resolved = state.join(dangling, "ptr", "left").select(
        "id",
        "done",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
        F.when(F.col("done"), F.col("dangling")).alias("dangling"),
    )
    alone = F.col("done").isNull()
    return ids.distinct().join(resolved, "id", "left").select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("root")).alias("root"),
        F.when(alone, 0).otherwise(F.col("depth")).cast("bigint").alias("depth"),
        "dangling",
    )


def _links(nodes: DataFrame, node: str, previous: str) -> DataFrame:
    """``id`` and ``prev`` of every node that names another; of several links, the least id counts."""
    named = nodes.select(F.col(node).alias("id"), F.col(previous).alias("prev"))
    return named.filter("id is not null and prev is not null").groupBy("id").agg(F.min("prev").alias("prev"))


def chain_summary(chains: DataFrame, nodes: DataFrame, node: str, previous: str) -> DataFrame:
    """Per root with at least one replacement: members, deepest depth, and
    heads (members no other node links to)."""
    linked_to = _links(nodes, node, previous).select(F.col("prev").alias("id")).distinct()
    flagged = (
        chains.filter(F.col("root").isNotNull())
        .join(linked_to.withColumn("_linked", F.lit(True)), "id", "left")
        # Nodes on their own have no tree to count.
        .filter((F.col("depth") > 0) | F.col("_linked"))
    )
    return (
        flagged.groupBy("root")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.max("depth").alias("max_depth"),
            F.count_if(F.col("_linked").isNull()).alias("heads"),
        )
        .filter(F.col("max_depth") >= 1)
    )
