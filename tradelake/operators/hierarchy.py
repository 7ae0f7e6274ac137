"""Ancestors in a parent-pointer hierarchy: the nearest flagged one, or all.

Each node walks up through its parent until it meets a node with the flag
set (a client in the customer hierarchy). The walk ends without a result
at a null parent, at a parent id missing from the table, or when it
repeats a node. Depth has no fixed limit.

The walk is done by pointer jumping: every round joins each unresolved
node with the state of the node it points at, doubling the distance
covered, so a hierarchy of depth D resolves in about log2(D) joins. A
walk that has covered more steps than there are nodes must have repeated
one, which ends it without a result. Each round is checkpointed to keep
the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import cut_lineage

FOUND, ENDED, OPEN = "F", "E", "O"


def nearest_flagged_ancestor(nodes: DataFrame, id_col: str, parent_col: str, flag: str) -> DataFrame:
    """``(node_id, ancestor_id, depth)`` for every distinct node id.

    ``flag`` is a boolean SQL expression over the node's columns. The
    ancestor may be the node itself (depth 0); ancestor and depth are null
    when the walk finds no flagged node.
    """
    base = (
        nodes.select(F.col(id_col).alias("node_id"), F.col(parent_col).alias("parent_id"),
                     F.coalesce(F.expr(flag), F.lit(False)).alias("flagged"))
        .where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.max("flagged").alias("flagged"), F.min("parent_id").alias("parent_id"))
    )
    state = base.select(
        "node_id",
        F.when(F.col("flagged"), F.lit(FOUND)).when(F.col("parent_id").isNull(), F.lit(ENDED))
        .otherwise(F.lit(OPEN)).alias("status"),
        F.when(F.col("flagged"), F.col("node_id")).otherwise(F.col("parent_id")).alias("target"),
        F.when(F.col("flagged"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("steps"),
    )
    state = cut_lineage(state)
    n_nodes = state.count()
    while True:
        open_rows = state.where(F.col("status") == OPEN)
        if open_rows.isEmpty():
            break
        ahead = state.select(F.col("node_id").alias("a_id"), F.col("status").alias("a_status"),
                             F.col("target").alias("a_target"), F.col("steps").alias("a_steps"))
        moved = open_rows.join(ahead, open_rows["target"] == ahead["a_id"], "left")
        steps = F.col("steps") + F.coalesce(F.col("a_steps"), F.lit(0))
        status = (
            F.when(F.col("a_id").isNull(), F.lit(ENDED))
            .when(F.col("a_status") == OPEN, F.when(steps >= n_nodes, F.lit(ENDED)).otherwise(F.lit(OPEN)))
            .otherwise(F.col("a_status"))
        )
        moved = moved.select(
            "node_id", status.alias("status"),
            F.when(F.col("a_id").isNull(), F.lit(None)).otherwise(F.col("a_target")).alias("target"),
            steps.alias("steps"),
        )
        state = cut_lineage(state.where(F.col("status") != OPEN).unionByName(moved))
    return state.select(
        "node_id",
        F.when(F.col("status") == FOUND, F.col("target")).alias("ancestor_id"),
        F.when(F.col("status") == FOUND, F.col("steps")).cast("int").alias("depth"),
    )


def ancestor_paths(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``(node_id, ancestors, path_end)`` for every distinct node id, the parent first.

    The walk ends as ROOT at a null parent, as MISSING at a parent without a
    row, and as LOOP before it repeats a node. Every round appends the path of
    the node that the walk has reached, which doubles its length.
    """
    base = nodes.select(F.col(id_col).alias("node_id"), F.col(parent_col).alias("ahead")).where(F.col("node_id").isNotNull())
    state = cut_lineage(base.groupBy("node_id").agg(F.min("ahead").alias("ahead")).select(
        "node_id", "ahead", F.array().cast("array<bigint>").alias("ancestors"),
        F.when(F.col("ahead").isNull(), "ROOT").otherwise("OPEN").alias("path_end")))
    while not (walking := state.where("path_end = 'OPEN'")).isEmpty():
        reached = state.select(F.col("node_id").alias("r_id"), F.col("ahead").alias("r_ahead"),
                               F.col("ancestors").alias("r_ancestors"), F.col("path_end").alias("r_end"))
        joined = walking.join(reached, F.col("ahead") == F.col("r_id"), "left")
        walk = F.concat(F.array("node_id"), "ancestors", F.array("r_id"), "r_ancestors")
        # All that follows a repeated node has been met before, so the distinct nodes are the path up to it.
        met = F.array_distinct("walk")
        moved = joined.withColumn("walk", F.when(F.col("r_id").isNotNull(), walk)).select(
            "node_id", F.col("r_ahead").alias("ahead"),
            F.coalesce(F.slice(met, F.lit(2), F.size(met)), "ancestors").alias("ancestors"),
            F.when(F.col("r_id").isNull(), "MISSING").when(F.size(met) < F.size("walk"), "LOOP").otherwise(F.col("r_end"))
            .alias("path_end"))
        state = cut_lineage(state.where("path_end <> 'OPEN'").unionByName(moved))
    return state.select("node_id", "ancestors", "path_end")
