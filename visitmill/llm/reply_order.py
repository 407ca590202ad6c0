"""Depth-first ordering of trees, by sorting root paths for small trees and by Euler tour list ranking for the rest.

An Euler tour enters and exits every node once. Each step stores only its source and target pointers, where a pointer
is a node and the number of its children already visited. Joining each step to its predecessor (pointer jumping)
doubles the span of its partial sums, so a tree of n nodes takes log2(2n) joins, none of which has a hot key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from visitmill.llm.running_totals import with_running_count
from visitmill.runtime import checkpoint

NO_PARENT = -1
# Running counts over siblings are computed in blocks of 2 ** BLOCK_BITS node ids.
BLOCK_BITS = 12

_ALL_DONE = -1


def _tour_pointer(node_col: str, n_visited: Column) -> Column:
    return struct(
        col(node_col).cast("bigint").alias("node"),
        n_visited.cast("bigint").alias("n_done"),
    )


def order_by_paths(nodes: DataFrame) -> DataFrame:
    """Add each node's zero-based ``position`` and ``depth`` in one shuffle. Siblings are ordered by node id.

    ``nodes`` must have ``tree``, ``node`` and ``parent``, numbered from 0 with parents before their children. Each tree
    is collected into a single row, so the caller must bound its size.
    """

    def append_path(paths: Column, member: Column) -> Column:
        parent_path = coalesce(
            get(paths, member.parent.cast("int")), array().cast("array<int>")
        )
        return array_append(paths, array_append(parent_path, member.node.cast("int")))

    member = struct("node", *nodes.drop("tree", "node").columns)
    trees = nodes.groupBy("tree").agg(sort_array(collect_list(member)).alias("members"))
    paths = sort_array(
        aggregate("members", array().cast("array<array<int>>"), append_path)
    )

    def build_ranked_node(path: Column, position: Column) -> Column:
        node = col("members")[element_at(path, -1)]
        return node.withField("position", position.cast("bigint")).withField(
            "depth", (size(path) - 1).cast("bigint")
        )

    return trees.select("tree", inline(transform(paths, build_ranked_node)))


def order_by_euler_tour(nodes: DataFrame) -> DataFrame:
    """Order trees of any size and shape as ``order_by_paths`` does. ``nodes`` must also have ``tree_size``."""
    nodes = checkpoint(nodes)
    steps = checkpoint(_build_euler_tour(nodes))
    span = 1
    ranked_steps = []
    max_tour_length = 2 * (nodes.agg(F.max("tree_size")).first()[0] or 0)
    while span < max_tour_length - 1:
        is_ranked = span >= 2 * col("tree_size") - 1
        ranked_steps.append(steps.filter(is_ranked))
        steps = checkpoint(_pointer_jump(steps.filter(~is_ranked)))
        span = 2 * span
    entry_steps = reduce(DataFrame.unionByName, ranked_steps, steps).filter(
        "node IS NOT NULL"
    )
    ranks = entry_steps.selectExpr(
        "tree", "node", "n_entered - 1 AS position", "descent - 1 AS depth"
    )
    return nodes.join(ranks, ["tree", "node"])


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build an entry step and an exit step for each node. ``node`` is null on exit steps."""
    siblings = nodes.withColumn("block", shiftright("node", BLOCK_BITS))
    parents = nodes.selectExpr(
        "tree", "parent AS node", "true AS has_children"
    ).distinct()
    indexed = with_running_count(siblings, ["tree", "parent"], ["node"]).join(
        parents, ["tree", "node"], "left"
    )

    def build_step(
        node: Column, source: Column, target: Column, n_entered: int, depth_delta: int
    ) -> Column:
        sums = (
            lit(n_entered).cast("bigint").alias("n_entered"),
            lit(depth_delta).cast("bigint").alias("descent"),
        )
        return struct(
            node.cast("bigint").alias("node"),
            source.alias("origin"),
            target.alias("goal"),
            *sums,
        )

    sibling_index = col("before")
    entry_target = _tour_pointer(
        "node", when(col("has_children"), 0).otherwise(_ALL_DONE)
    )
    exit_target = _tour_pointer(
        "parent",
        when(sibling_index + 1 < col("total"), sibling_index + 1).otherwise(_ALL_DONE),
    )
    entry_step = build_step(
        col("node"), _tour_pointer("parent", sibling_index), entry_target, 1, 1
    )
    exit_step = build_step(
        lit(None), _tour_pointer("node", lit(_ALL_DONE)), exit_target, 0, -1
    )
    return indexed.select("tree", "tree_size", inline(array(entry_step, exit_step)))


def _pointer_jump(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, merging each step's span with the span immediately before it."""
    is_complete = (col("own.origin.node") == NO_PARENT) & (
        col("own.origin.n_done") == 0
    )
    # All complete spans start at the same pointer, so join each to itself instead to avoid a hot key.
    join_key = when(is_complete, col("own.goal")).otherwise(col("own.origin"))
    join_condition = (col("own.tree") == col("earlier.tree")) & (
        join_key == col("earlier.goal")
    )
    sums = (
        (
            col(f"own.{name}") + when(is_complete, 0).otherwise(col(f"earlier.{name}"))
        ).alias(name)
        for name in ("n_entered", "descent")
    )
    joined = steps.alias("own").join(steps.alias("earlier"), join_condition)
    return joined.select(
        "own.tree", "own.tree_size", "own.node", "earlier.origin", "own.goal", *sums
    )
