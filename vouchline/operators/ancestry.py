"""Operators for parent-pointer graphs, where each node has one parent and each tree ends at a root or a cycle.

All three operators use pointer doubling. Each iteration joins a node to its current ancestor and adopts that
ancestor's pointer, so a chain of depth *d* takes about log2 *d* iterations. An iteration keeps one row per node rather
than one per ancestor-descendant pair, and rewrites only unresolved nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.operators.relational import flag_members, lookup_join, union_all
from vouchline.operators.sequences import running_maxima
from vouchline.sources.scratch import materialize, materialize_with_metrics

RING_BLOCK = 100_000


def trace_ancestors(parents: DataFrame) -> DataFrame:
    """Traverse the ``(node, parent)`` edges upwards from each node.

    If ``is_rooted`` is true, ``ancestor`` is the root and ``steps`` is the distance to it. All other nodes are in a
    cycle or descend from one. ``lowest`` is the minimum node ID on the path and ``steps_to_lowest`` the distance to it.
    """
    initial_paths = parents.selectExpr(
        "node",
        "parent AS ancestor",
        "1L AS steps",
        "node AS lowest",
        "0L AS steps_to_lowest",
    )
    initial_paths = flag_members(
        initial_paths, parents.selectExpr("node AS ancestor"), "ancestor", "goes_on"
    )
    paths = initial_paths.withColumn("is_rooted", ~F.col("goes_on")).drop("goes_on")
    resolved: list[DataFrame] = []
    while True:
        paths, counts = materialize_with_metrics(
            paths, rooted=F.count_if("is_rooted"), total=F.count("*")
        )
        all_paths = union_all(*resolved, paths)
        # Rooted nodes exist at every depth up to the maximum, so if an iteration resolves none, the rest end in cycles.
        if counts["rooted"] in (0, counts["total"]):
            return all_paths
        resolved.append(paths.where("is_rooted"))
        paths = _pointer_jump(paths.where("NOT is_rooted"), all_paths)


def find_cycles(ancestor_paths: DataFrame) -> DataFrame:
    """Return the nodes in ``ancestor_paths`` that belong to a cycle.

    ``ring`` is the cycle's minimum node ID and ``position`` is the number of steps from the node to that minimum.
    """
    paths = ancestor_paths.where("NOT is_rooted")
    prev_count = None
    while True:
        # As the paths lengthen, nodes outside a cycle stop appearing in ``ancestor``; cycle nodes always appear.
        candidates = paths.join(
            paths.selectExpr("ancestor AS node").distinct(), "node", "left_semi"
        )
        min_updates = F.count_if(F.expr("steps_to_lowest * 2 >= steps"))
        paths, counts = materialize_with_metrics(
            _pointer_jump(candidates, paths), total=F.count("*"), lowered=min_updates
        )
        if counts["total"] in (0, prev_count) and not counts["lowered"]:
            return paths.selectExpr(
                "node", "lowest AS ring", "steps_to_lowest AS position"
            )
        prev_count = counts["total"]


def summarize_descendants(parents: DataFrame) -> DataFrame:
    """Aggregate each node's descendants from ``(node, parent, weight)`` rows.

    ``members`` is the descendant count, ``weight`` their total weight and ``depth`` the distance to the farthest one.
    A cycle node's descendants are all other nodes in the cycle and every subtree attached to the cycle.
    """
    cycle_nodes = find_cycles(trace_ancestors(parents))
    subtrees = materialize(
        _summarize_subtrees(parents.join(cycle_nodes, "node", "left_anti"))
    )
    node_weights = parents.selectExpr("node", "weight AS own_weight")
    cycle_subtrees = (
        cycle_nodes.join(node_weights, "node").join(subtrees, "node", "left").fillna(0)
    )
    return union_all(
        subtrees.join(cycle_nodes, "node", "left_anti"),
        _aggregate_over_cycles(cycle_subtrees),
    ).where("members > 0")


def _pointer_jump(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    ancestor_paths = ancestor_paths.select(
        F.col("node").alias("ancestor"), F.struct("*").alias("next")
    )
    return lookup_join(paths, ancestor_paths, "ancestor").selectExpr(
        "node",
        "next.ancestor",
        "steps + next.steps AS steps",
        "least(lowest, next.lowest) AS lowest",
        "if(next.lowest < lowest, steps + next.steps_to_lowest, steps_to_lowest) AS steps_to_lowest",
        "next.is_rooted",
    )


def _summarize_subtrees(forest: DataFrame) -> DataFrame:
    """Compute the ``summarize_descendants`` aggregates for an acyclic graph.

    In each iteration, a node holds the totals of descendants fewer than ``stride`` steps away. It propagates them,
    plus its own contribution, to the ancestor exactly ``stride`` steps up, which then covers twice that distance.
    """
    total_aggs = [
        F.sum("members").alias("members"),
        F.sum("weight").alias("weight"),
        F.max("depth").alias("depth"),
    ]
    node_attrs = [
        F.max("ancestor").alias("ancestor"),
        F.max("own_weight").alias("own_weight"),
    ]
    active_nodes = forest.selectExpr(
        "node",
        "parent AS ancestor",
        "weight AS own_weight",
        "0L AS members",
        "0L AS weight",
        "0L AS depth",
    )
    partial_totals: list[DataFrame] = []
    stride = 1
    while True:
        contributions = active_nodes.selectExpr(
            "ancestor AS node",
            "members + 1 AS members",
            "weight + own_weight AS weight",
            f"depth + {stride} AS depth",
        )
        next_ancestors = active_nodes.selectExpr(
            "node AS ancestor", "ancestor AS further"
        )
        updated_nodes = (
            lookup_join(active_nodes, next_ancestors, "ancestor", "left")
            .drop("ancestor")
            .withColumnRenamed("further", "ancestor")
        )
        merged = (
            union_all(updated_nodes, contributions)
            .groupBy("node")
            .agg(*node_attrs, *total_aggs)
        )
        merged, counts = materialize_with_metrics(merged, senders=F.count("ancestor"))
        partial_totals.append(merged.where("ancestor IS NULL"))
        if not counts["senders"]:
            return union_all(*partial_totals).groupBy("node").agg(*total_aggs)
        active_nodes = merged.where("ancestor IS NOT NULL")
        stride *= 2


def _aggregate_over_cycles(cycle_nodes: DataFrame) -> DataFrame:
    """Extend each cycle node's subtree aggregates to cover the whole cycle.

    The deepest node in a cycle node's subtree is ``position + depth`` steps from the cycle's minimum node. To reach a
    cycle node with a higher position, its path must pass the minimum and wrap around the cycle.
    """
    cycle_nodes = cycle_nodes.withColumn("span", F.expr("position + depth"))
    cycle_totals = cycle_nodes.groupBy("ring").agg(
        F.count("*").alias("ring_size"),
        F.expr("sum(members + 1) AS all_members"),
        F.expr("sum(weight + own_weight) AS all_weight"),
        F.max("span").alias("widest"),
    )
    spans = cycle_nodes.selectExpr("ring", "position + 1 AS position", "span")
    prefix_max = running_maxima(
        spans,
        "ring",
        ["position"],
        F.expr(f"position DIV {RING_BLOCK}"),
        widest_ahead="span",
    )
    return lookup_join(
        cycle_nodes.join(prefix_max.drop("span"), ["ring", "position"], "left"),
        cycle_totals,
        "ring",
    ).selectExpr(
        "node",
        "all_members - 1 AS members",
        "all_weight - own_weight AS weight",
        "greatest(widest, widest_ahead + ring_size) - position AS depth",
    )
