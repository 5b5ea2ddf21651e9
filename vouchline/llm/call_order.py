"""Sort calls topologically, preserving log order where possible.

Each call starts at its logged turn, and each iteration moves it directly after any dependency that does not already
precede it. A correctly ordered log therefore takes one iteration. Pointer doubling looks twice as far along each
dependency chain per iteration, so an out-of-order chain of n calls takes about log2(n) iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.operators.relational import first_per_key, lookup_join, union_all
from vouchline.sources.scratch import materialize, materialize_with_metrics


def topological_order(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Add ``slot`` and ``depth``, which sort each call after its dependencies, and an ``unresolved`` flag.

    ``calls`` has one row per ``link``, with its turn in ``logged_at``. ``dependencies`` holds ``(link, needed)`` edges.
    A call that depends, directly or transitively, on an unknown call or a cycle is unresolved and keeps its turn.
    """
    initial_cols = {
        "place": _position_struct(False, F.col("logged_at"), F.lit(0)),
        "pushed_by": F.array("link"),
    }
    state, metrics = materialize_with_metrics(
        calls.withColumns(initial_cols), calls=F.count("*")
    )
    direct_edges = materialize(dependencies).withColumn(
        "distance", F.lit(1).cast("long")
    )

    state, moved_count = _push(state, direct_edges, metrics["calls"])
    jump_edges = _get_nearest_dependencies(direct_edges, state)
    while moved_count:
        jump_edges = _double_pointers(
            jump_edges.where(F.col("distance") <= metrics["calls"])
        )
        state, moved_count = _push(
            state, union_all(direct_edges, jump_edges), metrics["calls"]
        )
    slot_expr = "if(place.unresolved, logged_at, place.slot) AS slot"
    return state.selectExpr(
        *calls.columns, "place.unresolved", slot_expr, "place.depth"
    )


def _push(state: DataFrame, edges: DataFrame, call_count: int) -> tuple[DataFrame, int]:
    """Run one round of edge relaxation and return the new state and the number of calls moved.

    A cycle is detected when a call appears in its dependency's ``pushed_by`` or a distance exceeds ``call_count``.
    """
    dep_position = F.col("ahead.place")
    has_cycle = F.array_contains("ahead.pushed_by", F.col("link")) | (
        F.col("distance") > call_count
    )
    new_position = F.when(
        dep_position.isNull() | dep_position.unresolved | has_cycle,
        _position_struct(True, F.lit(0), F.lit(0)),
    ).otherwise(
        _position_struct(
            False, dep_position.slot, dep_position.depth + F.col("distance")
        )
    )
    candidate = F.struct(
        new_position.alias("place"),
        F.array_append("ahead.pushed_by", F.col("link")).alias("pushed_by"),
    )
    dep_state = state.select(
        F.col("link").alias("needed"), F.struct("place", "pushed_by").alias("ahead")
    )
    max_candidates = (
        lookup_join(edges, dep_state, "needed", "left")
        .groupBy("link")
        .agg(F.max(candidate).alias("push"))
    )
    updates = {
        name: F.expr(f"if(moved, push.{name}, {name})")
        for name in ("place", "pushed_by")
    }
    new_state = state.join(max_candidates, "link", "left").withColumn(
        "moved", F.col("push.place") > F.col("place")
    )
    new_state, metrics = materialize_with_metrics(
        new_state.withColumns(updates).drop("push"), moved=F.count_if("moved")
    )
    return new_state, metrics["moved"]


def _get_nearest_dependencies(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Return each call's closest dependency in the log, which is the most likely to continue a long chain."""
    turns = state.select("link", "logged_at")
    joined = lookup_join(
        edges.join(turns, "link"), turns.toDF("needed", "needed_at"), "needed"
    )
    return first_per_key(
        joined, "link", [F.expr("abs(double(logged_at) - needed_at)"), "needed"]
    ).select(edges.columns)


def _double_pointers(edges: DataFrame) -> DataFrame:
    next_hops = edges.selectExpr("link AS needed", "needed AS further")
    joined = lookup_join(edges, next_hops, "needed")
    return materialize(
        joined.selectExpr("link", "further AS needed", "2 * distance AS distance")
    )


def _position_struct(unresolved: bool, slot: Column, depth: Column) -> Column:
    fields = {
        "unresolved": F.lit(unresolved),
        "slot": slot.cast("long"),
        "depth": depth.cast("long"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))
