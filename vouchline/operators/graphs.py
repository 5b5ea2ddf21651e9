"""Connected components and PageRank on general graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.operators.relational import lookup_join, union_all
from vouchline.sources.scratch import materialize, materialize_with_metrics

HOPS_PER_CHECKPOINT = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an ``(a, b)`` edge to another. A component's id is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Neither step adds edges, and long chains converge in a logarithmic number of iterations.
    """
    edges = links.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            roots = edges.selectExpr("low AS node", "low AS component").distinct()
            return union_all(
                edges.selectExpr("high AS node", "low AS component"), roots
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        lookup_join(edges, min_neighbours, "high")
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes`` after exactly ``iterations`` steps over distinct ``(source, target)`` edges.

    Scores start uniform, and the scores of dangling nodes (no outgoing edges) are redistributed across all nodes.

    Each iteration adds a uniform amount to all nodes and propagates the rest one hop. The final scores are therefore a
    weighted sum of *flows*: the distribution of one unit of mass per node after 0, 1, 2... hops. Flow k covers only
    nodes at the end of a k-hop path, so flows shrink quickly in a tree-like graph. Weights derive from the flow totals.
    """
    out_degrees = edges.groupBy("source").agg(F.count("*").alias("fan_out"))
    transitions = materialize(
        lookup_join(edges, out_degrees, "source").selectExpr(
            "source AS node", "target", "fan_out"
        )
    )
    nodes, node_metrics = materialize_with_metrics(nodes, nodes=F.count("*"))

    flows = [nodes.selectExpr("node", "1D AS flow", "0 AS hops")]
    totals = [float(node_metrics["nodes"])]
    while len(totals) <= iterations and totals[-1] > 0:
        hops = range(
            len(totals), min(len(totals) + HOPS_PER_CHECKPOINT, iterations + 1)
        )
        steps = [flows[-1].where(f"hops = {hops[0] - 1}")]
        for hop in hops:
            contributions = lookup_join(transitions, steps[-1], "node").groupBy(
                F.col("target").alias("node")
            )
            steps.append(
                contributions.agg(
                    F.expr("sum(flow / fan_out) AS flow"), F.lit(hop).alias("hops")
                )
            )
        metric_exprs = {
            f"after_{hop}": F.expr(f"sum(if(hops = {hop}, flow, 0))") for hop in hops
        }
        checkpoint, flow_metrics = materialize_with_metrics(
            union_all(*steps[1:]), **metric_exprs
        )
        flows.append(checkpoint)
        totals += [flow_metrics[name] or 0.0 for name in metric_exprs]

    weights = F.lit(_flow_weights(totals, iterations, damping))
    scores = (
        union_all(*flows)
        .groupBy("node")
        .agg(F.sum(F.col("flow") * weights[F.col("hops")]).alias("score"))
    )
    return nodes.join(scores, "node")


def _flow_weights(totals: list[float], iterations: int, damping: float) -> list[float]:
    """Compute flow weights. Each iteration damps them, shifts them one hop and adds a uniform term so scores sum to 1."""
    totals = totals + [0.0] * (iterations + 1 - len(totals))
    node_count = max(totals[0], 1.0)
    weights = [1 / node_count]
    for _ in range(iterations):
        damped_weights = [damping * weight for weight in weights]
        propagated_mass = sum(
            weight * total
            for weight, total in zip(damped_weights, totals[1:], strict=False)
        )
        weights = [(1 - propagated_mass) / node_count, *damped_weights]
    return weights
