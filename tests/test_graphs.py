"""Tests comparing the graph operators with pure-Python reference implementations."""

import random
from itertools import pairwise

import pytest

from tests.support import collect_rows
from vouchline.operators import ancestry
from vouchline.operators.graphs import connected_components, page_rank
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import LONG, schema

PARENT_SCHEMA = schema(node=LONG, parent=LONG, weight=LONG)


def shuffled_range(start: int, stop: int) -> list[int]:
    return random.Random(start).sample(range(start, stop), stop - start)


def make_edge_case_graph() -> dict[int, int]:
    """Build a long chain, another ending in a self-loop, a two-node cycle, and a large cycle with attached trees."""
    rng = random.Random(0)
    chain = shuffled_range(0, 20)
    tail = shuffled_range(100, 170)
    cycle = shuffled_range(200, 237)
    parents = {
        **dict(pairwise(chain)),
        **dict(pairwise([*tail, tail[-1]])),
        **dict(pairwise([*cycle, cycle[0]])),
    }
    return (
        parents
        | {node: rng.randrange(200, node) for node in range(237, 330)}
        | {400: 401, 401: 400}
    )


GRAPH_CASES = {
    "awkward": make_edge_case_graph(),
    "one bare ring": dict(pairwise([*shuffled_range(1, 16), 0]))
    | {0: shuffled_range(1, 16)[0]},
}


def get_ancestors(parents: dict[int, int], node: int) -> list[int]:
    """Return the node's distinct ancestors, nearest first."""
    path = []
    while node in parents and parents[node] not in path:
        node = parents[node]
        path.append(node)
    return path


def make_parents_df(spark, parents):
    return create_local_df(
        spark,
        [(node, parent, node % 3) for node, parent in parents.items()],
        PARENT_SCHEMA,
    )


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_finds_roots_and_cycles(spark, parents):
    paths = {node: get_ancestors(parents, node) for node in sorted(parents)}
    ancestors_df = ancestry.trace_ancestors(make_parents_df(spark, parents))
    assert collect_rows(
        ancestors_df.where("is_rooted"), "node", "ancestor", "steps"
    ) == [
        (node, path[-1], len(path))
        for node, path in paths.items()
        if path[-1] not in parents
    ]
    assert collect_rows(ancestry.find_cycles(ancestors_df)) == [
        (node, min(path), [node, *path].index(min(path)))
        for node, path in paths.items()
        if node in path
    ]


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_summarize_descendants(spark, parents, monkeypatch):
    monkeypatch.setattr(ancestry, "RING_BLOCK", 5)
    descendant_stats = {}
    for node in parents:
        for steps, ancestor in enumerate(get_ancestors(parents, node), 1):
            if ancestor != node:
                count, weight, depth = descendant_stats.get(ancestor, (0, 0, 0))
                descendant_stats[ancestor] = (
                    count + 1,
                    weight + node % 3,
                    max(depth, steps),
                )
    assert collect_rows(
        ancestry.summarize_descendants(make_parents_df(spark, parents))
    ) == sorted((node, *stats) for node, stats in descendant_stats.items())


def test_connected_components(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(shuffled_range(0, 100)),
        *((199, leaf) for leaf in range(150, 199)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_rows(
            connected_components(
                create_local_df(spark, edges + edges[:9], schema(a=LONG, b=LONG))
            )
        )
        == expected
    )


@pytest.mark.parametrize("with_cycles", [True, False])
def test_page_rank_matches_power_iteration(spark, with_cycles):
    rng = random.Random(0)
    num_nodes = 40
    iterations = 10
    pairs = {(rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(70)}
    edges = [(a, b) for a, b in pairs if a < b or (with_cycles and a > b)]
    scores = [1 / num_nodes] * num_nodes
    for _ in range(iterations):
        contributions = [0.0] * num_nodes
        for node, score in enumerate(scores):
            targets = [b for a, b in edges if a == node] or range(num_nodes)
            for target in targets:
                contributions[target] += score / len(targets)
        scores = [
            0.15 / num_nodes + 0.85 * contribution for contribution in contributions
        ]
    edges_df = create_local_df(spark, edges, schema(source=LONG, target=LONG))
    ranks_df = page_rank(
        spark.range(num_nodes).toDF("node"), edges_df, iterations, 0.85
    )
    assert [score for _, score in collect_rows(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )
