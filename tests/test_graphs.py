"""Tests comparing connected components and shortest paths with a breadth-first search."""

import random
from collections import defaultdict

import pytest

from draftwatch.operators import graphs
from tests.support import assert_rows, make_df, settings


def bfs_distances(edges, start):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


def path_edges(nodes):
    return list(zip(nodes, nodes[1:], strict=False))


def group_nodes_by_component(labels):
    members = defaultdict(set)
    for node, component in labels.collect():
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    return {frozenset(nodes) for nodes in members.values()}


def test_shortest_paths_on_long_chain_with_shortcut_and_cycle(spark):
    edges = [
        *path_edges(range(40)),
        (3, 9),
        (3, 9),
        (20, 15),
        (7, 7),
        (50, 51),
        (51, 50),
    ]
    expected = [
        (source, target, hops)
        for source in {source for source, _ in edges}
        for target, hops in bfs_distances(edges, source).items()
        if target != source
    ]
    assert_rows(
        graphs.shortest_paths(make_df(spark, edges, a="bigint", b="bigint")), expected
    )


@pytest.mark.parametrize(
    ("kind", "name"), [("bigint", lambda n: 2**62 + n), ("string", str)]
)
def test_connected_components_across_partitions_and_chunks(
    spark, monkeypatch, kind, name
):
    rng = random.Random(0)
    star_edges = [(200, leaf) for leaf in range(201, 300)]
    sparse_edges = [
        (rng.randrange(400, 500), rng.randrange(500, 600)) for _ in range(90)
    ]
    edges = [
        (name(a), name(b))
        for a, b in [*path_edges(range(120)), *star_edges, *sparse_edges]
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {frozenset(bfs_distances(undirected_edges, node)) for node, _ in edges}

    monkeypatch.setattr(graphs, "BATCHES_PER_CHUNK", 2)
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    }
    with settings(spark, small_batch_conf):
        labels = graphs.connected_components(make_df(spark, edges, a=kind, b=kind))
        assert group_nodes_by_component(labels) == expected


def test_isolated_node_is_its_own_component(spark):
    edges = make_df(spark, [(1, 1)], a="bigint", b="bigint")
    nodes = make_df(spark, [(1,), (2,)], id="bigint")
    assert_rows(graphs.attach_component(nodes, "id", edges), [(1, 1), (2, 2)])
