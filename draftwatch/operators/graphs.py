"""Compute shortest paths and connected components in a logarithmic number of iterations."""

from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
)

from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
BATCHES_PER_CHUNK = 100


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    ``edges`` has two columns and is directed from the first to the second. Uses path doubling:
    once all paths of up to n hops are known, extending those of exactly n hops by any known path
    gives all paths of up to 2n hops.
    """
    distinct_endpoints = col("source") != col("target")
    unique_edges = edges.toDF("source", "target").where(distinct_endpoints).distinct()
    paths = materialize(unique_edges.withColumn("hops", lit(1)))
    max_hops = 1
    while not (frontier := paths.where(col("hops") == max_hops)).isEmpty():
        extended = (
            frontier.select("source", col("target").alias("via"))
            .join(paths.withColumnRenamed("source", "via"), "via")
            .where(distinct_endpoints)
            .select("source", "target", (col("hops") + max_hops).alias("hops"))
        )
        grouped_paths = paths.unionByName(extended).groupBy("source", "target")
        paths = materialize(grouped_paths.agg(F.min("hops").alias("hops")))
        max_hops *= 2
    return paths


def attach_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component."""
    labels = connected_components(edges).withColumnRenamed("node", node_column)
    labelled = skew_join(df, labels, node_column, "left")
    return labelled.withColumn("component", coalesce("component", node_column))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    ``edges`` has two columns and is undirected. Each iteration contracts neighbourhoods into
    single nodes, removing a constant fraction of the nodes on average, until no edges remain.
    The labels are then propagated back through the iterations in reverse order.
    """
    edges = edges.toDF("node", "neighbour").where(col("node") != col("neighbour"))
    leader_mappings = []
    for seed in count():
        contracted = materialize(_contract_graph(edges, seed))
        leader_mappings.append(contracted.select("node", "leader"))
        leader_edges = contracted.select(
            col("leader").alias("node"), explode("leaders").alias("neighbour")
        )
        edges = leader_edges.where(col("node") != col("neighbour"))
        if edges.isEmpty():
            break

    labels = leader_mappings.pop().toDF("node", "component")
    for mapping in reversed(leader_mappings):
        joined = skew_join(
            mapping, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader`` and its ``leaders`` across all chunks that contain it.

    A node's edges are co-located unless there are too many for one task or chunk. Sorting keeps
    the chunks deterministic when a task is retried.
    """
    both_directions = array(
        struct("node", "neighbour"),
        struct(col("neighbour").alias("node"), col("node").alias("neighbour")),
    )
    node_type = dict(edges.dtypes)["node"]
    return (
        edges.select(inline(both_directions))
        .distinct()
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "neighbour")
        .mapInPandas(
            _make_leader_election_fn(seed),
            f"node {node_type}, leader {node_type}, at_home boolean",
        )
        .groupBy("node")
        .agg(
            F.max(struct("at_home", "leader")).leader.alias("leader"),
            collect_set("leader").alias("leaders"),
        )
    )


def _make_leader_election_fn(
    seed: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that elects one leader per component in each edge chunk.

    The leader is the node with the lowest hash; using the lowest id would shorten a path of
    ascending ids by only one node per iteration. The function is a closure so that it can run on
    executors without this package installed.
    """
    batches_per_chunk = BATCHES_PER_CHUNK

    def elect_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while frames := list(islice(batches, batches_per_chunk)):
            chunk = pd.concat(frames)
            nodes = pd.concat([chunk.node, chunk.neighbour]).unique()
            hashes = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
            nodes = nodes[np.argsort(hashes)]
            index = pd.Index(nodes)
            src = index.get_indexer(chunk.node)
            dst = index.get_indexer(chunk.neighbour)
            leader = np.arange(len(nodes))
            while (leader[src] != leader[dst]).any():
                endpoint_leaders = np.stack([leader[src], leader[dst]])
                np.minimum.at(
                    leader, endpoint_leaders.max(axis=0), endpoint_leaders.min(axis=0)
                )
                while (leader[leader] != leader).any():
                    leader = leader[leader]
            yield pd.DataFrame(
                {
                    "node": nodes,
                    "leader": nodes[leader],
                    "at_home": index.isin(chunk.node),
                }
            )

    return elect_leaders
