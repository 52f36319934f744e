"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993).

A node splits its fingerprints into those within a radius of a vantage point and those beyond it.
By the triangle inequality, two fingerprints at most r bits apart lie at distances from the vantage
point that differ by at most r, so only those near the boundary can have a match across it.

Each fingerprint is primary in one leaf and replicated to others where it may have a match. Where
two primaries' paths diverge, only the outer one is replicated, so each pair is found exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

# Maximum number of primary fingerprints in a node that is searched without further splitting.
LEAF_SIZE = 128
# Number of replicas compared against a leaf at once.
REPLICAS_PER_BLOCK = 8192
# Candidate vantage points per node, and the approximate sample size used to evaluate them.
CANDIDATES, PROBES = 8, 256


@dataclass(frozen=True)
class Ball:
    """The fingerprints within ``radius`` bits of a ``vantage`` point."""

    vantage: np.uint64
    radius: int

    def divide(
        self, points: np.ndarray, is_primary: np.ndarray, max_bits: int
    ) -> tuple[tuple, tuple]:
        """Split the points into inner and outer partitions, each with its ``is_primary`` mask."""
        signed_distance = (
            np.bitwise_count(points ^ self.vantage).astype(np.int8) - self.radius
        )
        inner = signed_distance <= max_bits
        outer = signed_distance > np.where(is_primary, 0, -max_bits)
        return (points[inner], (is_primary & (signed_distance <= 0))[inner]), (
            points[outer],
            is_primary[outer],
        )


@dataclass(frozen=True)
class Node:
    """An internal node of the shard tree. Each of its ``sides`` is a subtree or a shard id."""

    ball: Ball
    sides: tuple["Node | int", "Node | int"]


def build_shard_tree(sample: np.ndarray, max_per_shard: int) -> tuple[Node | int, int]:
    """Return a tree with at most ``max_per_shard`` sample points per shard, and the shard count."""
    shard_ids = count()

    def build_subtree(points: np.ndarray, is_primary: np.ndarray) -> Node | int:
        if len(points) <= max_per_shard:
            return next(shard_ids)
        ball = _choose_split_ball(points)
        inner, outer = ball.divide(points, is_primary, 0)
        return Node(ball, (build_subtree(*inner), build_subtree(*outer)))

    return build_subtree(sample, np.ones(len(sample), bool)), next(shard_ids)


def route_to_shards(
    tree: Node | int, points: np.ndarray, is_primary: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Route points down the tree, yielding arrays of shard ids, points and ``is_primary`` flags."""
    if not isinstance(tree, Node):
        yield np.full(len(points), tree), points, is_primary
    elif len(points):
        for child, partition in zip(
            tree.sides, tree.ball.divide(points, is_primary, max_bits), strict=True
        ):
            yield from route_to_shards(child, *partition, max_bits)


def find_close_pairs(
    points: np.ndarray, is_primary: np.ndarray, max_bits: int
) -> Iterator[np.ndarray]:
    """Yield each pair of the distinct points within ``max_bits`` once, unless both are replicas.

    Pairs are yielded as two-row arrays. The tree is built lazily during the search.
    """
    primaries = points[is_primary]
    if len(primaries) > LEAF_SIZE:
        for partition in _choose_split_ball(primaries).divide(
            points, is_primary, max_bits
        ):
            yield from find_close_pairs(*partition, max_bits)
        return
    for start in range(0, len(points), REPLICAS_PER_BLOCK):
        block = points[start : start + REPLICAS_PER_BLOCK]
        primary_idx, block_idx = np.nonzero(
            np.bitwise_count(primaries[:, None] ^ block) <= max_bits
        )
        dedup_mask = ~is_primary[start + block_idx] | (
            primaries[primary_idx] < block[block_idx]
        )
        if dedup_mask.any():
            yield np.stack(
                [primaries[primary_idx[dedup_mask]], block[block_idx[dedup_mask]]]
            )


def _choose_split_ball(points: np.ndarray) -> Ball:
    """Choose a ball around one of the points that contains about half of them.

    Requires at least two distinct points. The vantage point is the candidate with the highest
    distance variance, which leaves few points near the boundary.
    """
    candidates, probes = (
        points[:: max(1, len(points) // size)] for size in (CANDIDATES, PROBES)
    )
    distances = np.bitwise_count(candidates[:, None] ^ probes)
    vantage = candidates[distances.var(axis=1, where=distances > 0).argmax()]
    cumulative_counts = np.bincount(np.bitwise_count(points ^ vantage)).cumsum()[:-1]
    return Ball(vantage, int(np.abs(2 * cumulative_counts - len(points)).argmin()))
