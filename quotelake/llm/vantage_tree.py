"""Vantage-point trees that find all pairs of 64-bit fingerprints within a Hamming distance.

Each node splits points by their distance to its vantage point: those within its radius are assigned
to the inner branch, and the rest to the outer. By the triangle inequality, a point's distance to
the boundary is a lower bound on its distance to any point in the other branch, so it is replicated
to that branch only if the bound allows a near pair there. Every point is a primary in exactly one
leaf, and is compared only with the primaries of the leaves it is routed to.

Distances over all 64 bits concentrate around their mean, so a single bound prunes little, and
nothing at all among near-duplicates. Each node therefore measures distance within one byte. Hamming
distance is the sum of the per-byte distances, so bounds from different bytes add up, and a replica
is pruned as soon as their sum exceeds `reach`, the maximum distance of a near pair. The same rule
applies at any data size and density.

A point's `bounds` is a 64-bit word in which each byte holds that byte's best lower bound in unary.
Tightening a bound is then a bitwise OR, summing them is a popcount, and zero marks a primary.

The top of the tree partitions points into shards, which overlap in their replicas, and each task
builds the subtree for its shard. The top is built on the executors, one level per shuffle.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, min_by, pmod, sequence, xxhash64

from quotelake.session import checkpointed

SHARD_SIZE = 1 << 16
MAX_SHRINK_FACTOR = 64

_MIN_SHARDS = 8
_SAMPLE_PER_SHARD = 48
_LEAF_SIZE = 128
_PAIRS_PER_BATCH = 1 << 20
_VANTAGE_TRIALS, _TRIAL_POINTS = 4, 256


class Split(NamedTuple):
    """A split on the distance to a vantage point, measured within one byte."""

    vantage: np.uint64
    byte: int
    radius: int

    def branches(
        self, points: np.ndarray, bounds: np.ndarray, reach: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the point mask and updated bounds for the inner branch, then the outer branch."""
        distances = np.bitwise_count((points ^ self.vantage) >> 8 * self.byte & 0xFF)
        margins = np.arange(9) - self.radius
        # Replicate primaries only from the inner branch to the outer, so each pair is found once.
        inner_eligible = (bounds != 0) | (distances <= self.radius)
        for gaps, is_eligible in (margins, inner_eligible), (1 - margins, True):
            unary_bounds = ((1 << gaps.clip(0)) - 1).astype(np.uint64) << 8 * self.byte
            new_bounds = bounds | unary_bounds[distances]
            mask = is_eligible & (np.bitwise_count(new_bounds) <= reach)
            yield mask, new_bounds[mask]


class Node(NamedTuple):
    """An internal node of the top tree. Each child is either another node or a shard id."""

    split: Split
    children: list[Node | int]


def build_hamming_edges(
    fingerprints: DataFrame,
    reach: int,
    shard_size: int = SHARD_SIZE,
    max_shrink: int = MAX_SHRINK_FACTOR,
) -> DataFrame:
    """Return (`node`, `neighbour`) edges with the same connected components as the near-pair graph.

    `fingerprints` must be materialised and have distinct values in its `fingerprint` column. Each
    shard emits a spanning forest of its pairs, so a dense cluster costs one row per member rather
    than one per pair.
    """

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        points, bounds = _to_numpy_columns(shard.sort_by("fingerprint"))
        nodes = points.view(np.int64)
        roots = nodes[find_connected_components(points, reach, bounds)]
        return pa.table({"node": nodes, "neighbour": roots}).filter(nodes != roots)

    sharded_df = assign_shards(fingerprints, reach, shard_size, max_shrink)
    return sharded_df.groupBy("shard").applyInArrow(
        build_spanning_forest, "node long, neighbour long"
    )


def assign_shards(
    fingerprints: DataFrame,
    reach: int,
    shard_size: int = SHARD_SIZE,
    max_shrink: int = MAX_SHRINK_FACTOR,
) -> DataFrame:
    """Partition fingerprints into shards, returning `shard`, `fingerprint` and `bounds` columns.

    Any two fingerprints within `reach` are co-located in the primary shard of one of them. Each
    level shrinks shards by a factor of up to `max_shrink`, until each has about `shard_size`
    primaries.
    """
    if shard_size < 1 or max_shrink < 2:
        raise ValueError("shard_size must be at least 1, and max_shrink at least 2")
    num_shards = max(_MIN_SHARDS, math.ceil(fingerprints.count() / shard_size))
    num_levels = next(n for n in itertools.count(1) if max_shrink**n >= num_shards)
    shrink_factor = next(n for n in itertools.count(2) if n**num_levels >= num_shards)
    sharded_df = fingerprints.selectExpr("0L AS shard", "fingerprint", "0L AS bounds")
    for level in range(num_levels):
        input_df = checkpointed(sharded_df) if level else sharded_df
        sharded_df = _split_shards(
            input_df, reach, shrink_factor, math.ceil(num_shards / shrink_factor**level)
        )
    return sharded_df


def fit_tree(
    sample: np.ndarray, bounds: np.ndarray, reach: int, leaf_size: int
) -> Node | int:
    """Fit a tree to a sample of distinct points, with at most `leaf_size` primaries per leaf."""
    shard_ids = itertools.count()

    def build_subtree(points: np.ndarray, bounds: np.ndarray) -> Node | int:
        if np.count_nonzero(bounds == 0) <= leaf_size:
            return next(shard_ids)
        split = _find_best_split(points, bounds)
        branches = split.branches(points, bounds, reach)
        return Node(
            split,
            [build_subtree(points[mask], new_bounds) for mask, new_bounds in branches],
        )

    return build_subtree(sample, bounds)


def route_points(
    tree: Node | int, points: np.ndarray, bounds: np.ndarray, reach: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard id with the points routed to that shard and their bounds."""
    if isinstance(tree, int):
        yield tree, points, bounds
        return
    for child, (mask, new_bounds) in zip(
        tree.children, tree.split.branches(points, bounds, reach)
    ):
        yield from route_points(child, points[mask], new_bounds, reach)


def find_connected_components(
    points: np.ndarray, reach: int, bounds: np.ndarray | None = None
) -> np.ndarray:
    """Label each point with the smallest index in its component of the `find_near_pairs` graph."""
    parents = np.arange(len(points))

    def find_roots(indices: np.ndarray) -> np.ndarray:
        roots = parents[indices]
        while ((ancestors := parents[roots]) != roots).any():
            parents[indices] = roots = ancestors
        return roots

    for left, right in find_near_pairs(points, reach, bounds):
        while len(left):
            left, right = find_roots(left), find_roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(len(points)))


def find_near_pairs(
    points: np.ndarray, reach: int, bounds: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within `reach` that include a primary, in batches of bounded size.

    The points must be distinct. If `bounds` is omitted, all points are primaries.
    """
    for members, primaries in iter_leaves(points, reach, bounds):
        batch_size = _PAIRS_PER_BATCH // _LEAF_SIZE
        for batch in np.split(members, range(batch_size, len(members), batch_size)):
            is_near = np.bitwise_count(points[batch, None] ^ points[primaries]) <= reach
            row, column = np.divmod(np.flatnonzero(is_near), len(primaries))
            left, right = np.sort([batch[row], primaries[column]], axis=0)
            yield left[left < right], right[left < right]


def iter_leaves(
    points: np.ndarray, reach: int, bounds: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a tree and yield, for each leaf, the indices of all its points and of its primaries."""
    stack = [
        (np.arange(len(points)), np.zeros_like(points) if bounds is None else bounds)
    ]
    while stack:
        members, bounds = stack.pop()
        if len(primaries := members[bounds == 0]) <= _LEAF_SIZE:
            yield members, primaries
            continue
        values = points[members]
        for mask, new_bounds in _find_best_split(values, bounds).branches(
            values, bounds, reach
        ):
            stack.append((members[mask], new_bounds))


def _split_shards(
    sharded_df: DataFrame, reach: int, shrink_factor: int, num_partitions: int
) -> DataFrame:
    """Split each shard into subtree leaves, each holding at most about 1 / `shrink_factor` of it.

    Each shard is routed in `num_partitions` tasks. They all receive the same small hash-based
    sample of the shard, so they fit the same subtree, even on retry. The sample affects only how
    balanced the leaves are.
    """

    def route_partition(table: pa.Table) -> pa.Table:
        is_sample = table["is_sample"].to_numpy()
        sample, bounds = _to_numpy_columns(
            table.filter(is_sample).sort_by("fingerprint")
        )
        tree = fit_tree(
            sample,
            bounds,
            reach,
            max(np.count_nonzero(bounds == 0) // shrink_factor, 2),
        )
        leaf_ids, points, bounds = zip(
            *route_points(tree, *_to_numpy_columns(table.filter(~is_sample)), reach)
        )
        leaf_column = np.repeat(leaf_ids, [len(leaf_points) for leaf_points in points])
        return pa.table(
            {
                "shard": np.full(len(leaf_column), table["shard"][0].as_py(), np.int64),
                "leaf": leaf_column,
                "fingerprint": np.concatenate(points).view(np.int64),
                "bounds": np.concatenate(bounds).view(np.int64),
            }
        )

    row_hash = xxhash64("shard", "fingerprint")
    sample_bucket = pmod(row_hash, lit(shrink_factor * _SAMPLE_PER_SHARD))
    samples_df = (
        sharded_df.groupBy("shard", sample_bucket, col("bounds") == 0)
        .agg(
            *(min_by(name, row_hash).alias(name) for name in ("fingerprint", "bounds"))
        )
        .select(
            *sharded_df.columns,
            explode(sequence(lit(0), lit(num_partitions - 1))),
            lit(True),
        )
    )
    return (
        sharded_df.withColumns(
            {"part": pmod(row_hash, lit(num_partitions)), "is_sample": lit(False)}
        )
        .union(samples_df)
        .groupBy("shard", "part")
        .applyInArrow(
            route_partition, "shard long, leaf long, fingerprint long, bounds long"
        )
        .select(xxhash64("shard", "leaf").alias("shard"), "fingerprint", "bounds")
    )


def _find_best_split(points: np.ndarray, bounds: np.ndarray) -> Split:
    """Find a balanced split of the primaries on a byte that can tighten most replicas' bounds."""
    primaries = _sample_evenly(points[bounds == 0], _TRIAL_POINTS)
    vantage_points = _sample_evenly(primaries, _VANTAGE_TRIALS)
    distances = np.bitwise_count(_bytes(primaries[:, None] ^ vantage_points))
    inner_fraction = (distances[..., None] <= np.arange(8)).mean(axis=0)
    bounded_fraction = (_bytes(_sample_evenly(bounds, _TRIAL_POINTS)) != 0).mean(axis=0)
    costs = np.where(
        inner_fraction < 1,
        np.abs(inner_fraction - 0.5) + bounded_fraction[:, None],
        np.inf,
    )
    trial, byte, radius = np.unravel_index(costs.argmin(), costs.shape)
    return Split(vantage_points[trial], int(byte), int(radius))


def _sample_evenly(values: np.ndarray, count: int) -> np.ndarray:
    return values[:: -(-len(values) // count)]


def _bytes(words: np.ndarray) -> np.ndarray:
    return words[..., None] >> np.arange(0, 64, 8, dtype=np.uint64) & 0xFF


def _to_numpy_columns(table: pa.Table) -> list[np.ndarray]:
    return [
        table[name].to_numpy().view(np.uint64) for name in ("fingerprint", "bounds")
    ]
