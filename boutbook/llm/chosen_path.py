"""Candidate generation for the chosen-path set similarity join (Christiani et al., 2018).

Each tree node samples 1 / similarity sketch positions on average and routes every member to one
child per position, keyed by its MinHash token. A similar pair therefore shares about one node per
level, while other pairs separate exponentially fast. Small nodes are compared exhaustively.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from boutbook.llm.batches import concat_ranges, splitmix64
from boutbook.llm.shingles import SKETCH_TOKENS, sketches_to_matrix
from boutbook.scale.joins import lookup
from boutbook.schemas import LONG, record
from boutbook.sources.scratch import materialize, materialize_measured
from boutbook.sources.tables import union_all

LEVELS_PER_PASS = 3


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the chosen-path join.

    ``recall`` is the probability of finding a pair exactly at the threshold that first reaches a
    leaf at ``depth``. Most pairs reach one at depth 3 and are missed far less often. If a widely
    shared passage keeps nodes large for longer, trees are added to cover the depth reached.
    """

    min_percent: int = 75
    recall: float = 0.999
    depth: int = 9
    leaf_size: int = 500
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.recall < 1):
            raise ValueError(
                "min_percent must lie between 0 and 100, and recall between 0 and 1"
            )

    @property
    def trees(self) -> int:
        """Number of trees needed for the target recall, reserving 1% of misses for sketch error.

        All trees sample the same sketch, so they are only conditionally independent given a pair's
        number of matching tokens. The probability that all trees miss is averaged over that number.
        """
        min_branches, extra_prob = divmod(100 / self.min_percent, 1)
        match_counts = np.arange(max(self.min_agreement, 1), SKETCH_TOKENS + 1)
        collision_probs = np.ones(len(match_counts))
        for _ in range(self.depth):
            split_probs = 1 - collision_probs * match_counts / SKETCH_TOKENS
            collision_probs = 1 - split_probs**min_branches * (
                1 - extra_prob + extra_prob * split_probs
            )
        num_trees = 0
        miss_probs = np.array(self._agreement_chances())[match_counts]
        while not num_trees or miss_probs.sum() > 0.99 * (1 - self.recall):
            num_trees = num_trees + 1
            miss_probs = miss_probs * (1 - collision_probs)
        return num_trees

    @property
    def min_agreement(self) -> int:
        """Required number of matching tokens, set to use at most 1% of the allowed misses."""
        probs = self._agreement_chances()
        return sum(
            cumulative <= 0.01 * (1 - self.recall) for cumulative in accumulate(probs)
        )

    def _agreement_chances(self) -> list[float]:
        p, size = self.min_percent / 100, SKETCH_TOKENS
        return [
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)
        ]


def find_candidate_groups(
    sets_df: DataFrame, size: int, join: ChosenPathConfig
) -> DataFrame:
    """Return ``(hood, member)`` rows in which similar sets share a ``hood``, at the target recall.

    ``sets_df`` has ``size`` rows of ``member`` and ``sketch``. The trees produce many near-identical
    groups, so groups are merged when their smallest members were found together.
    """
    groups_df = materialize(
        _group_by_sketch(sets_df.select("member", "sketch"), size, join).distinct()
    )
    min_anchors_df = groups_df.groupBy("member").agg(F.min("anchor").alias("hood"))
    return (
        lookup(groups_df, min_anchors_df, {"anchor": "member"}, "inner")
        .select("hood", "member")
        .distinct()
    )


def _group_by_sketch(
    sketches_df: DataFrame, size: int, join: ChosenPathConfig
) -> DataFrame:
    """Return candidate groups as ``(anchor, member)`` rows, keyed by their smallest member.

    A large node that a pass fails to halve holds near-duplicates, which further branching would
    only replicate. It is emitted as a single group, so there are at most log2(size) passes.
    """
    is_leaf = col("size") <= join.leaf_size
    is_dense = ~is_leaf & (2 * col("size") > col("parent_size"))
    needs_split = ~is_leaf & ~is_dense
    passes, trees = [], range(join.trees)
    while trees:
        new_passes = _grow(sketches_df, size, join, trees, needs_split)
        passes += new_passes
        trees = range(
            trees.stop, replace(join, depth=LEVELS_PER_PASS * len(new_passes)).trees
        )

    assignments_df = union_all(*passes)
    leaves_df = (
        assignments_df.filter(is_leaf)
        .select("node", "member", "sketch")
        .repartition("node")
    )
    leaf_groups_df = leaves_df.sortWithinPartitions("node", "member").mapInArrow(
        partial(_compare_leaves, min_agreement=join.min_agreement),
        record(anchor=LONG, member=LONG),
    )
    return leaf_groups_df.union(
        assignments_df.filter(is_dense).select("anchor", "member")
    )


def _grow(
    sketches_df: DataFrame,
    size: int,
    join: ChosenPathConfig,
    trees: range,
    needs_split: Column,
) -> list[DataFrame]:
    """Expand the given trees until no node needs splitting; return each pass's node assignments."""
    frontier_df = sketches_df.withColumns(
        {"node": lit(join.seed), "size": lit(size).cast("long")}
    )
    passes = []
    child_schema = record(node=LONG, member=LONG, parent_size=LONG)
    while True:
        expand = partial(_expand_nodes, join=join, trees=range(1) if passes else trees)
        children_df = frontier_df.select("member", "sketch", "node", "size").mapInArrow(
            expand, child_schema
        )
        nodes_df = children_df.groupBy("node").agg(
            expr("count(*) size"), expr("min(member) anchor")
        )
        # Most members land in singleton nodes, so drop those before joining the sketches.
        collisions_df = lookup(
            children_df,
            nodes_df.filter("size > 1").hint("shuffle_hash"),
            ["node"],
            "inner",
        )
        assignments_df, metrics = materialize_measured(
            lookup(
                collisions_df, sketches_df.hint("shuffle_hash"), ["member"], "inner"
            ),
            open=count_if(needs_split),
        )
        passes.append(assignments_df)
        if not metrics["open"]:
            return passes
        frontier_df = assignments_df.filter(needs_split)
        sketches_df = frontier_df.select("member", "sketch").distinct()


def _expand_nodes(
    batches: Iterator[pa.RecordBatch], join: ChosenPathConfig, trees: range
) -> Iterator[pa.RecordBatch]:
    """Route members down ``LEVELS_PER_PASS`` levels, branching on the hash of each node's path."""
    min_branches, extra_prob = divmod(100 / join.min_percent, 1)
    for batch in batches:
        tokens = sketches_to_matrix(batch["sketch"])
        rows, tree_offsets = np.divmod(np.arange(len(batch) * len(trees)), len(trees))
        nodes = splitmix64(batch["node"].to_numpy())[rows] + (
            trees.start + tree_offsets
        ).astype(np.uint64)
        for _ in range(LEVELS_PER_PASS):
            node_hashes = splitmix64(nodes)
            branch_counts = int(min_branches) + (node_hashes < extra_prob * 2.0**64)
            rows = np.repeat(rows, branch_counts)
            path_hashes = splitmix64(
                concat_ranges(node_hashes.view(np.int64), branch_counts)
            )
            nodes = path_hashes + tokens[rows, path_hashes % SKETCH_TOKENS]
        parents = batch.select(["member", "size"]).take(rows)
        yield pa.record_batch(
            [nodes.view(np.int64), *parents], ["node", "member", "parent_size"]
        )


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Yield connected components of similar sketches per leaf, comparing all unconnected pairs."""
    for leaves in _align_batches_to_nodes(batches):
        nodes = leaves["node"].to_numpy()
        members = leaves["member"].to_numpy()
        tokens = sketches_to_matrix(leaves["sketch"])
        rows = np.arange(len(nodes))
        offset = 0
        roots = np.arange(len(nodes))
        while len(rows):
            offset += 1
            rows = rows[rows + offset < len(nodes)]
            rows = rows[nodes[rows] == nodes[rows + offset]]
            unlinked = rows[roots[rows] != roots[rows + offset]]
            matched = unlinked[
                (tokens[unlinked] == tokens[unlinked + offset]).sum(1, np.uint8)
                >= min_agreement
            ]
            roots = find_component_roots(
                len(nodes), roots[matched], roots[matched + offset]
            )[roots]
        is_grouped = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"anchor": members[roots][is_grouped], "member": members[is_grouped]}
        )


def _align_batches_to_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by node so that no node spans two batches."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        nodes = rows["node"].to_numpy()
        last_node_start = int(nodes.searchsorted(nodes[-1]))
        remainder = [rows[last_node_start:]]
        if last_node_start:
            yield rows[:last_node_start]
    yield from remainder


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given edges ``(left, right)``."""
    roots = np.arange(size)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
