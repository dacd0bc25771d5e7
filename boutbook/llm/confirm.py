"""Verify similarity on full sets within candidate groups of any size, using bounded-size tiles.

Each candidate group (``hood``) is partitioned into blocks, and a task compares one or two of them.
Every block is first compared with block 0, the pivots. Members linked to the same pivot component
form a cluster (``family``) and need no pairwise comparison. New pivots are sampled from the
unclustered members (the rim) for as long as that shrinks the rim. Exact bounds then prune pairs
between clusters and within the rim, and only the remaining pairs are compared. Runtime is therefore
linear for any number of large clusters, and for many pages generated from one template.
Tasks return a spanning forest rather than all matching pairs.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from boutbook.llm.link_bounds import (
    SIDE_PAIR_KEY,
    filter_linkable_members,
    filter_linkable_to_families,
    count_exclusive_shingles,
)
from boutbook.llm.tiles import COMPARISON_SCHEMA, compare_tile
from boutbook.scale.graph import with_connected_component
from boutbook.scale.joins import semi_join, lookup
from boutbook.sources.scratch import materialize, materialize_measured
from boutbook.sources.tables import union_all

# A block holds about this many shingles or this many sets, whichever limit is reached first.
SHINGLES_PER_BLOCK = 1_000_000
SETS_PER_BLOCK = 500
# Resample pivots only if at most this fraction of a group's members remains unclustered.
RIM_SHARE = 0.75
# Sentinel ``side`` value for unclustered members. Clustered members use their cluster id.
RIM = -1
MEMBER_COLUMNS = ("hood", "member", "n_shingles")


def find_verified_edges(
    groups_df: DataFrame,
    sets_df: DataFrame,
    min_percent: int,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the groups' similar pairs.

    ``groups_df`` has ``hood, member, n_shingles``; ``sets_df`` has each ``member``'s ``shingles``.
    """
    partitioner = _TilePartitioner(sets_df, min_percent, block_sets)
    pivot_results_df, all_resolved = partitioner.meet_pivots(groups_df)
    if all_resolved:
        return _extract_edges(pivot_results_df)

    side = coalesce("family", lit(RIM))
    sides_df = (
        pivot_results_df.filter("unsettled")
        .groupBy(*MEMBER_COLUMNS)
        .agg(
            F.max("draw").alias("draw"),
            F.max(side).alias("side"),
            F.max("fringe").alias("fringe"),
        )
    )
    pending_groups_df = (
        pivot_results_df.filter("unsettled")
        .groupBy("hood")
        .agg(F.min(side), F.max(side))
    )
    pending_groups_df = pending_groups_df.toDF("hood", "lowest", "highest").filter(
        f"lowest < highest OR lowest = {RIM}"
    )
    sides_df, metrics = materialize_measured(
        semi_join(sides_df, pending_groups_df, ["hood"]),
        rim=count_if(col("side") == RIM),
        in_families=count("fringe"),
    )
    tile_dfs = []
    if metrics["rim"]:
        tile_dfs.append(
            partitioner.within_rims(
                sides_df.filter(col("side") == RIM).select(*MEMBER_COLUMNS)
            )
        )
    if metrics["in_families"]:
        tile_dfs.append(
            partitioner.towards_families(
                sides_df, semi_join(pivot_results_df, sides_df, ["hood"])
            )
        )
    if not tile_dfs:
        return _extract_edges(pivot_results_df)
    tiles_df = union_all(*tile_dfs).selectExpr(
        "*", "false AS is_pivot", "false AS unsettled"
    )
    return _extract_edges(union_all(pivot_results_df, partitioner.compare(tiles_df)))


def _extract_edges(results_df: DataFrame) -> DataFrame:
    return results_df.filter("member <> root").selectExpr("root AS a", "member AS b")


@dataclass(frozen=True)
class _TilePartitioner:
    """Partitions members into tiles keyed by ``hood``, a ``pair`` of sides and two block ids."""

    sets: DataFrame
    min_percent: int
    block_sets: int

    def compare(self, tiles_df: DataFrame) -> DataFrame:
        min_percent = self.min_percent

        def process_tile(tile: pa.Table) -> pa.Table:
            return compare_tile(tile, min_percent)

        joined_df = lookup(tiles_df, self.sets.hint("merge"), ["member"], "inner")
        return joined_df.groupBy("hood", "pair", "low", "high").applyInArrow(
            process_tile, COMPARISON_SCHEMA
        )

    def meet_pivots(self, members_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the results of each pivot round (``draw``) and whether every group fit one tile."""
        rounds = []
        while True:
            results_df = self.compare(self._with_pivots(members_df, len(rounds)))
            results_df, metrics = materialize_measured(
                results_df.withColumn("draw", lit(len(rounds))),
                unsettled=count_if("unsettled"),
                rim=expr("count_if(unsettled AND family IS NULL)"),
            )
            rounds.append(results_df)
            if not metrics["rim"]:
                return union_all(*rounds), not metrics["unsettled"]
            unresolved_df = results_df.filter("unsettled")
            is_unclustered = col("family").isNull()
            should_resample = (self._blocks(is_unclustered) > 2) & (
                avg(is_unclustered.cast("int")) <= RIM_SHARE
            )
            resample_df = (
                unresolved_df.groupBy("hood")
                .agg(should_resample.alias("thinned"))
                .filter("thinned")
            )
            members_df = semi_join(
                unresolved_df.filter(is_unclustered).select(*MEMBER_COLUMNS),
                resample_df,
                ["hood"],
            )
            members_df, member_metrics = materialize_measured(
                members_df, rows=count("*")
            )
            if not member_metrics["rows"]:
                return union_all(*rounds), False

    def _with_pivots(self, members_df: DataFrame, round_index: int) -> DataFrame:
        """Build tiles that pair the pivot block with every other block.

        First-round pivots are compared with their whole group. Later pivots have not yet been
        compared with the clusters from earlier rounds.
        """
        block_counts_df = members_df.groupBy("hood").agg(
            self._blocks(lit(True)).alias("blocks")
        )
        assigned_df = lookup(members_df, block_counts_df, ["hood"]).withColumn(
            "block", _assign_block("blocks", round_index)
        )
        tiles_expr = "explode(if(block = 0, sequence(1L, greatest(blocks - 1, 1L)), array(block)))"
        return assigned_df.withColumn("high", expr(tiles_expr)).selectExpr(
            *MEMBER_COLUMNS,
            "0L AS pair",
            "0L AS low",
            "high",
            "block = 0 AS is_pivot",
            f"blocks > 2 AND (block > 0 OR {round_index} > 0 AND high = 1) AS unsettled",
        )

    def within_rims(self, unclustered_df: DataFrame) -> DataFrame:
        """Build tiles covering each group's unclustered pairs, pruned by exclusive shingle counts."""
        num_blocks = self._blocks(lit(True)).alias("blocks")
        large_groups_df = semi_join(
            unclustered_df,
            unclustered_df.groupBy("hood").agg(num_blocks).filter("blocks > 2"),
            ["hood"],
        )
        unclustered_df = filter_linkable_members(
            unclustered_df,
            count_exclusive_shingles(large_groups_df, self.sets),
            self.min_percent,
        )
        joined_df = lookup(
            unclustered_df, unclustered_df.groupBy("hood").agg(num_blocks), ["hood"]
        )
        tiles_df = joined_df.withColumn("block", _assign_block("blocks", 0))
        tiles_df = tiles_df.selectExpr(
            "*", "explode(sequence(0L, blocks - 1)) AS other"
        )
        return tiles_df.filter("other <> block OR blocks = 1").selectExpr(
            *MEMBER_COLUMNS,
            "0L AS pair",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )

    def towards_families(
        self, sides_df: DataFrame, pivot_results_df: DataFrame
    ) -> DataFrame:
        """Build tiles pairing each cluster with possible matches in the rim and in later clusters.

        Each member's overlap was measured against the cluster cores of its own and earlier rounds.
        """
        members_df = materialize(
            with_connected_component(
                sides_df, "member", _extract_edges(pivot_results_df)
            )
        )
        overlaps_df = pivot_results_df.selectExpr(
            "hood", "member", "draw AS met_in", "inline(`overlaps`)"
        )
        overlaps_df = lookup(
            overlaps_df, members_df.drop("fringe"), ["hood", "member"], "inner"
        )
        overlaps_df = overlaps_df.filter(
            f"side = {RIM} OR draw > met_in OR side > core"
        )
        candidates_df = filter_linkable_to_families(
            members_df, overlaps_df, self.sets, self.min_percent
        )
        block_counts_df = candidates_df.groupBy(*SIDE_PAIR_KEY).agg(
            self._blocks(col("inside")).alias("inner_blocks"),
            self._blocks(~col("inside")).alias("outer_blocks"),
        )
        assigned_df = lookup(candidates_df, block_counts_df, SIDE_PAIR_KEY)
        assigned_df = assigned_df.withColumn(
            "block", _assign_block("if(inside, inner_blocks, outer_blocks)", 0)
        )
        other_blocks = expr(
            "explode(sequence(0L, if(inside, outer_blocks, inner_blocks) - 1))"
        )
        return assigned_df.withColumn("other", other_blocks).selectExpr(
            *MEMBER_COLUMNS,
            "xxhash64(side, core) AS pair",
            "if(inside, other, block) AS low",
            "if(inside, block, other) AS high",
        )

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for a group's members that match ``condition``."""
        weight = greatest(col("n_shingles"), lit(SHINGLES_PER_BLOCK // self.block_sets))
        return ceil(F.sum(when(condition, weight).otherwise(0)) / SHINGLES_PER_BLOCK)


def _assign_block(num_blocks_expr: str, salt: int) -> Column:
    return pmod(xxhash64(lit(salt), "member"), expr(num_blocks_expr))
