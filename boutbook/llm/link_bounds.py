"""Exact similarity bounds that prune whole groups of shingle sets before pairwise comparison.

Each bound takes linear time and never prunes a pair that meets the similarity threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from boutbook.scale.joins import lookup
from boutbook.schemas import LONG, record
from boutbook.sources.scratch import materialize

# Composite key for two sides to compare within a candidate group (``hood``): any ``side``, and the
# family identified by ``core``.
SIDE_PAIR_KEY = ("hood", "side", "core")


def count_exclusive_shingles(groups: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles that are exclusive to each member within its candidate group.

    Returns ``hood, member, own``. Members with no exclusive shingles are omitted.
    """
    exclusive = _aggregate_shingle_owners(groups, shingle_sets, "member").filter(
        "lowest = highest"
    )
    return exclusive.groupBy("hood", col("lowest").alias("member")).agg(
        count("*").alias("own")
    )


def filter_linkable_members(
    groups: DataFrame, exclusive_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Keep members whose Jaccard upper bound within their group is at least ``min_percent``.

    Exclusive shingles (see :func:`count_exclusive_shingles`) are in a pair's union but not its
    intersection. The group's minimum exclusive count and set size are lower bounds for any partner.
    """
    members = materialize(
        lookup(groups, exclusive_counts, ["hood", "member"]).fillna(0, ["own"])
    )
    group_minimums = members.groupBy("hood").agg(
        F.min("own").alias("fewest"), F.min("n_shingles").alias("smallest")
    )
    max_intersection = col("n_shingles") - col("own")
    min_union = expr("greatest(n_shingles + fewest, smallest + own)")
    is_linkable = 100 * max_intersection >= min_percent * min_union
    return (
        lookup(members, group_minimums, ["hood"])
        .filter(is_linkable)
        .select(*groups.columns)
    )


def filter_linkable_to_families(
    members: DataFrame, overlaps: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the members outside and ``inside`` the family that can link, per ``SIDE_PAIR_KEY``.

    ``members`` has each member's ``side``, its current ``component`` and, for family members, its
    ``fringe``. ``overlaps`` has the number of shingles a member has ``shared`` with a ``core``.

    The intersection of a non-family member and a family member is limited to those shared shingles
    plus the fringe overlap: the family member's fringe shingles that also occur on another side.
    At a threshold of p percent, a link therefore requires ``reach >= need``, where::

        reach = (100 + p) * shared - p * size           (non-family member)
        need  = p * size - (100 + p) * fringe_overlap   (family member)
    """
    cross_side = _aggregate_shingle_owners(members, shingle_sets, "side").filter(
        "lowest < highest"
    )
    in_family = members.filter("fringe IS NOT NULL")
    fringes = _explode_shingles(in_family.select("hood", "member", "fringe"))
    fringe_overlap = lookup(
        fringes, cross_side, ["hood", "shingle"], "left_semi"
    ).groupBy("hood", "holder")
    scaled_size = min_percent * col("n_shingles")
    in_family = lookup(
        in_family.drop("fringe"),
        fringe_overlap.count(),
        {"hood": "hood", "member": "holder"},
    )
    in_family = in_family.withColumn(
        "need", scaled_size - (100 + min_percent) * zeroifnull("count")
    )
    in_family = materialize(in_family.withColumnRenamed("side", "core"))

    family_minimums = in_family.groupBy("hood", "core").agg(
        F.min("need").alias("need"), F.min("component").alias("target")
    )
    non_family = overlaps.withColumn(
        "reach", (100 + min_percent) * col("shared") - scaled_size
    )
    non_family = lookup(non_family, family_minimums, ["hood", "core"], "inner")
    non_family = materialize(non_family.filter("reach >= need AND component <> target"))
    max_reach = non_family.groupBy(*SIDE_PAIR_KEY).agg(F.max("reach").alias("reach"))
    in_family = lookup(in_family, max_reach, ["hood", "core"], "inner").filter(
        "reach >= need"
    )
    columns = (*SIDE_PAIR_KEY, "member", "n_shingles")
    outside = non_family.selectExpr(*columns, "false")
    inside = in_family.selectExpr(*columns, "true")
    return outside.union(inside).toDF(*columns, "inside")


def _aggregate_shingle_owners(
    groups: DataFrame, shingle_sets: DataFrame, owner_col: str
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` value of ``owner_col`` per ``hood`` and ``shingle``."""
    joined = lookup(groups, shingle_sets.hint("merge"), ["member"], "inner")
    exploded = _explode_shingles(joined.select("hood", owner_col, "shingles"))
    return exploded.groupBy("hood", "shingle").agg(
        F.min("holder").alias("lowest"), F.max("holder").alias("highest")
    )


def _explode_shingles(packed: DataFrame) -> DataFrame:
    """Explode (group, owner, binary shingle set) rows into ``hood, holder, shingle`` rows."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle_sets = [
                np.frombuffer(shingles, np.int64)
                for shingles in batch["shingles"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(shingle_sets)), list(map(len, shingle_sets))
            )
            owners = batch.select(["hood", "holder"]).take(row_indices)
            yield owners.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets))
            )

    output_schema = record(hood=LONG, holder=LONG, shingle=LONG)
    return packed.toDF("hood", "holder", "shingles").mapInArrow(unpack, output_schema)
