"""Self-joins on selective blocking keys that generate candidate pairs for fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from boutbook.scale.sieve import lookup_few
from boutbook.session import get_shuffle_partitions
from boutbook.sources.scratch import materialize

# Upper bound on the average number of records per tile (one salt bucket of a block).
TILE_SETTING = "spark.boutbook.pairTileRows"
DEFAULT_TILE_ROWS = 500


def get_tile_rows(spark: SparkSession) -> int:
    """Return the session's configured number of rows per tile."""
    return int(spark.conf.get(TILE_SETTING, str(DEFAULT_TILE_ROWS)))


def generate_candidate_pairs(
    records: DataFrame, blocking_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the pairs of records that have equal, non-null ``blocking_keys``.

    The other columns appear twice, suffixed ``_a`` and ``_b``; a sorts before b by ``order_by``.
    Single-record blocks, usually the majority, are dropped before the join. Large blocks are salted
    into tiles, which distributes them across tasks without losing any pairs.
    """
    spark = records.sparkSession
    block_sizes = records.groupBy(*blocking_keys).count().filter("count > 1")
    tile_counts = block_sizes.select(
        *blocking_keys, ceil(col("count") / get_tile_rows(spark)).alias("_tiles")
    )
    candidates = materialize(
        lookup_few(records, materialize(tile_counts), blocking_keys, "inner")
    )
    value_columns = [name for name in records.columns if name not in blocking_keys]
    join_keys = [*blocking_keys, "_tile_a", "_tile_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        salted_df = candidates.select(
            *blocking_keys,
            *(col(name).alias(f"{name}_{suffix}") for name in value_columns),
            pmod(xxhash64(*order_by), "_tiles").alias(f"_tile_{suffix}"),
            explode(sequence(lit(0), col("_tiles") - 1)).alias(f"_tile_{other_suffix}"),
        )
        # Join cost scales with output size, so Spark must not coalesce partitions by input size.
        return salted_df.repartition(get_shuffle_partitions(spark), *join_keys)

    sort_key_a, sort_key_b = (
        struct(*(col(f"{name}_{suffix}").alias(name) for name in order_by))
        for suffix in "ab"
    )
    joined_df = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return joined_df.filter(sort_key_a < sort_key_b).drop("_tile_a", "_tile_b")
