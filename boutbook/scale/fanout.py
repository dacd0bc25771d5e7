"""A many-to-many join that salts each key according to its output row count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from boutbook.functions.ids import row_hash
from boutbook.functions.text import quoted
from boutbook.scale.joins import lookup
from boutbook.session import get_shuffle_partitions
from boutbook.sources.scratch import materialize, materialize_numbered

# Target number of output rows per tile (one salt bucket of a join key).
TILE_ROWS = 10_000
# More tiles per task would replicate more rows without improving the load balance.
TILES_PER_TASK = 8


def lookup_in_tiles(
    rows: DataFrame, table: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Perform a salted left :func:`lookup` that distributes each key's output evenly.

    Spark partitions a join by input size, which ignores key fan-out. Here each key's row pairs
    form a grid of tiles. Each left row is replicated to all tiles of one band (grid row) and each
    right row to all tiles of one grid column, so every pair is joined in exactly one tile.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    value_columns = [name for name in table.columns if name not in on.values()]
    join_key = struct(
        *(col(quoted(left_key)).alias(right_key) for left_key, right_key in on.items())
    )
    left = materialize_numbered(rows.withColumn("_key", join_key), "_number")
    right = table.select(
        struct(*map(quoted, on.values())).alias("_key"), *map(quoted, value_columns)
    )
    grids = materialize(
        _compute_tile_grids(left, right, TILES_PER_TASK * num_partitions)
    )

    left = lookup(left, grids, ["_key"]).select(
        *map(quoted, rows.columns),
        "_key",
        pmod(xxhash64("_number"), "_bands").alias("_band"),
        _explode_range("_columns").alias("_column"),
    )
    right = lookup(right, grids, ["_key"], "inner").select(
        *map(quoted, value_columns),
        "_key",
        _explode_range("_bands").alias("_band"),
        pmod(row_hash(value_columns), "_columns").alias("_column"),
    )
    # An explicit partition count stops Spark from coalescing tiles because their input is small.
    salted_keys = ["_key", "_band", "_column"]
    left, right = (df.repartition(num_partitions, *salted_keys) for df in (left, right))
    return left.join(right, salted_keys, "left").drop(*salted_keys)


def _compute_tile_grids(left: DataFrame, right: DataFrame, max_tiles: int) -> DataFrame:
    """For each key of ``left``, compute a grid with enough tiles and minimal row replication."""
    key_counts = [
        df.groupBy("_key").agg(count("*").cast("double").alias(name))
        for df, name in ((left, "size"), (right, "partners"))
    ]
    return (
        lookup(*key_counts, ["_key"])
        .fillna(1, "partners")
        .withColumn(
            "tiles", expr(f"least(ceil(size * partners / {TILE_ROWS}), {max_tiles})")
        )
        .withColumn(
            "_columns", expr("least(ceil(sqrt(tiles * partners / size)), tiles)")
        )
        .selectExpr("_key", "ceil(tiles / _columns) AS _bands", "_columns")
    )


def _explode_range(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))
