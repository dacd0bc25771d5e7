"""Null-safe equi-joins that stay eligible for Spark's skew join optimization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from boutbook.functions.text import quoted

# Join key names shared by both sides, or a mapping from left column names to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]


def lookup(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``table`` to ``rows`` using null-safe equality.

    Neither side has a broadcast hint, so Spark decides by size. In a shuffle join, adaptive query
    execution splits a skewed key of ``rows`` across tasks, but only if both sides come directly
    from an exchange. A plain join to an aggregate on the same key reuses the aggregate's
    partitioning, which disables this. Null-safe keys partition on separate expressions, so the
    optimization still applies.
    """
    key_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {right_key: f"_key_{right_key}" for right_key in key_mapping.values()}
    condition = " AND ".join(
        f"{quoted(left_key)} <=> {quoted(aliases[right_key])}"
        for left_key, right_key in key_mapping.items()
    )
    joined_df = rows.join(table.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def semi_join(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in ``table``."""
    return lookup(rows, _distinct_keys(table, on), on, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key does not exist in ``table``."""
    return lookup(rows, _distinct_keys(table, on), on, "left_anti")


def with_key_exists_flag(
    rows: DataFrame, table: DataFrame, on: JoinKeys, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's join key exists in ``table``."""
    existing_keys = _distinct_keys(table, on).withColumn(flag_column, lit(True))
    return lookup(rows, existing_keys, on).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def _distinct_keys(table: DataFrame, on: JoinKeys) -> DataFrame:
    return table.select(*(on.values() if isinstance(on, Mapping) else on)).distinct()
