"""Ordered window functions that scale to skewed groups.

A Spark window sorts each group in a single task. When sampling finds a group too large for that,
the rows are range-partitioned into slices by sort order. The window is applied to each slice, and
the results are combined using the first and last rows of each of the group's slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from boutbook.scale.joins import lookup
from boutbook.session import get_shuffle_partitions
from boutbook.sources.scratch import materialize

# Skew threshold: groups with at most this many rows are not worth splitting.
HOT_GROUP_SETTING = "spark.boutbook.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000
# Expected sample size for a group at the threshold, enough to estimate its size to about 10%.
SAMPLED_ROWS_PER_HOT_GROUP = 100


def has_hot_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether a group exceeds both the skew threshold and an average shuffle partition."""
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    group_sizes = rows.sample(fraction=fraction, seed=0).groupBy(*keys).count()
    max_size, total = group_sizes.agg(F.max("count"), F.sum("count")).first()
    return max_size is not None and max_size > max(
        threshold * fraction, total / get_shuffle_partitions(spark)
    )


def with_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    running: Sequence[str] = (),
    census: DataFrame | None = None,
    sliced: bool | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys``, sorted by ``order_by`` (ascending, nulls last).

    ``position`` is the 1-based row number within a group. Each column ``c`` in ``previous``,
    ``following`` and ``running`` adds ``previous_c`` (lag), ``next_c`` (lead) and ``running_c``
    (cumulative sum) respectively. Columns in ``running`` must not contain nulls.

    If given, ``census`` is sampled for skew instead of ``rows``. It should be cheaper to compute
    and have at least as many rows in every group. To skip sampling, set ``sliced`` to the result
    of an earlier :func:`has_hot_group` call on the same or a coarser grouping.
    """
    spec = _SequenceSpec(keys, order_by, previous, following, running)
    if sliced is None:
        sliced = has_hot_group(rows if census is None else census, keys)
    return (
        _apply_sliced_window(rows, spec) if sliced else rows.withColumns(spec.columns())
    )


@dataclass(frozen=True)
class _SequenceSpec:
    keys: Sequence[str]
    order: Sequence[str]
    previous: Sequence[str]
    following: Sequence[str]
    running: Sequence[str]

    def sort_order(self) -> list[Column]:
        return [asc_nulls_last(name) for name in self.order]

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.sort_order())

    def columns(self) -> dict[str, Column]:
        window = self.window()
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            "position": row_number().over(window).cast("long"),
            **{f"previous_{name}": lag(name).over(window) for name in self.previous},
            **{f"next_{name}": lead(name).over(window) for name in self.following},
            **{
                f"running_{name}": F.sum(name).over(running_window)
                for name in self.running
            },
        }


def _apply_sliced_window(rows: DataFrame, spec: _SequenceSpec) -> DataFrame:
    slice_spec = replace(spec, keys=(*spec.keys, "_slice"))
    window_columns = slice_spec.columns()
    # Range bounds are sampled and may change on recomputation, so materialize before reuse.
    sliced_df = materialize(
        rows.repartitionByRange(*spec.keys, *spec.sort_order())
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {**window_columns, "_last": lead(lit(1)).over(slice_spec.window()).isNull()}
        )
    )
    is_first = col("position") == 1
    is_last = col("_last")
    slice_window = Window.partitionBy(*spec.keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    carry_columns, adjusted_columns = {}, {}
    for total_column in ("position", *(f"running_{name}" for name in spec.running)):
        carry_columns[total_column] = F.sum(_value_at_row(is_last, total_column)).over(
            preceding_window
        )
        adjusted_columns[total_column] = col(total_column) + zeroifnull(
            f"_carried_{total_column}"
        )
    for name in spec.previous:
        carry_columns[f"previous_{name}"] = lag(_value_at_row(is_last, name)).over(
            slice_window
        )
        adjusted_columns[f"previous_{name}"] = _carried_value_at_row(
            is_first, f"previous_{name}"
        )
    for name in spec.following:
        carry_columns[f"next_{name}"] = lead(_value_at_row(is_first, name)).over(
            slice_window
        )
        adjusted_columns[f"next_{name}"] = _carried_value_at_row(
            is_last, f"next_{name}"
        )

    boundaries = (
        sliced_df.filter(is_first | is_last)
        .groupBy(*slice_spec.keys)
        .agg(
            count("*").over(Window.partitionBy(*spec.keys)).alias("_slices"),
            *(value.alias(f"_carried_{name}") for name, value in carry_columns.items()),
        )
        .filter("_slices > 1")
    )
    # Each range bound splits at most one group, so the broadcast has under two rows per partition.
    joined_df = lookup(sliced_df, broadcast(boundaries), slice_spec.keys)
    return joined_df.withColumns(adjusted_columns).select(
        *rows.columns, *window_columns
    )


def _value_at_row(row: Column, name: str) -> Column:
    return F.max(when(row, col(name)))


def _carried_value_at_row(row: Column, name: str) -> Column:
    return when(row, col(f"_carried_{name}")).otherwise(col(name))
