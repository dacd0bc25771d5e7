"""Report how document filters overlap and what each one removes under every filter order.

Documents are aggregated into one count per bitmask of failed filters. Orders are numbered
lexicographically by Lehmer rank, so orders with a common prefix form a contiguous rank interval. A
mask is removed at step k by exactly those orders that start with k - 1 filters it passes followed
by one it fails. Its count is added at the start of each such interval and subtracted at the end,
and a prefix sum over the ranks gives the totals. This avoids cross joining documents with orders.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from boutbook.schemas import INT, TEXT, record
from boutbook.sources.scratch import materialize
from boutbook.sources.tables import create_local_dataframe

# Seven filters give 5,040 permutations, which keeps both broadcast tables under 70,000 rows.
MAX_FILTERS = 7


def audit_filter_orders(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and one-based ``step``, including zero counts.

    ``fail_conditions`` maps each filter name to the condition under which a row fails it, and
    ``filter_order`` concatenates the names. For each step's ``filter``, the per-part metrics are:

    - ``kept``: rows remaining after the step; ``removed``: rows removed by it;
    - ``redundant``: failing rows removed earlier; ``unique_fails``: rows failing only this filter;
    - one column per entry in ``losses``: rows removed by the step that meet that condition;
    - ``shapley``: rows removed by the filter, summed over all orders.

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are
    counted separately. Empty input returns no rows. Only the referenced columns are read.
    """
    if not 0 < len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    losses = losses or {}
    loss_cols = {f"lost_{i}": name for i, name in enumerate(losses)}
    mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    part = lit("") if part is None else coalesce(part.cast("string"), lit(""))
    mask_counts = materialize(
        df.groupBy(part.alias("part"), mask.alias("mask")).agg(
            count("*").alias("removed"),
            *(
                count_if(losses[name]).alias(column)
                for column, name in loss_cols.items()
            ),
        )
    )
    metrics = ["removed", *loss_cols]
    deltas = _compute_rank_deltas(mask_counts, len(fail_conditions), metrics)
    steps = _build_step_grid(mask_counts, list(fail_conditions)).join(
        deltas, ["part", "step", "rank"], "left"
    )

    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    totals = {name: zeroifnull(F.sum(name).over(rank_window)) for name in metrics}
    return (
        steps.repartition("part")
        .withColumns(totals)
        .select(
            "part",
            "filter_order",
            "step",
            (col("documents") - F.sum("removed").over(step_window)).alias("kept"),
            "removed",
            (col("fails") - col("removed")).alias("redundant"),
            "unique_fails",
            *(col(column).alias(name) for column, name in loss_cols.items()),
            F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley"),
            "filter",
        )
    )


def iter_removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(step, start, end)``, where orders ranked in [start, end) remove the mask at step."""

    def expand_prefix(
        remaining: Sequence[int], base_rank: int
    ) -> Iterator[tuple[int, int, int]]:
        for digit, bit in enumerate(remaining):
            width = factorial(len(remaining) - 1)
            start = base_rank + digit * width
            if mask >> bit & 1:
                yield n_filters - len(remaining) + 1, start, start + width
            else:
                yield from expand_prefix(
                    [other for other in remaining if other != bit], start
                )

    return expand_prefix(range(n_filters), 0)


def _compute_rank_deltas(
    mask_counts: DataFrame, n_filters: int, metrics: Sequence[str]
) -> DataFrame:
    """Compute each metric's change from the previous rank, per part and step."""
    endpoints = (
        (mask, step, rank, sign)
        for mask in range(1 << n_filters)
        for step, start, end in iter_removal_intervals(mask, n_filters)
        for rank, sign in ((start, 1), (end, -1))
    )
    endpoints = create_local_dataframe(
        mask_counts.sparkSession,
        endpoints,
        record(mask=INT, step=INT, rank=INT, sign=INT),
    )
    signed_sums = (F.sum(col("sign") * col(name)).alias(name) for name in metrics)
    return (
        mask_counts.join(broadcast(endpoints), "mask")
        .groupBy("part", "step", "rank")
        .agg(*signed_sums)
    )


def _build_step_grid(mask_counts: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Build one row per part, order and step, with the order-independent counts."""
    steps = (
        (
            bit,
            filter_names[bit],
            rank,
            step,
            "".join(filter_names[other] for other in order),
        )
        for rank, order in enumerate(permutations(range(len(filter_names))))
        for step, bit in enumerate(order, 1)
    )
    schema = record(bit=INT, filter=TEXT, rank=INT, step=INT, filter_order=TEXT)
    mask_bits = mask_counts.withColumn(
        "bit", explode(lit(list(range(len(filter_names)))))
    )
    filter_counts = mask_bits.groupBy("part", "bit").agg(
        expr("sum(removed) AS documents"),
        expr("sum(removed * getbit(mask, bit)) AS fails"),
        expr("sum(if(mask = shiftleft(1, bit), removed, 0)) AS unique_fails"),
    )
    return filter_counts.join(
        broadcast(create_local_dataframe(mask_counts.sparkSession, steps, schema)),
        "bit",
    )
