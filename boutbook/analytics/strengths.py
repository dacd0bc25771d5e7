"""Fit Bradley-Terry strengths from bout outcomes, placing all wrestlers on a common scale.

The log-strengths minimize the log loss plus an L2 penalty of half their sum of squares. There is
one coefficient per wrestler, too many for MLlib, which holds them on a single machine. They stay
in a DataFrame instead, and the driver collects only the aggregates that L-BFGS needs to choose the
next step (Chen, Wang and Zhou, 2014).

Pairs and wrestlers are packed into blocks, one row of arrays each, that stay in their partitions.
Each iteration shuffles a wrestler's strength once to every pair block that needs it, then shuffles
the partial sums back.
"""

from contextlib import ExitStack
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    inline,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from boutbook.analytics import strength_blocks as blocks
from boutbook.operators.matches import get_distinct_bouts
from boutbook.schemas import DOUBLE, INT, LONG, record
from boutbook.session import spares_disk
from boutbook.sources.scratch import materialize, materialize_measured, release
from boutbook.sources.tables import cached

# Serialize the module with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(blocks)

# Number of previous steps and their gradient changes used to compute the next step.
LBFGS_HISTORY_SIZE = 2
MAX_PASSES = 500
# Relative tolerance for floating-point error from nondeterministic summation order.
LOSS_TOLERANCE = 1e-11
# Approximate maximum number of pairs per block.
BLOCK_PAIRS = 500_000

INTS, LONGS, DOUBLES = map(ArrayType, (INT, LONG, DOUBLE))


class _OptimizerState(NamedTuple):
    """Per-block log-strengths ``x`` and loss gradients, plus aggregates across all blocks."""

    stored: DataFrame
    sums: dict[str, float]


class _BlockPartitioner(ExitStack):
    """Co-partitions DataFrames by block so they can be joined without a shuffle."""

    def __init__(self, num_partitions: int) -> None:
        super().__init__()
        self._partitions = num_partitions

    def hold(self, df: DataFrame) -> DataFrame:
        """Repartition a materialized DataFrame by block and cache it until this context exits."""
        cached_df = self.enter_context(
            cached(df.repartition(self._partitions, "block"))
        )
        # The planner only uses a cached DataFrame's partitioning once the cache is populated.
        cached_df.count()
        return cached_df

    def deliver(self, messages: DataFrame, cached_df: DataFrame) -> PandasCogroupedOps:
        """Cogroup each cached block with its incoming messages."""
        partitioned_messages = messages.repartition(self._partitions, "block")
        # The messages may derive from cached_df; the projection avoids self-join ambiguity.
        return (
            cached_df.toDF(*cached_df.columns)
            .groupBy("block")
            .cogroup(partitioned_messages.groupBy("block"))
        )


@spares_disk
def fit_strengths(sheet: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Fit the model and return wins, losses and strength for each wrestler ID.

    The Hessian is the identity plus a graph Laplacian, so each log-strength's error is at most the
    gradient's infinity norm. ``tolerance`` therefore bounds every strength's relative error.
    """
    pair_counts = get_distinct_bouts(sheet).groupBy("winner", "loser").count()
    pair_counts, metrics = materialize_measured(pair_counts, pairs=count("*"))
    parallelism = sheet.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, metrics["pairs"] // BLOCK_PAIRS + 1)
    pairs, wrestlers = _build_blocks(pair_counts, num_blocks)
    release(pair_counts)
    with _BlockPartitioner(num_blocks) as partitioner:
        cached_dfs = [partitioner.hold(df.drop("ids")) for df in (pairs, wrestlers)]
        final_state = _minimize(partitioner, *cached_dfs, tolerance)
    release(pairs)
    return (
        wrestlers.join(final_state.stored, "block")
        .select(inline(arrays_zip("ids", "wins", "losses", "x")))
        .selectExpr("ids AS wrestler_id", "wins", "losses", "exp(x) AS strength")
    )


def _build_blocks(
    pair_counts: DataFrame, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Build and materialize the pair blocks and wrestler blocks.

    Pairs are range-partitioned evenly to avoid skew, so a wrestler with very many pairs spans
    several blocks.
    """
    ids_type = ArrayType(pair_counts.schema["winner"].dataType)
    block_schema = partial(record, block=LONG, ids=ids_type, peers=LONGS)
    wrestler_block_ids = {
        f"{side}_home": pmod(xxhash64(side), num_blocks) for side in ("winner", "loser")
    }
    pairs = materialize(
        pair_counts.repartitionByRange(num_blocks, "winner", "loser")
        .withColumns({"block": spark_partition_id().cast("long"), **wrestler_block_ids})
        .mapInArrow(
            blocks.pack_pairs, block_schema(winners=INTS, losers=INTS, counts=LONGS)
        )
    )
    wrestlers = materialize(
        pairs.mapInArrow(
            blocks.send_records,
            _build_message_schema(ids=ids_type, wins=LONGS, losses=LONGS),
        )
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            blocks.pack_wrestlers, block_schema(places=INTS, wins=LONGS, losses=LONGS)
        )
    )
    return pairs, wrestlers


def _minimize(
    partitioner: _BlockPartitioner,
    pairs: DataFrame,
    wrestlers: DataFrame,
    tolerance: float,
) -> _OptimizerState:
    state = _evaluate(partitioner, pairs, wrestlers, [], None)
    step_length = 1.0
    # The latest accepted iterates, most recent first: materialized, and cached by the partitioner.
    materialized_dfs, history = [], []
    for _ in range(MAX_PASSES):
        if (state.sums["steepest"] or 0) <= tolerance:
            for df in materialized_dfs:
                release(df)
            return state
        if not materialized_dfs or materialized_dfs[0] is not state.stored:
            materialized_dfs.insert(0, state.stored)
            history.insert(
                0,
                partitioner.hold(
                    state.stored.select("block", "x", "gradient", "curvature")
                ),
            )
            if len(history) > LBFGS_HISTORY_SIZE + 1:
                history.pop().unpersist()
                release(materialized_dfs.pop())
        step = blocks.SearchStep(
            *_compute_search_direction(state.sums, len(history) - 1), step_length
        )
        trial_state = _evaluate(partitioner, pairs, wrestlers, history, step)
        if trial_state.sums["loss"] <= state.sums["loss"] * (1 + LOSS_TOLERANCE):
            state, step_length = trial_state, 1.0
        else:
            release(trial_state.stored)
            step_length /= 2
    raise RuntimeError(f"the strengths did not settle in {MAX_PASSES} passes")


def _compute_search_direction(
    dot_products: dict[str, float], history_size: int
) -> tuple[dict, dict]:
    """Run the L-BFGS two-loop recursion on precomputed dot products instead of full vectors."""
    lags = range(history_size)
    change_weights, step_weights = {}, {}
    for i in lags:
        alpha_numerator = dot_products[f"step{i}_gradient"] - sum(
            weight * dot_products[f"step{i}_change{j}"]
            for j, weight in change_weights.items()
        )
        change_weights[i] = alpha_numerator / dot_products[f"step{i}_change{i}"]
    for i in reversed(lags):
        beta_numerator = dot_products[f"change{i}_gradient"]
        beta_numerator -= sum(
            weight * dot_products[f"change{i}_change{j}"]
            for j, weight in change_weights.items()
        )
        beta_numerator += sum(
            weight * dot_products[f"step{j}_change{i}"]
            for j, weight in step_weights.items()
        )
        step_weights[i] = (
            change_weights[i] - beta_numerator / dot_products[f"step{i}_change{i}"]
        )
    return change_weights, step_weights


def _evaluate(
    partitioner: _BlockPartitioner,
    pairs: DataFrame,
    wrestlers: DataFrame,
    history: list[DataFrame],
    step: blocks.SearchStep | None,
) -> _OptimizerState:
    """Evaluate the objective after ``step`` from ``history[0]``, or at the initial point if None."""
    for lag, iterate in enumerate(history):
        columns = ["x", "gradient"] if lag else ["x", "gradient", "curvature"]
        lagged_df = iterate.selectExpr(
            "block", *(f"{name} AS {name}{lag}" for name in columns)
        )
        wrestlers = wrestlers.join(lagged_df.hint("merge"), "block")
    lags = range(min(len(history), LBFGS_HISTORY_SIZE))
    right_operands = ["gradient", *(f"change{i}" for i in lags)]
    dot_product_names = [
        f"{left}{i}_{right}"
        for left, i, right in product(("step", "change"), lags, right_operands)
    ]

    strengths = wrestlers.mapInArrow(
        partial(blocks.send_strengths, step), _build_message_schema(x=DOUBLES)
    )
    partials = partitioner.deliver(strengths, pairs).applyInArrow(
        blocks.score_pairs,
        _build_message_schema(gradient=DOUBLES, curvature=DOUBLES, loss=DOUBLE),
    )
    metrics = {"steepest": F.max("steepest")} | {
        name: F.sum(name) for name in ["loss", *dot_product_names]
    }
    metric_types = dict.fromkeys(metrics, DOUBLE)
    evaluated_blocks = partitioner.deliver(partials, wrestlers).applyInArrow(
        lambda block, messages: blocks.evaluate_block(
            step, dot_product_names, block, messages
        ),
        record(
            block=LONG, x=DOUBLES, gradient=DOUBLES, curvature=DOUBLES, **metric_types
        ),
    )
    return _OptimizerState(*materialize_measured(evaluated_blocks, **metrics))


def _build_message_schema(**payload_types: DataType) -> StructType:
    return record(block=LONG, sender=LONG, **payload_types)
