"""Per-block NumPy operations that run on the executors to fit Bradley-Terry strengths.

The order of the wrestlers shared by a pair block and a wrestler block is fixed during setup, so
later messages between them can omit IDs. A block's ``peers`` array holds the destination block of
each value it sends, in ascending order.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class SearchStep:
    """An L-BFGS step: its length and the weights of past gradient changes and steps, by lag."""

    of_change: dict[int, float]
    of_step: dict[int, float]
    length: float


def pack_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition of pairs into one row, encoding each wrestler as an index into ``ids``."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    pairs = {name: table[name].to_numpy() for name in table.column_names}
    all_ids = np.concatenate([pairs["winner"], pairs["loser"]])
    ids, first_indices, inverse_indices = np.unique(
        all_ids, return_index=True, return_inverse=True
    )
    wrestler_block_ids = np.concatenate([pairs["winner_home"], pairs["loser_home"]])[
        first_indices
    ]
    sort_order = np.argsort(wrestler_block_ids, kind="stable")
    winners, losers = np.split(
        np.argsort(sort_order).astype(np.int32)[inverse_indices], 2
    )
    yield from _to_single_row_table(
        block=pairs["block"][0],
        ids=ids[sort_order],
        peers=wrestler_block_ids[sort_order],
        winners=winners,
        losers=losers,
        counts=pairs["count"],
    ).to_batches()


def send_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each pair block's wrestler IDs and win/loss counts to the wrestler blocks."""
    for pairs in _blocks(batches):
        wins, losses = (
            totals.astype(np.int64) for totals in _sum_by_side(pairs, pairs["counts"])
        )
        yield _build_messages(pairs, ids=pairs["ids"], wins=wins, losses=losses)


def pack_wrestlers(messages: pa.Table) -> pa.Table:
    """Build a wrestler block; ``places`` maps each value sent or received to a wrestler index."""
    received = _concat_messages(messages)
    ids, inverse_indices = np.unique(received["ids"], return_inverse=True)
    return _to_single_row_table(
        block=messages["block"][0].as_py(),
        ids=ids,
        peers=received["sender"],
        places=inverse_indices.astype(np.int32),
        wins=np.bincount(inverse_indices, received["wins"]).astype(np.int64),
        losses=np.bincount(inverse_indices, received["losses"]).astype(np.int64),
    )


def send_strengths(
    move: SearchStep | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the search step and send each pair block its wrestlers' updated log-strengths."""
    for wrestlers in _blocks(batches):
        yield _build_messages(
            wrestlers, x=_apply_step(wrestlers, move)[wrestlers["places"]]
        )


def score_pairs(block: pa.Table, messages: pa.Table) -> pa.Table:
    """Compute a pair block's partial gradient, curvature and loss from received log-strengths."""
    (pairs,), x = _blocks(block.to_batches()), _concat_messages(messages)["x"]
    logit = x[pairs["winners"]] - x[pairs["losers"]]
    loser_win_prob = np.exp(-np.logaddexp(0, logit))
    winner_residuals, loser_residuals = _sum_by_side(
        pairs, pairs["counts"] * loser_win_prob
    )
    curvature = sum(
        _sum_by_side(pairs, pairs["counts"] * loser_win_prob * (1 - loser_win_prob))
    )
    partials = pa.table(
        _build_messages(
            pairs, gradient=loser_residuals - winner_residuals, curvature=curvature
        )
    )
    loss = np.sum(pairs["counts"] * np.logaddexp(0, -logit))
    return partials.append_column(
        "loss", pa.array(np.full(len(partials), loss / len(partials)))
    )


def evaluate_block(
    move: SearchStep | None,
    dot_product_names: Sequence[str],
    block: pa.Table,
    messages: pa.Table,
) -> pa.Table:
    """Compute a block's updated ``x``, its derivatives, and its partial loss and dot products."""
    (wrestlers,), received = _blocks(block.to_batches()), _concat_messages(messages)
    x = _apply_step(wrestlers, move)
    gradient = x + np.bincount(wrestlers["places"], received["gradient"])
    curvature = 1 + np.bincount(wrestlers["places"], received["curvature"])
    vectors = _compute_history_deltas(
        [x, *_get_history(wrestlers, "x")],
        [gradient, *_get_history(wrestlers, "gradient")],
    )
    vectors["gradient"] = gradient

    def dot(left: str, right: str) -> float:
        scale = curvature if left.startswith("change") else 1
        return np.sum(vectors[left] * vectors[right] / scale)

    return _to_single_row_table(
        block=wrestlers["block"],
        x=x,
        gradient=gradient,
        curvature=curvature,
        steepest=np.abs(gradient).max(),
        loss=messages["loss"].to_numpy().sum() + np.sum(x * x) / 2,
        **{name: dot(*name.split("_")) for name in dot_product_names},
    )


def _apply_step(wrestlers: dict, move: SearchStep | None) -> np.ndarray:
    if move is None:
        # Initialize with one Newton step from equal strengths.
        wins = wrestlers["wins"]
        losses = wrestlers["losses"]
        return 2 * (wins - losses) / (4 + wins + losses)
    deltas = _compute_history_deltas(
        _get_history(wrestlers, "x"), _get_history(wrestlers, "gradient")
    )
    weighted_changes = sum(
        deltas[f"change{lag}"] * weight for lag, weight in move.of_change.items()
    )
    weighted_steps = sum(
        deltas[f"step{lag}"] * weight for lag, weight in move.of_step.items()
    )
    direction = (weighted_changes - wrestlers["gradient0"]) / wrestlers[
        "curvature0"
    ] - weighted_steps
    return wrestlers["x0"] + direction * move.length


def _get_history(wrestlers: dict, name: str) -> list[np.ndarray]:
    """Return the history arrays ``<name>0``, ``<name>1``, etc., most recent first."""
    return [
        values
        for column, values in wrestlers.items()
        if column.rstrip("0123456789") == name
    ]


def _compute_history_deltas(
    iterates: list[np.ndarray], gradients: list[np.ndarray]
) -> dict:
    return {
        f"{name}{lag}": values[lag] - values[lag + 1]
        for name, values in (("step", iterates), ("change", gradients))
        for lag in range(len(values) - 1)
    }


def _sum_by_side(pairs: dict, values: np.ndarray) -> list[np.ndarray]:
    """Sum per-pair values by wrestler, separately for the winner and loser sides."""
    return [
        np.bincount(pairs[side], values, len(pairs["peers"]))
        for side in ("winners", "losers")
    ]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield {
                name: value.as_py() if name == "block" else np.asarray(value.values)
                for name, value in zip(batch.column_names, row)
            }


def _to_single_row_table(**columns: np.ndarray | float) -> pa.Table:
    return pa.table(
        {
            name: (
                pa.ListArray.from_arrays([0, len(value)], value)
                if np.ndim(value)
                else [value]
            )
            for name, value in columns.items()
        }
    )


def _build_messages(sender: dict, **arrays: np.ndarray) -> pa.RecordBatch:
    """Split the arrays into one message row per destination block in the sender's ``peers``."""
    receiver_ids, start_indices = np.unique(sender["peers"], return_index=True)
    offsets = np.append(start_indices, len(sender["peers"])).astype(np.int32)
    payload = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in arrays.items()
    }
    sender_ids = np.full_like(receiver_ids, sender["block"])
    return pa.RecordBatch.from_pydict(
        {"block": receiver_ids, "sender": sender_ids, **payload}
    )


def _concat_messages(messages: pa.Table) -> dict[str, np.ndarray]:
    """Concatenate message arrays in ascending sender order and add each value's sender ID."""
    messages = messages.sort_by("sender")
    list_cols = [
        field.name for field in messages.schema if pa.types.is_list(field.type)
    ]
    list_arrays = [messages[name].combine_chunks() for name in list_cols]
    sender_ids = np.repeat(
        messages["sender"].to_numpy(), list_arrays[0].value_lengths().to_numpy()
    )
    arrays = {
        name: np.asarray(array.flatten()) for name, array in zip(list_cols, list_arrays)
    }
    return arrays | {"sender": sender_ids}
