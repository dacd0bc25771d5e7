"""Compute subtree totals with time-forward processing (Chiang et al., 1995).

Spark's external sort orders the nodes so that they are visited bottom-up. Each node pushes its
totals onto a priority queue, where they stay until its parent is visited.
"""

import heapq
import math
import pickle
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from boutbook.llm.shared_folder import resolve_arrow_path, arrow_reaches
from boutbook.sources.scratch import temporary_path

MAX_QUEUE_ITEMS = 200_000
# Spilled runs are read back BLOCK_ITEMS at a time, and merged once there are MAX_RUNS of them.
BLOCK_ITEMS = 1_000
MAX_RUNS = 64


class SpillingQueue:
    """A priority queue of tuples that spills a sorted run to a file when it reaches capacity.

    Spill files get unique names in ``spill_dir`` and are deleted once read. If Arrow can't access
    that directory, all items stay in memory: at most one per node in a shard.
    """

    def __init__(self, spill_dir: str, capacity: int = MAX_QUEUE_ITEMS) -> None:
        self._folder, self._capacity = spill_dir, capacity
        self._held: list[tuple] = []
        # Heap of (smallest item, tie-breaker, remaining items), with one entry per spilled run.
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._held, item)
        if len(self._held) < self._capacity:
            return
        if not arrow_reaches(self._folder):
            self._capacity = math.inf
            return
        items, self._held = sorted(self._held), []
        if len(self._runs) >= MAX_RUNS:
            heads, _, tails = zip(*self._runs)
            items, self._runs = heapq.merge(items, sorted(heads), *tails), []
        self._go_on_with(self._spilled(items))

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Pop all items with the prefix ``key``. The queue must not contain any smaller item."""
        while self._held and self._held[0][: len(key)] == key:
            yield heapq.heappop(self._held)
        while self._runs and self._runs[0][0][: len(key)] == key:
            item, _, tail = heapq.heappop(self._runs)
            self._go_on_with(tail)
            yield item

    def _go_on_with(self, run: Iterator[tuple]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, id(run), run))

    def _spilled(self, items: Iterable[tuple]) -> Iterator[tuple]:
        filesystem, spill_dir = resolve_arrow_path(self._folder)
        filesystem.create_dir(spill_dir)
        path = f"{spill_dir}/{uuid.uuid4().hex}"
        items = iter(items)
        n_blocks = 0
        with filesystem.open_output_stream(path) as stream:
            while block := list(islice(items, BLOCK_ITEMS)):
                pickle.dump(block, stream)
                n_blocks += 1
        with filesystem.open_input_stream(path) as stream:
            for _ in range(n_blocks):
                yield from pickle.load(stream)
        filesystem.delete_file(path)


def pass_totals_up(
    nodes_df: DataFrame, total_cols: Sequence[str], queue_items: int = MAX_QUEUE_ITEMS
) -> DataFrame:
    """Sum the long columns ``total_cols`` over the part of each node's subtree within its shard.

    ``nodes_df`` has ``node, parent, depth`` and ``shard``, the root of a connected part of the
    tree. The number of children in the shard is added to ``n_children``. Other columns pass
    through.
    """
    make_queue = partial(
        SpillingQueue, temporary_path(nodes_df.sparkSession), queue_items
    )
    sorted_df = nodes_df.repartition("shard").sortWithinPartitions(
        "shard", nodes_df.depth.desc(), "node"
    )
    return sorted_df.mapInArrow(
        lambda batches: _accumulate_subtree_totals(
            batches, ("n_children", *total_cols), make_queue()
        ),
        nodes_df.schema,
    )


def _accumulate_subtree_totals(
    batches: Iterator[pa.RecordBatch], sum_cols: Sequence[str], queue: SpillingQueue
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns = batch.select(
            ["shard", "depth", "node", "parent", *sum_cols]
        ).to_pydict()
        node_totals = []
        for shard, depth, node, parent, *sums in zip(*columns.values()):
            for message in queue.pop_all((-depth, node)):
                sums = [
                    total + child_total for total, child_total in zip(sums, message[2:])
                ]
            if node != shard:
                queue.push((1 - depth, parent, 1, *sums[1:]))
            node_totals.append(sums)
        results = {
            name: pa.array(sums, pa.int64())
            for name, sums in zip(sum_cols, zip(*node_totals))
        }
        yield pa.record_batch(
            {name: results.get(name, batch[name]) for name in batch.schema.names}
        )
