"""All-pairs comparison of the shingle sets in a tile, a group small enough for a single task."""

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from boutbook.llm.batches import lengths_to_bounds, concat_ranges, sum_segments
from boutbook.llm.chosen_path import find_component_roots
from boutbook.schemas import BINARY, BOOLEAN, LONG, record

SHINGLES_PER_PRODUCT = 4096
COMPARISON_SCHEMA = record(
    hood=LONG,
    member=LONG,
    n_shingles=LONG,
    unsettled=BOOLEAN,
    root=LONG,
    family=LONG,
    overlaps=ArrayType(record(core=LONG, shared=LONG)),
    fringe=BINARY,
)
COMPARISON_ARROW_SCHEMA = to_arrow_schema(COMPARISON_SCHEMA)


def compare_tile(tile: pa.Table, min_jaccard_percent: int) -> pa.Table:
    """Link a tile's members by Jaccard similarity and assign their components and families.

    ``root`` is the smallest member ID in each connected component. A family is seeded by a
    connected group of pivots and identified by the smallest one. Its core is the set of shingles
    found in a majority of those pivots, so tiles with the same pivots agree on both ID and core.

    Each ``unsettled`` member gets its ``overlaps`` with every core. If its component contains any
    families, it also gets the ``family`` among them with the largest overlap, and its shingles
    outside that family's core as ``fringe``.
    """
    tile = tile.sort_by("member")
    sizes = tile["n_shingles"].to_numpy()
    members = tile["member"].to_numpy()
    shingles = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
    intersections = _count_pairwise_intersections(shingles, sizes)
    adjacency = 100 * intersections >= min_jaccard_percent * (
        sizes + sizes[:, None] - intersections
    )
    roots = find_component_roots(len(tile), *adjacency.nonzero())

    families, overlaps, fringes = ([None] * len(tile) for _ in range(3))
    if len(unsettled_rows := np.flatnonzero(tile["unsettled"].to_numpy())):
        pivots = np.flatnonzero(tile["is_pivot"].to_numpy())
        bounds = lengths_to_bounds(sizes)
        codes = np.unique(shingles, return_inverse=True)[1]
        cores = _find_family_cores(
            codes, bounds, pivots, adjacency[np.ix_(pivots, pivots)]
        )
        overlap_counts = {
            pivot: sum_segments(np.isin(codes, core).astype(np.int32), bounds).tolist()
            for pivot, core in cores.items()
        }
        for row in unsettled_rows:
            overlaps[row] = [
                (members[pivot], overlap_counts[pivot][row]) for pivot in cores
            ]
            if reachable_pivots := [
                pivot for pivot in cores if roots[pivot] == roots[row]
            ]:
                best_pivot = max(
                    reachable_pivots, key=lambda pivot: overlap_counts[pivot][row]
                )
                row_slice = slice(bounds[row], bounds[row + 1])
                families[row] = members[best_pivot]
                fringes[row] = shingles[row_slice][
                    ~np.isin(codes[row_slice], cores[best_pivot])
                ].tobytes()
    passthrough_cols = tile.select(COMPARISON_SCHEMA.names[:4]).columns
    return pa.table(
        [*passthrough_cols, members[roots], families, overlaps, fringes],
        schema=COMPARISON_ARROW_SCHEMA,
    )


def _find_family_cores(
    codes: np.ndarray, bounds: np.ndarray, pivots: np.ndarray, adjacency: np.ndarray
) -> dict[int, np.ndarray]:
    """Map the row index of each family's first pivot to the shingle codes of the family's core."""
    roots = find_component_roots(len(pivots), *adjacency.nonzero())
    cores = {}
    for root in np.flatnonzero(np.bincount(roots) >= min(2, len(pivots))):
        rows = pivots[roots == root]
        family_codes = codes[
            concat_ranges(bounds[rows], bounds[rows + 1] - bounds[rows])
        ]
        distinct_codes, counts = np.unique(family_codes, return_counts=True)
        cores[pivots[root]] = distinct_codes[2 * counts > len(rows)]
    return cores


def _count_pairwise_intersections(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles each pair of sets shares, as the incidence matrix times its transpose."""
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][equals_prev | equals_next]
    columns = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_PRODUCT):
        block = slice(*columns.searchsorted([start, start + SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(sizes), columns[block][-1] - start + 1), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
