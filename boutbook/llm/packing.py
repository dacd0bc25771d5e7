"""Pack tokenized documents into fixed-length training sequences with little padding.

:func:`tokenize_into_pieces` tokenizes and splits documents, :func:`pack_pieces` bin-packs the
pieces, and :func:`build_sequences` concatenates their token ids into training sequences.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    posexplode,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from boutbook.functions.text import quoted
from boutbook.llm.batches import lengths_to_bounds, apply_text_kernel, concat_ranges
from boutbook.llm.rows import text_or_empty
from boutbook.llm.vocabulary import (
    LOWERCASE_LETTERS,
    broadcast_tokenizer_definition,
    build_lowercase_tokenizer,
    make_text_splitter,
    load_tokenizer,
)
from boutbook.schemas import BINARY, LONG, record
from boutbook.session import get_shuffle_partitions

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 4096
# Pieces are split to fill gaps only when a group's padding would exceed this fraction.
MAX_PADDING = 0.005
# This many groups of full-length pieces take half a gigabyte, including their token ids.
GROUPS_PER_TASK = 16
# A rough estimate, used only to choose the number of groups before tokenization.
BYTES_PER_TOKEN = 3
# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Each task caches token ids by word and clears the cache once it exceeds this size.
MAX_CACHED_IDS = 4_000_000
WORDS_PER_CALL = 500
PIECES_PER_BATCH = 1_000


def tokenize_into_pieces(
    docs: DataFrame,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids``. A null or empty text yields one piece
    containing only ``eos_id``. Duplicate rows and rows with a null id are processed like any other,
    empty input returns no rows, and only ``doc_id`` and ``text`` are read.
    """
    definition = broadcast_tokenizer_definition(docs.sparkSession, tokenizer_path)
    tokenized = apply_text_kernel(
        lambda: _CachingTokenizer(definition.value, eos_id, capacity),
        record(doc_tokens=LONG, pieces=ArrayType(BINARY)),
    )
    pieces = docs.select("doc_id", tokenized.alias("cut")).select(
        "doc_id", "cut.doc_tokens", posexplode("cut.pieces").alias("number", "ids")
    )
    return pieces.selectExpr(
        "doc_id",
        f"number * {capacity}L AS start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "doc_tokens",
        "ids",
    )


class _CachingTokenizer:
    """Tokenizer wrapper that caches token ids by word and encodes only cache misses."""

    def __init__(self, definition: str, eos_id: int, capacity: int) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._cut = make_text_splitter(self._tokenizer)
        self._faster = build_lowercase_tokenizer(self._tokenizer)
        self._end_id, self._capacity = eos_id, capacity
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._lengths = np.zeros(0, TOKEN_ID_DTYPE), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> list:
        chunks = self._cut(texts)
        cache_indices = self._entries(chunks.vocabulary.cast(pa.large_string()))
        chunk_entries = cache_indices[chunks.codes]
        ids = self._ids[
            concat_ranges(
                lengths_to_bounds(self._lengths)[chunk_entries],
                self._lengths[chunk_entries],
            )
        ]
        token_counts = chunks.totals(self._lengths[cache_indices])
        ids_with_eos = np.insert(ids, np.cumsum(token_counts), self._end_id)
        step = self._capacity
        pieces = [
            [
                document[start : start + step].tobytes()
                for start in range(0, len(document), step)
            ]
            for document in np.split(ids_with_eos, np.cumsum(token_counts + 1)[:-1])
        ]
        return [token_counts + 1, pieces]

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        if len(self._ids) + len(self._known) > MAX_CACHED_IDS:
            self._forget()
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        is_lowercase = pc.equal(pc.utf8_ltrim(words, LOWERCASE_LETTERS), "").to_numpy(
            zero_copy_only=False
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[np.argsort(is_lowercase[misses], kind="stable")]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        batches = np.split(misses, range(WORDS_PER_CALL, len(misses), WORDS_PER_CALL))
        encoded = (
            self._encode(words.take(batch), is_lowercase[batch].all())
            for batch in batches
        )
        self._ids, self._lengths = map(
            np.concatenate, zip((self._ids, self._lengths), *encoded)
        )
        self._known = pa.concat_arrays([self._known, words.take(misses)])
        return cache_indices

    def _encode(self, words: pa.Array, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token ids and the token count of each word.

        As a fast path, ``plain`` words (lowercase letters only) are encoded as a single string.
        Falls back to pretokenized input if that does not preserve word boundaries.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        if use_fast_path := plain and self._faster is not None:
            encoding = self._faster.encode(" ".join(word_list))
        else:
            encoding = self._tokenizer.encode(
                word_list, is_pretokenized=True, add_special_tokens=False
            )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        if use_fast_path and (len(lengths) > len(words) or not lengths.all()):
            return self._encode(words, plain=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE), lengths


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin that fits it, returning bin indices and offsets.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so finding and updating a bin take logarithmic time.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have a length of 1 to {capacity}")
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


class Fragments(NamedTuple):
    """Slices of pieces, each starting ``skipped`` tokens in, with their target bins and offsets."""

    pieces: np.ndarray
    skipped: np.ndarray
    lengths: np.ndarray
    bins: np.ndarray
    offsets: np.ndarray


def fill_gaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int, max_padding: float
) -> Fragments:
    """Redistribute pieces from the emptiest bins into the other bins' gaps, largest gap first.

    Stops once the padding fraction is at most ``max_padding`` or no more bins can be eliminated.
    The moved pieces are concatenated and split at every piece or gap boundary.
    """
    bin_loads = np.bincount(bins, lengths).astype(np.int64)
    fractional_bins = lengths.sum() / capacity
    max_bins = max(
        math.ceil(fractional_bins), math.floor(fractional_bins / (1 - max_padding))
    )
    target_bins = np.argsort(-bin_loads, kind="stable")[:max_bins][::-1]
    moved_pieces = np.flatnonzero(~np.isin(bins, target_bins))
    piece_bounds = lengths_to_bounds(lengths[moved_pieces])
    gap_bounds = lengths_to_bounds(capacity - bin_loads[target_bins])
    split_points = np.union1d(piece_bounds, gap_bounds[gap_bounds < piece_bounds[-1]])
    starts = split_points[:-1]
    piece_idx, gap_idx = (
        bounds.searchsorted(starts, "right") - 1
        for bounds in (piece_bounds, gap_bounds)
    )
    offsets = bin_loads[target_bins[gap_idx]] + starts - gap_bounds[gap_idx]
    return Fragments(
        moved_pieces[piece_idx],
        starts - piece_bounds[piece_idx],
        np.diff(split_points),
        target_bins[gap_idx],
        offsets,
    )


def estimate_group_count(docs: DataFrame, capacity: int = SEQUENCE_LENGTH) -> int:
    """Estimate the number of groups needed for about ``PIECES_PER_GROUP`` pieces in each."""
    pieces_per_doc = 1 + floor(
        octet_length(text_or_empty()) / (BYTES_PER_TOKEN * capacity)
    )
    return math.ceil(
        (docs.agg(F.sum(pieces_per_doc)).first()[0] or 1) / PIECES_PER_GROUP
    )


def pack_pieces(
    pieces: DataFrame,
    num_groups: int,
    capacity: int = SEQUENCE_LENGTH,
    seed: int = 0,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` using first-fit decreasing; other columns pass through.

    Pieces are partitioned into ``num_groups`` groups by a seeded hash of all their columns. Each
    group is packed independently, with the hash breaking ties between equal lengths. A heavily
    skewed group, such as one with many duplicates of a row, is split into subgroups of consecutive
    hashes. The packing is therefore deterministic for the given pieces and seed. Sequence ids are
    unique but not consecutive.

    If padding exceeds ``max_padding``, as when all pieces share a length that packs poorly, some
    are split by :func:`fill_gaps` and their ``start``, ``length`` and ``ids`` are updated. Pieces
    are never split without a ``start`` column. With an ``ids`` column, the partition count is
    raised above the session's shuffle partitions when needed.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be a share from 0 to below 1")
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64(lit(seed), *map(quoted, pieces.columns))
    # Until packing, the two output columns temporarily hold each piece's group id and row hash.
    partitioned = pieces.withColumns(
        {"sequence_id": pmod(row_hash, lit(num_groups)), "offset": row_hash}
    )
    num_partitions = math.ceil(num_groups / GROUPS_PER_TASK)
    if "ids" in pieces.columns and num_partitions > get_shuffle_partitions(
        pieces.sparkSession
    ):
        partitioned = partitioned.repartition(num_partitions, "sequence_id")
    else:
        partitioned = partitioned.repartition("sequence_id")

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group_id, row_offset), runs in groupby(
            _runs(batches, 2 * PIECES_PER_GROUP), itemgetter(0)
        ):
            packed = _pack_group(
                pa.Table.from_batches(run for _, run in runs), capacity, max_padding
            )
            sequence_ids = (
                packed["sequence_id"].to_numpy() + row_offset
            ) * num_groups + group_id
            yield from _with_columns(packed, sequence_id=sequence_ids).to_batches(
                PIECES_PER_BATCH
            )

    ordered = partitioned.sortWithinPartitions("sequence_id", "offset")
    return ordered.mapInArrow(pack_groups, partitioned.schema.toNullable())


def _runs(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Slice batches at group boundaries and after every ``max_rows`` rows of a group.

    Each slice is keyed by its group id and the row offset of its subgroup within that group.
    """
    group_id, rows_seen = None, 0
    for batch in batches:
        group_ids = batch["sequence_id"].to_numpy()
        start = 0
        while start < len(batch):
            if group_ids[start] != group_id:
                group_id, rows_seen = int(group_ids[start]), 0
            end = min(
                int(group_ids.searchsorted(group_id, "right")),
                start + max_rows - rows_seen % max_rows,
            )
            yield (group_id, rows_seen - rows_seen % max_rows), batch[start:end]
            rows_seen, start = rows_seen + end - start, end


def _pack_group(pieces: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    """Bin-pack one group's pieces, storing each piece's bin index in ``sequence_id``."""
    pieces = pieces.sort_by([("length", "descending"), ("offset", "ascending")])
    lengths = pieces["length"].to_numpy()
    bins, offsets = map(np.array, first_fit(lengths.tolist(), capacity))
    pieces = _with_columns(pieces, sequence_id=bins, offset=offsets)
    fragments = fill_gaps(lengths, bins, capacity, max_padding)
    if "start" not in pieces.column_names or not len(fragments.pieces):
        return pieces
    moved = pieces.take(fragments.pieces)
    updates = {
        "start": moved["start"].to_numpy() + fragments.skipped,
        "length": fragments.lengths,
    }
    if "ids" in pieces.column_names:
        token_arrays = (
            np.frombuffer(ids, TOKEN_ID_DTYPE) for ids in moved["ids"].to_pylist()
        )
        spans = zip(token_arrays, fragments.skipped, fragments.lengths)
        updates["ids"] = [
            ids[skipped:][:length].tobytes() for ids, skipped, length in spans
        ]
    moved = _with_columns(
        moved, sequence_id=fragments.bins, offset=fragments.offsets, **updates
    )
    return pa.concat_tables(
        [pieces.take(np.delete(np.arange(len(pieces)), fragments.pieces)), moved]
    )


def _with_columns(table: pa.Table, **values: Sequence) -> pa.Table:
    columns = [values.get(name, table[name]) for name in table.column_names]
    return pa.table(columns, schema=table.schema)


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``sequence_id, n_tokens, doc_ids, offsets, ids``.

    ``ids`` is padded to ``capacity``, unless the sequence's length is a power of two.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )
