"""Wu-Manber multi-pattern search (1994) over sequences of 64-bit word hashes.

A scan needs only the lookup tables, whose size is set by the caller regardless of the number of
patterns. It returns candidate start positions, each of which maps to a hash bucket. The patterns
themselves are stored separately by bucket, where candidates are verified against them.
"""

from collections.abc import Iterator, Mapping

import numpy as np

from boutbook.llm.batches import splitmix64

# Shift tables keyed by pattern length. Each maps the hash of the word block ending at the cursor to
# how far the cursor can advance without skipping the end of a match. Lengths get separate tables
# because short patterns would reduce every shift. BUCKETS keys a Bloom filter of non-empty buckets.
Tables = dict[int, np.ndarray]
BUCKETS = 0
NUM_PROBES = 4
SLOTS_PER_WORD = 16
# The text is split into lanes of this many positions. All lane cursors advance in one vector step.
LANE_SIZE = 256
PREFIX_BITS = np.uint64(32)


def compute_table_sizes(
    words_by_length: Mapping[int, int], max_bytes: int
) -> dict[int, int]:
    """Return each table's size in bytes, given the source word count for each pattern length.

    The Bloom filter gets at most half of ``max_bytes``, and the shift tables share the other half.
    """
    total_words = max(sum(words_by_length.values()), 1)
    bytes_per_word = min(2 * SLOTS_PER_WORD, max_bytes / 2 / total_words)
    word_counts = {BUCKETS: total_words, **words_by_length}
    return {
        key: 1 << (int(n * bytes_per_word) // 2).bit_length()
        for key, n in word_counts.items()
    }


def create_empty_tables(sizes: Mapping[int, int]) -> Tables:
    """Create an empty Bloom filter and shift tables initialized to the maximum shift."""
    return {
        key: np.full(size, 0 if key == BUCKETS else _max_shift(key), np.uint8)
        for key, size in sizes.items()
    }


def add_patterns(
    tables: Tables, hashes: np.ndarray, starts: np.ndarray, length: int
) -> None:
    """Add the patterns ``hashes[start:start + length]`` to the tables in place."""
    shifts = tables[length]
    for distance in range(_max_shift(length)):
        slots = _hash_blocks(hashes, starts + length - 1 - distance, length) & (
            len(shifts) - 1
        )
        shifts[slots] = np.minimum(shifts[slots], distance)
    for byte_idx, masks in _iter_probe_positions(
        buckets(hashes, starts, length), tables[BUCKETS]
    ):
        np.bitwise_or.at(tables[BUCKETS], byte_idx, masks)


def merged(name: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge matching slices of two partial tables: OR for Bloom filters, minimum for shifts."""
    return one | other if name == BUCKETS else np.minimum(one, other)


def candidates(tables: Tables, hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every pattern match of this length. May include false positives."""
    starts = _find_candidate_ends(tables[length], hashes, length) - length + 1
    in_filter = np.ones(len(starts), bool)
    for byte_idx, masks in _iter_probe_positions(
        buckets(hashes, starts, length), tables[BUCKETS]
    ):
        in_filter &= tables[BUCKETS][byte_idx] & masks > 0
    return starts[in_filter]


def buckets(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return each window's bucket key: suffix hash, then prefix hash to split common suffixes."""
    suffixes = _hash_blocks(hashes, starts + length - 1, length)
    prefixes = _hash_blocks(hashes, starts + _block_size(length) - 1, length)
    return suffixes << PREFIX_BITS | prefixes >> PREFIX_BITS


def _find_candidate_ends(
    shifts: np.ndarray, hashes: np.ndarray, length: int
) -> np.ndarray:
    """Scan for positions with a zero shift, where a pattern may end."""
    cursors = np.arange(length - 1, len(hashes), LANE_SIZE)
    limits = np.minimum(cursors + LANE_SIZE, len(hashes))
    candidate_ends = [cursors[:0]]
    while len(cursors):
        steps = shifts[_hash_blocks(hashes, cursors, length) & (len(shifts) - 1)]
        candidate_ends.append(cursors[steps == 0])
        cursors = cursors + np.maximum(steps, 1)
        cursors, limits = cursors[cursors < limits], limits[cursors < limits]
    return np.concatenate(candidate_ends)


def _block_size(length: int) -> int:
    """Return words per block. Longer blocks match by chance less often but lower the max shift."""
    return min(3, (length + 1) // 2)


def _max_shift(length: int) -> int:
    return min(length - _block_size(length) + 1, np.iinfo(np.uint8).max)


def _hash_blocks(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    block_hashes = np.full(len(ends), length, np.uint64)
    for offset in range(_block_size(length)):
        block_hashes = block_hashes * np.uint64(0x100000001B3) + hashes[ends - offset]
    return splitmix64(block_hashes)


def _iter_probe_positions(
    keys: np.ndarray, bloom: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys' byte indices and bit masks for each Bloom filter probe."""
    for _ in range(NUM_PROBES):
        keys = splitmix64(keys)
        yield (keys >> 3) & (len(bloom) - 1), np.uint8(1) << (keys & 7).astype(np.uint8)
