"""Word shingling and MinHash sketches.

Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
size yields one shingle, and a text with no words yields none. Shingles are stored as 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from boutbook.llm.batches import apply_text_kernel, splitmix64, split_words
from boutbook.schemas import BINARY, LONG, record

# Number of MinHash permutations. A sketch stores 16 bits of the minimum hash for each one.
SKETCH_TOKENS = 128
SHINGLES_PER_STEP = 1024


def shingle_set(shingle_size: int) -> Column:
    """Return the sorted, distinct shingle hashes of each row's ``text`` as bytes."""

    def kernel(texts: pa.Array) -> list:
        return [
            [hashes.tobytes() for hashes in _iter_shingle_sets(texts, shingle_size)]
        ]

    return apply_text_kernel(lambda: kernel, record(shingles=BINARY))["shingles"]


def sketch(shingle_size: int) -> Column:
    """Return a struct of ``n_shingles``, ``set_key`` (a 128-bit hash of the set) and ``sketch``."""

    def kernel(texts: pa.Array) -> list:
        coeffs = (
            splitmix64(np.arange(SKETCH_TOKENS))
            .view(np.uint32)
            .reshape(2, SKETCH_TOKENS)
        )
        shingle_sets = list(_iter_shingle_sets(texts, shingle_size))
        return [
            [len(hashes) for hashes in shingle_sets],
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            [
                _compute_minhash_sketch(hashes, coeffs[0] | 1, coeffs[1])
                for hashes in shingle_sets
            ],
        ]

    return apply_text_kernel(
        lambda: kernel, record(n_shingles=LONG, set_key=BINARY, sketch=BINARY)
    )


def sketches_to_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary sketches into a matrix with one row per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
        -1, SKETCH_TOKENS
    )


def _iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    # Zero-pad each text so that a short text still yields one full shingle.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], shingle_size), 0)
    shingle_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(shingle_size)) | np.uint64(1)
    ):
        shingle_hashes += padded[offset : offset + len(shingle_hashes)] * multiplier
    shingle_hashes = splitmix64(shingle_hashes)
    for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        n_shingles = max(end - start - shingle_size + 1, min(end - start, 1))
        hashes = np.sort(
            shingle_hashes[start + text_index * shingle_size :][:n_shingles]
        )
        yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _compute_minhash_sketch(
    hashes: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray
) -> bytes:
    min_hashes = np.full(SKETCH_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        permuted = (
            hashes[start : start + SHINGLES_PER_STEP, None].astype(np.uint32)
            * multipliers
        )
        permuted += offsets
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return min_hashes.astype(np.uint16).tobytes()
