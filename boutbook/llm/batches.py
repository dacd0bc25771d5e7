"""Run NumPy kernels over a text column in slices of a few megabytes, without splitting texts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes an array of non-null texts and returns one column of values per result field.
Kernel = Callable[[pa.Array], Sequence]

SLICE_BYTES = 2 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to fit one slice, unless the session already configures a batch size.

    Spark's default batch size keeps several copies of tens of megabytes of text off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 15 // 16)


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel], result_schema: StructType
) -> Column:
    """Compute a struct column from each row's ``text``, creating the kernel once per task.

    Only the text column is sent to Python. Task memory depends on the longest text and the
    session's batch size, which :func:`limit_arrow_batches` keeps small.
    """
    fields = list(to_arrow_schema(result_schema))

    def run_kernel(kernel: Kernel, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in iter_slice_bounds(texts := batch.fill_null("")):
                columns = zip(kernel(texts[start:end]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            yield from run_kernel(kernel_factory(), batches)

    return arrow_udf(process_batches, result_schema)(col("text").cast("string"))


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release unused memory on exit.

    A Python worker outlives its task and would otherwise retain each allocator's peak memory.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row indices for slices of about ``SLICE_BYTES`` each."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)])


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text i is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return sum_segments(word_values[self.codes], self.bounds)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        bounds - empty_indices.searchsorted(bounds),
    )


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values uniformly and without collisions using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
