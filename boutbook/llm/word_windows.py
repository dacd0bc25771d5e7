"""Sliding word windows (n-grams) over a few megabytes of text, used by the benchmark search."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from boutbook.llm import wu_manber
from boutbook.llm.batches import (
    lengths_to_bounds,
    concat_ranges,
    iter_slice_bounds,
    split_words,
)
from boutbook.schemas import LONG, TEXT, record

# One (start positions, length) pair per window length. Positions index the flattened word array.
Windows = Iterable[tuple[np.ndarray, int]]

WINDOW_SCHEMA = record(offset=LONG, length=LONG, bucket=LONG, words=TEXT)
WINDOWS_PER_BATCH = 20_000
# Runs of overlapping windows longer than this are split into multiple passages.
PASSAGE_WORDS = 2_000
# UTF-8 byte lookup table that lowercases ASCII letters and maps word separators to spaces.
WORD_BYTES = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    ).lower(),
    np.uint8,
)


class WordWindows:
    """Tokenized texts stored as one flattened word array. Text i starts at ``bounds[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        # concat_arrays copies a sliced array out of its larger, shared buffer.
        _, offsets, data = pa.concat_arrays([texts]).buffers()
        normalized = pa.py_buffer(WORD_BYTES[np.frombuffer(data, np.uint8)])
        texts = pa.Array.from_buffers(
            texts.type, len(texts), [None, offsets, normalized]
        )
        self._vocabulary, self._codes, self.bounds = split_words(texts)

    @cached_property
    def hashes(self) -> np.ndarray:
        vocabulary = self._vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self._codes
        ]

    def patterns(self, window_size: int) -> Windows:
        """Yield all windows of ``window_size`` words. A shorter, non-empty text is one window."""
        word_counts = np.diff(self.bounds)
        lengths = np.minimum(word_counts, window_size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            text_idx = np.flatnonzero(lengths == length)
            yield concat_ranges(
                self.bounds[text_idx], word_counts[text_idx] - length + 1
            ), length

    def candidates(self, tables: wu_manber.Tables) -> Windows:
        """Yield the Wu-Manber candidate windows that do not cross a text boundary."""
        for length in tables.keys() - {wu_manber.BUCKETS}:
            starts = wu_manber.candidates(tables, self.hashes, length)
            yield starts[
                starts + length <= self.bounds[self.owners(starts) + 1]
            ], length

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return self.bounds.searchsorted(positions, "right") - 1

    def spelled(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the words of each span as a space-separated string."""
        words = self._vocabulary.take(self._codes[concat_ranges(starts, lengths)]).cast(
            pa.string()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_bounds(lengths), words), " "
        )

    def passages(self, windows: Windows) -> pa.Array:
        """Merge overlapping windows into a list of passages (``start``, ``text``) per text."""
        spans = [np.stack([starts, starts + length]) for starts, length in windows]
        starts, ends = np.unique(
            np.hstack([np.zeros((2, 0), np.int64), *spans]), axis=1
        )
        ends = np.maximum.accumulate(ends)
        after_gap = starts >= np.append(0, ends)[:-1]
        chunk_idx = (
            starts - np.maximum.accumulate(starts * after_gap)
        ) // PASSAGE_WORDS
        is_passage_start = after_gap | (np.diff(chunk_idx, prepend=0) > 0)
        starts, ends = starts[is_passage_start], ends[np.roll(is_passage_start, -1)]
        fields = [
            starts - self.bounds[self.owners(starts)],
            self.spelled(starts, ends - starts),
        ]
        passage_structs = pa.StructArray.from_arrays(fields, ["start", "text"])
        return pa.ListArray.from_arrays(
            starts.searchsorted(self.bounds), passage_structs
        )


def iter_word_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, WordWindows]]:
    """Slice batches of (key, text) rows and yield each slice's keys and :class:`WordWindows`."""
    for batch in batches:
        keys, texts = batch[0], batch[1].fill_null("")
        for start, end in iter_slice_bounds(texts):
            yield keys[start:end], WordWindows(texts[start:end])


def explode_windows(
    df: DataFrame, select_windows: Callable[[WordWindows], Windows]
) -> DataFrame:
    """Explode (key, text) rows into one row per selected window: the key plus ``WINDOW_SCHEMA``."""
    schema = StructType([df.schema.toNullable()[0], *WINDOW_SCHEMA])

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, words in iter_word_windows(batches):
            for all_starts, length in select_windows(words):
                for batch_start in range(0, len(all_starts), WINDOWS_PER_BATCH):
                    starts = all_starts[batch_start : batch_start + WINDOWS_PER_BATCH]
                    text_idx = words.owners(starts)
                    lengths = np.full(len(starts), length)
                    buckets = wu_manber.buckets(words.hashes, starts, length).view(
                        np.int64
                    )
                    offsets = starts - words.bounds[text_idx]
                    ngrams = words.spelled(starts, lengths)
                    columns = [keys.take(text_idx), offsets, lengths, buckets, ngrams]
                    yield pa.record_batch(columns, schema.names)

    return df.mapInArrow(explode_batches, schema)
