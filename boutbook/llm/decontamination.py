"""Detect benchmark contamination in documents using exact multi-pattern matching.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. The
patterns are the sliding windows of consecutive words in each benchmark item. An item that is
shorter than the window but has at least one word forms a single pattern.

The corpus is scanned once, regardless of benchmark size. The scan uses only the Wu-Manber shift
tables and emits candidate passages. The windows of each distinct candidate are then shuffled to
their suffix buckets across the cluster and verified against the patterns word for word.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.types import ArrayType

from boutbook.llm import wu_manber
from boutbook.llm.batches import apply_text_kernel
from boutbook.llm.rows import unique_column_name, with_struct_fields
from boutbook.llm.stored_rows import StoredRows
from boutbook.llm.word_windows import WordWindows, iter_word_windows, explode_windows
from boutbook.scale.joins import lookup
from boutbook.schemas import BINARY, LONG, TEXT, record
from boutbook.sources.scratch import materialize

RESULT_COLUMNS = ("n_words", "hit_words", "item_ids", "contaminated")
SEARCH_RESULT_SCHEMA = record(
    n_words=LONG, passages=ArrayType(record(start=LONG, text=TEXT))
)
TABLE_BYTES = 2**27
# Per-task tables are merged in stripes of this size.
STRIPE_BYTES = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Add the ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` columns.

    ``hit_words`` holds the zero-based positions of words covered by a matching window from the
    benchmark (``item_id, text``). ``item_ids`` holds the distinct IDs of the matched items as
    sorted strings. A document is contaminated if it has matches that cover at least ``min_percent``
    of its words. Null texts have no words; all others are searched in full. Items with a null ID
    still match but are omitted from ``item_ids``. Duplicate rows and other columns are preserved,
    except that result columns overwrite columns of the same name. Empty input returns no rows, and
    an empty benchmark produces no matches.

    The broadcast tables grow with the benchmark up to ``table_bytes``. Beyond that they produce
    more false-positive candidates, which increases runtime but does not affect the results.
    """
    stored = StoredRows.of(docs)
    result_col = unique_column_name(docs, "_found")
    results = _compute_contamination(
        stored, benchmark, window, min_percent, table_bytes
    )
    marked = stored.with_mark(results, struct(*RESULT_COLUMNS), result_col)
    return with_struct_fields(marked, col(result_col), RESULT_COLUMNS).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving columns unchanged."""
    stored = StoredRows.of(docs)
    results = _compute_contamination(
        stored, benchmark, window, min_percent, table_bytes
    )
    return stored.without(results.filter("contaminated"))


def _compute_contamination(
    docs: StoredRows,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    table_bytes: int,
) -> DataFrame:
    """Return ``place`` and the ``RESULT_COLUMNS`` for each document."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    tables = items.sparkSession.sparkContext.broadcast(
        build_search_tables(items, window, table_bytes)
    )
    search = apply_text_kernel(
        lambda: partial(_find_candidate_passages, tables.value), SEARCH_RESULT_SCHEMA
    ).alias("search")
    scanned = materialize(
        docs.rows.select(docs.place, search).select("place", "search.*")
    )
    candidates = scanned.select("place", inline("passages"))
    candidates = candidates.withColumn("passage", unhex(sha2("text", 256)))
    verified = materialize(
        _verify_passages(candidates.select("passage", "text"), items, window, tables)
    )
    tables.destroy()

    matches = lookup(candidates.drop("text"), verified, ["passage"], "inner")
    matches = matches.withColumn(
        "hit_words", expr("transform(hit_words, n -> start + n)")
    )
    array_cols = ("hit_words", "item_ids")
    hits = matches.groupBy("place").agg(
        *(array_distinct(flatten(collect_set(name))).alias(name) for name in array_cols)
    )
    results = lookup(scanned.select("place", "n_words"), hits, ["place"])
    results = results.withColumns(
        {name: sort_array(coalesce(name, array())) for name in array_cols}
    )
    n_hit_words = size("hit_words").cast("long")
    is_contaminated = (n_hit_words > 0) & (
        100 * n_hit_words >= min_percent * col("n_words")
    )
    return results.withColumn("contaminated", is_contaminated)


def build_search_tables(
    items: DataFrame, window: int, table_bytes: int
) -> wu_manber.Tables:
    """Build Wu-Manber tables for the items' windows in each task, then merge them by stripe."""

    def count_words(texts: pa.Array) -> list:
        return [np.diff(WordWindows(texts).bounds)]

    word_counts = items.select(
        apply_text_kernel(lambda: count_words, record(n=LONG))["n"].alias("n")
    )
    counts_by_length = word_counts.groupBy(least("n", lit(window))).sum("n").collect()
    sizes = wu_manber.compute_table_sizes(
        {length: n for length, n in counts_by_length if length}, table_bytes
    )

    def build_partial_tables(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = wu_manber.create_empty_tables(sizes)
        for _, texts in iter_word_windows(batches):
            for starts, length in texts.patterns(window):
                wu_manber.add_patterns(tables, texts.hashes, starts, length)
        for name, table in tables.items():
            for start in range(0, len(table), STRIPE_BYTES):
                yield _build_stripe_batch(
                    name, start, table[start : start + STRIPE_BYTES]
                )

    def merge_stripes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        name, start = (part.as_py() for part in key)
        partials = (
            np.frombuffer(b.as_py(), np.uint8)
            for batch in batches
            for b in batch["bytes"]
        )
        yield _build_stripe_batch(
            name, start, reduce(partial(wu_manber.merged, name), partials)
        )

    stripe_schema = record(name=LONG, start=LONG, bytes=BINARY)
    tables = wu_manber.create_empty_tables(sizes)
    stripes = items.mapInArrow(build_partial_tables, stripe_schema).groupBy(
        "name", "start"
    )
    for name, start, content in stripes.applyInArrow(
        merge_stripes, stripe_schema
    ).collect():
        tables[name][start : start + len(content)] = np.frombuffer(content, np.uint8)
    return tables


def _build_stripe_batch(name: int, start: int, content: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"name": [name], "start": [start], "bytes": [content.tobytes()]}
    )


def _find_candidate_passages(tables: wu_manber.Tables, texts: pa.Array) -> list:
    windows = WordWindows(texts)
    return [np.diff(windows.bounds), windows.passages(windows.candidates(tables))]


def _verify_passages(
    passages: DataFrame, items: DataFrame, window: int, tables: Broadcast
) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each ``passage`` that contains an exact match."""
    patterns = explode_windows(items, lambda texts: texts.patterns(window))
    patterns = patterns.select("bucket", "words", "item_id").distinct()
    candidates = explode_windows(
        passages.distinct(), lambda texts: texts.candidates(tables.value)
    )
    # Prevent a broadcast join: Spark's size estimate ignores that each item yields many windows.
    matches = lookup(candidates, patterns.hint("merge"), ["bucket", "words"], "inner")
    spans = collect_set(struct("offset", "length"))
    positions = transform(
        spans, lambda s: sequence(s["offset"], s["offset"] + s["length"] - 1)
    )
    return matches.groupBy("passage").agg(
        array_distinct(flatten(positions)).alias("hit_words"),
        collect_set("item_id").alias("item_ids"),
    )
