"""Text spans as array columns, implemented with built-in Spark functions only.

A span has a ``start`` and an exclusive ``end``, measured in code points. No operation shuffles, and
processing a text with k spans takes O(k log k) time plus time linear in the text's length.
"""

from collections.abc import Callable, Sequence
from functools import partial
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    ceil,
    coalesce,
    concat,
    floor,
    format_string,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

CHUNK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; in a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        strides = transform(steps, lambda step: F.pow(2, step).cast("int"))
        return aggregate(strides, initial, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str, hint: Column | None = None) -> Column:
    """Find leftmost non-overlapping matches, as ``start, end, value`` and the preceding ``gap``.

    ``hint`` is a cheap prefilter. Texts that fail it are not searched, so it must have no false
    negatives.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            running(lengths, add),
            lambda end, i: struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("gap"),
            ),
        )

    def build_matches(values: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: add_offsets(values, gaps)
        )
        return when(size(values) > 0, match_structs).otherwise(array())

    values = regexp_extract_all(text, lit(pattern), 0)
    return let(
        values if hint is None else when(hint, values).otherwise(array()), build_matches
    )


def span(kind: Column, match: Column, score: Column | None = None) -> Column:
    """Build a struct of ``kind, start, end, score``. Rule-based spans have a null score."""
    score = lit(None) if score is None else score
    return struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        score.cast("double").alias("score"),
    )


def build_rule_spans(
    kind: str, candidates: Column, is_valid: Callable[[Column], Column] | None = None
) -> Column:
    """Convert the :func:`matches` whose value passes ``is_valid`` to spans of the given kind."""
    valid_matches = (
        F.filter(candidates, lambda match: is_valid(match["value"]))
        if is_valid
        else candidates
    )
    return transform(valid_matches, lambda match: span(lit(kind), match))


def merge_spans(*span_arrays: Column) -> Column:
    """Sort all spans by start, longest first, and drop scored spans contained in another span."""

    def drop_contained(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda s, i: (i == 0) | s["score"].isNull() | (s["end"] > max_ends[i - 1]),
        )

    sorted_spans = sort_by(
        concat(*span_arrays), lambda s: [s["start"], -s["end"], -s["score"]]
    )
    return let(
        sorted_spans,
        lambda spans: let(
            _running_max_end(spans), lambda max_ends: drop_contained(spans, max_ends)
        ),
    )


def sort_by(items: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    """Sort an array by ``key``, with nulls first."""

    def with_sort_key(item: Column) -> Column:
        key_fields = (field.alias(f"key{i}") for i, field in enumerate(key(item)))
        return struct(*key_fields, item.alias("item"))

    return sort_array(transform(items, with_sort_key))["item"]


def chunk_text(text: Column) -> Column:
    """Split text into short chunks, since indexing a UTF-8 string scans it from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)


def stretch(chunks: Column, start: Column, end: Column) -> Column:
    """Extract substring ``[start, end)`` from :func:`chunk_text` output in O(end - start) time."""
    first_chunk = floor(start / CHUNK_CHARS)
    length = greatest(end - start, lit(0))
    covering_chunks = F.slice(chunks, first_chunk + 1, ceil(length / CHUNK_CHARS) + 1)
    return substr(array_join(covering_chunks, ""), start % CHUNK_CHARS + 1, length)


def redact(text: Column, spans: Column) -> Column:
    """Replace each text range covered by ``spans`` (from :func:`merge_spans`) with ``[KIND]``."""

    def replace_spans(chunks: Column, max_ends: Column) -> Column:
        def build_segment(current_span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%s]", upper(current_span["kind"]))
            return when(
                current_span["start"] >= prev_end,
                concat(stretch(chunks, prev_end, current_span["start"]), placeholder),
            )

        suffix = substr(text, array_max(max_ends) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    redacted = let(
        chunk_text(text),
        lambda chunks: let(_running_max_end(spans), partial(replace_spans, chunks)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    return running(spans["end"], greatest)
