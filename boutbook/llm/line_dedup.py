"""Remove boilerplate lines repeated across many documents, such as menus and licence notices.

A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased, stored as a
128-bit hash. Every step uses built-in Spark functions, so no Python runs on the executors.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bit_or,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from boutbook.llm.line_index import HASH_COLUMNS, LineIndex
from boutbook.llm.rows import document_key, unique_column_name, text_or_empty
from boutbook.scale.joins import lookup
from boutbook.sources.scratch import materialize, temporary_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5
NUM_BATCHES = 4
# Maximum number of 64-bit words in the bitmap filter of affected documents.
FILTER_WORDS = 2**20


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines whose key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents are kept only in the largest ``doc_id`` that contains the key. Documents are added to
    a new index in the given number of ``batches``, which does not affect the results.

    Null or empty text counts as one empty line and is returned as an empty string. Texts are never
    truncated. Every row counts as a document, including duplicates. All rows tied for the largest
    ID keep the line, and null IDs sort first. Empty input returns no rows. Other columns are
    preserved, except that result columns overwrite columns of the same name.
    """
    spark = docs.sparkSession
    temp_dir = temporary_path(docs.sparkSession)
    lines = hash_lines(docs, min_chars).withColumn(
        "batch", pmod(xxhash64("doc_id"), batches)
    )
    lines.write.partitionBy("batch").parquet(f"{temp_dir}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{temp_dir}/lines")
    index = LineIndex(spark, f"{temp_dir}/index")
    for batch in range(batches):
        index.add(batch, lines.filter((col("batch") == batch) & col("is_first")))
    return remove_lines(docs, lines, index.repeated(min_documents))


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the document key and ``line, high, low`` for each line whose key is long enough.

    Line numbers are zero-based. ``is_first`` marks the first occurrence of a key in its document;
    those rows are the input to a :class:`LineIndex`.
    """

    def hash_line(key: Column, line: Column) -> Column:
        high, low = (xxhash64(lit(name), key).alias(name) for name in HASH_COLUMNS)
        return when(length(key) >= min_chars, struct(high, low, line.alias("line")))

    def flag_first_occurrence(entry: Column, position: Column) -> Column:
        previous = get("entries", position - 1)
        is_duplicate = previous["high"].eqNullSafe(entry["high"]) & previous[
            "low"
        ].eqNullSafe(entry["low"])
        return entry.withField("is_first", ~is_duplicate)

    entries = sort_array(array_compact(transform(transform(_lines(), _key), hash_line)))
    keyed = docs.select(*document_key(), entries.alias("entries"))
    return keyed.select(
        "doc_id", "text_hash", inline(transform("entries", flag_first_occurrence))
    )


def remove_lines(docs: DataFrame, lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Remove an index's ``repeated`` lines from documents, given their :func:`hash_lines` output.

    Affected documents are shuffled once to join with the line numbers to drop. A bounded bitmap
    filter lets the rest skip the shuffle. Its false-positive rate is 1.5% per million affected
    documents, so very large corpora are best processed in batches.
    """
    duplicate_lines = lookup(lines, repeated, HASH_COLUMNS, "inner").filter(
        "NOT doc_id <=> keeper"
    )
    line_numbers = collect_set("line").alias("lines")
    removals = materialize(
        duplicate_lines.groupBy("doc_id", "text_hash").agg(line_numbers)
    )
    bitmap_col, removal_col, lines_col = (
        unique_column_name(docs, name) for name in ("_bits", "_loss", "_lines")
    )

    doc_id, text_hash = document_key()
    word_index, bit_mask = _filter_bit_position(col("doc_id"), col("text_hash"))
    bitmap = removals.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("set")
    )
    word_index, bit_mask = _filter_bit_position(doc_id, text_hash)
    bitmap = broadcast(bitmap.select(struct("*").alias(bitmap_col)))
    probed = docs.join(bitmap, word_index == col(bitmap_col)["word"], "left")
    may_change = zeroifnull(col(bitmap_col)["set"]).bitwiseAND(bit_mask) != 0

    join_condition = doc_id.eqNullSafe(col(removal_col)["doc_id"]) & (
        text_hash == col(removal_col)["text_hash"]
    )
    # A shuffle hash join streams the texts; a sort-merge join would sort and spill them.
    removals = removals.select(struct("*").alias(removal_col)).hint("shuffle_hash")
    changed = (
        probed.filter(may_change)
        .join(removals, join_condition, "left")
        .withColumn(lines_col, _lines())
    )
    drop_indices = coalesce(col(removal_col)["lines"], array())
    keep_indices = array_except(sequence(lit(0), size(lines_col) - 1), drop_indices)
    text = array_join(transform(keep_indices, lambda line: get(lines_col, line)), "\n")
    changed = _add_result_columns(
        changed, text, size(lines_col), size(drop_indices)
    ).drop(removal_col, lines_col)
    unchanged = _add_result_columns(
        probed.filter(~may_change), text_or_empty(), size(_lines()), lit(0)
    )
    return unchanged.union(changed).drop(bitmap_col)


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _key(line: Column) -> Column:
    stripped = btrim(line, lit(string.whitespace))
    # lower() is much faster, but only safe on ASCII lines: it also changes capitals outside A-Z.
    return when(octet_length(line) == length(line), lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )


def _filter_bit_position(doc_id: Column, text_hash: Column) -> tuple[Column, Column]:
    """Return a document's word index in the bitmap filter and its bit mask within that word."""
    doc_hash = xxhash64(doc_id, text_hash)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(doc_hash, 64).cast("int")
    )
    return pmod(shiftright(doc_hash, 6), FILTER_WORDS), bit_mask


def _add_result_columns(
    docs: DataFrame, text: Column, n_lines: Column, n_dropped: Column
) -> DataFrame:
    return docs.withColumns(
        {
            "text": text,
            "n_lines": n_lines.cast("long"),
            "n_dropped": n_dropped.cast("long"),
        }
    )
