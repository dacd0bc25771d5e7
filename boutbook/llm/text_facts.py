"""Text statistics used by common quality filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    expr,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    split,
    struct,
    unhex,
)

from boutbook.functions.text import quoted
from boutbook.llm.rows import text_or_empty
from boutbook.scale.joins import with_key_exists_flag
from boutbook.sources.scratch import materialize

MARKUP_CHARS = "#$%&*|"
TEXT_STAT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "has_markup",
    "is_copy",
)


def compute_text_stats(
    docs: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and ``TEXT_STAT_COLUMNS`` for each document.

    Words are case-sensitive and split on ASCII whitespace, capitals are A-Z, and markup is any
    character in ``MARKUP_CHARS``. ``is_copy`` flags an exact duplicate of a text with a smaller
    ``doc_id``, so repeated rows are not copies of each other and a row with a null ID is never
    flagged.

    Null text is treated as empty, each text is read once in full, and empty input returns no rows.
    A statistic replaces a passthrough column of the same name. Other columns are not read.
    """
    text = text_or_empty()
    words_df = docs.select(
        struct("doc_id", *map(quoted, passthrough_cols)).alias("carried"),
        text.alias("text"),
        array_remove(split(text, r"[\x20\x09-\x0D]"), "").alias("words"),
    )
    stats_df = materialize(
        words_df.select(
            "carried",
            "carried.doc_id",
            unhex(sha2("text", 256)).alias("digest"),
            size("words").cast("long").alias("n_words"),
            size(array_distinct("words")).cast("long").alias("n_distinct_words"),
            regexp_count("text", lit("[A-Z]")).cast("long").alias("n_capitals"),
            length("text").cast("long").alias("n_code_points"),
            col("text").rlike(f"[{MARKUP_CHARS}]").alias("has_markup"),
        )
    )
    min_ids_df = stats_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Including doc_id in the join key spreads duplicates across tasks, which avoids skew.
    flagged_df = with_key_exists_flag(
        stats_df, min_ids_df, ["digest", "doc_id"], "is_first"
    )
    flagged_df = flagged_df.withColumn(
        "is_copy", expr("doc_id IS NOT NULL AND NOT is_first")
    )
    passthrough_exprs = (
        col("carried")[name].alias(name)
        for name in passthrough_cols
        if name not in TEXT_STAT_COLUMNS
    )
    return flagged_df.select("doc_id", *passthrough_exprs, *TEXT_STAT_COLUMNS)
