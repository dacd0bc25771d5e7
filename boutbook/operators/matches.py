"""Validate and deduplicate the match rows of a cleaned sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from boutbook.functions.ids import fingerprint, row_hash
from boutbook.functions.numbers import clock_to_seconds
from boutbook.functions.text import quoted
from boutbook.scale.sieve import lookup_few


def with_content_hash(sheet: DataFrame) -> DataFrame:
    """Add ``_content``, a hash of the non-key columns for comparing rows that share a match id."""
    value_cols = [name for name in sheet.columns if name != "match_id"]
    return sheet.withColumn("_content", row_hash(value_cols))


def get_valid_matches(sheet: DataFrame) -> DataFrame:
    """Return one row per non-null match id whose rows are all identical, in a single scan."""
    value_cols = (quoted(name) for name in sheet.columns if name != "match_id")
    return (
        with_content_hash(sheet.filter("match_id IS NOT NULL"))
        .groupBy("match_id")
        .agg(
            *(expr(f"first({name}) AS {name}") for name in value_cols),
            _all_rows_equal(),
        )
        .filter("agreed")
        .drop("agreed")
    )


def find_duplicate_ids(hashed_df: DataFrame) -> DataFrame:
    """Return duplicate match ids, with ``agreed`` indicating whether their rows are identical."""
    grouped = hashed_df.filter("match_id IS NOT NULL").groupBy("match_id")
    return (
        grouped.agg(count("*").alias("rows"), _all_rows_equal())
        .filter("rows > 1")
        .drop("rows")
    )


def resolve_duplicate_ids(hashed_df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return the same rows as :func:`get_valid_matches` for a materialized sheet.

    Only the ids reported by :func:`find_duplicate_ids` go through deduplication.
    """
    df = hashed_df.filter("match_id IS NOT NULL").drop("_content")
    duplicates_df = lookup_few(
        df, duplicate_ids.filter("agreed"), ["match_id"], "left_semi"
    )
    return lookup_few(df, duplicate_ids, ["match_id"], "left_anti").union(
        duplicates_df.distinct()
    )


def get_invalid_rows(sheet: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return the full rows with a null or conflicting match id, each with its ``reason``.

    Spark pushes the semi join below the cleaning projection, so only these few rows are cleaned.
    """
    null_id_df = sheet.sparkSession.sql("SELECT bigint(NULL) AS match_id")
    invalid_ids = (
        duplicate_ids.filter("NOT agreed").select("match_id").union(null_id_df)
    )
    reason = expr("if(match_id IS NULL, 'null_match_id', 'conflicting_match_id')")
    return lookup_few(sheet, invalid_ids, ["match_id"], "left_semi").withColumn(
        "reason", reason
    )


def _all_rows_equal() -> Column:
    return expr("min(_content) = max(_content) AS agreed")


def deduplicate_rows(sheet: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns and return only ``columns``.

    The other columns, which include long notes, are reduced to a fingerprint before the shuffle.
    """
    other_cols = [name for name in sheet.columns if name not in columns]
    return (
        sheet.select(*columns, fingerprint(other_cols).alias("_others"))
        .distinct()
        .drop("_others")
    )


def filter_identified_bouts(sheet: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with a match id, two different wrestler ids and non-null ``required_cols``."""
    non_null_df = sheet.dropna(
        subset=["match_id", "w_wrestler_id", "l_wrestler_id", *required_cols]
    )
    return non_null_df.filter("w_wrestler_id <> l_wrestler_id")


def get_distinct_bouts(sheet: DataFrame, *required_cols: str) -> DataFrame:
    """Return distinct rows of ``match_id, winner, loser`` and ``required_cols``.

    Only rows that pass :func:`filter_identified_bouts` are included.
    """
    return (
        filter_identified_bouts(sheet, *required_cols)
        .selectExpr(
            "match_id",
            "w_wrestler_id AS winner",
            "l_wrestler_id AS loser",
            *required_cols,
        )
        .distinct()
    )


def fall_seconds() -> Column:
    """Return the fall time in seconds, or null for other result types and invalid clock values."""
    return when(col("type") == "fall", clock_to_seconds(col("min"), col("sec")))
