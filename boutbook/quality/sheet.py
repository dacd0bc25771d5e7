"""Data quality checks for rows of the results sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from boutbook.functions.ids import complete_fingerprint, fingerprint
from boutbook.functions.numbers import clock_to_seconds
from boutbook.operators.cleaning import normalize_sheet
from boutbook.operators.participants import appearances
from boutbook.scale.joins import lookup
from boutbook.schemas import BRACKET_KEY, SIDES
from boutbook.sources.scratch import materialize

WRESTLER_PARTS = ("first", "last", "school")
# Natural key: rows that match on these columns describe the same bout.
BOUT_KEY = (
    *BRACKET_KEY,
    "round",
    *(f"{side}_{part}" for side in SIDES for part in WRESTLER_PARTS),
)


def _any_column_sql(condition: str, *columns: str) -> str:
    return f"exists(array({', '.join(columns)}), cell -> {condition})"


def _any_missing_sql(*columns: str) -> str:
    return _any_column_sql("cell IS NULL OR cell = ''", *columns)


# Conditions that exclude a cleaned row from the model, in reporting order.
ROW_RULES = {
    "missing_key": _any_missing_sql(
        "string(match_id)", "sex", "div", "string(year)", "wt"
    ),
    "missing_name": _any_missing_sql("w_first", "w_last", "l_first", "l_last"),
    "missing_school": _any_missing_sql("w_school", "l_school"),
    "unknown_round": "_listed IS NULL",
    "self_match": " AND ".join(
        f"w_{part} = nullif(l_{part}, '')" for part in WRESTLER_PARTS
    ),
    "bad_number": _any_column_sql(
        "cell < 0 OR cell <> rint(cell)", "w_score", "l_score", "w_seed", "l_seed"
    ),
    "bad_clock": "coalesce(min, sec) IS NOT NULL AND _clock IS NULL",
    "score_order": "type IN ('dec', 'maj', 'tech') AND w_score <= l_score",
}


def with_validation_errors(raw_sheet: DataFrame, round_orders: DataFrame) -> DataFrame:
    """Add ``problems`` to each raw row: the rules it fails after cleaning, or ``''`` if valid."""
    cleaned = normalize_sheet(raw_sheet.withColumn("_delivered", struct("*")))
    known_rounds = round_orders.select("round", lit(True).alias("_listed"))
    violations = (when(expr(rule), name) for name, rule in ROW_RULES.items())
    return (
        cleaned.join(known_rounds, "round", "left")
        .withColumn("_clock", clock_to_seconds(col("min"), col("sec")))
        .select("_delivered.*", concat_ws(",", *violations).alias("problems"))
    )


def find_duplicate_matches(sheet: DataFrame) -> DataFrame:
    """Find match ids that occur in multiple rows or duplicate a bout with a lower id."""
    versions = materialize(
        sheet.filter("match_id IS NOT NULL")
        .groupBy(
            "match_id",
            fingerprint(sheet.columns).alias("content"),
            complete_fingerprint(BOUT_KEY).alias("bout"),
        )
        .count()
        .drop("content")
    )
    duplicate_bouts = (
        versions.filter("bout IS NOT NULL")
        .groupBy("bout")
        .agg(F.min("match_id").alias("first_id"), F.max("match_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    return (
        lookup(versions, duplicate_bouts, ["bout"])
        .groupBy("match_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            expr("min(first_id) FILTER (WHERE first_id < match_id) AS same_bout_as"),
        )
        .filter("row_count > 1 OR same_bout_as IS NOT NULL")
    )


def find_invalid_progressions(sheet: DataFrame, round_orders: DataFrame) -> DataFrame:
    """Find entries with an impossible bracket progression and report the failed checks.

    Likely causes are swapped sides, an incorrect round, or two people sharing a name.
    """
    entry_key = (*BRACKET_KEY, "name", "school")
    rounds = round_orders.selectExpr(
        "round", "if(bracket_side = 'championship', round_order, NULL) AS title_round"
    )
    by_round = (
        appearances(sheet.join(rounds, "round"))
        .dropna(subset=["match_id", *BRACKET_KEY, "name"])
        .groupBy(*entry_key, "round", "title_round")
        .agg(
            expr("min(match_id) < max(match_id) AS twice"),
            expr("any(NOT is_winner) AS lost"),
        )
    )
    return (
        by_round.groupBy(*entry_key)
        .agg(
            count_if("twice").alias("rounds_wrestled_twice"),
            expr(
                "(min(title_round) FILTER (WHERE lost) < max(title_round)) IS TRUE"
            ).alias("advanced_after_losing"),
        )
        .filter("rounds_wrestled_twice > 0 OR advanced_after_losing")
    )
