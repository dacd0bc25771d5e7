"""Tournament, bracket and school reports built from a normalized sheet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    rank,
    row_number,
    try_divide,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from boutbook.operators.matches import fall_seconds, get_valid_matches, deduplicate_rows
from boutbook.operators.model import unpivot_match_sides
from boutbook.operators.participants import appearances
from boutbook.scale.joins import lookup
from boutbook.schemas import BRACKET_KEY, SIDES, TOURNAMENT_KEY
from boutbook.sources.scratch import materialize

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# College tournament team scoring: placement, advancement and bonus points by result type.
PLACE_POINTS = {1: 16.0, 2: 12.0, 3: 10.0, 4: 9.0, 5: 7.0, 6: 6.0, 7: 4.0, 8: 3.0}
ADVANCEMENT_POINTS = {"championship": 1.0, "consolation": 0.5}
BONUS_POINTS = {"FALL": 2.0, "FOR": 2.0, "DEF": 2.0, "DQ": 2.0, "TECH": 1.5, "MAJ": 1.0}


def _valid_seed_or_null(column: str) -> Column:
    return when(col(column) >= 1, col(column))


def compute_standings(sheet: DataFrame, round_orders: DataFrame) -> DataFrame:
    """Rank each tournament's schools by titles, then wins. Duplicate rows count once."""
    side_cols = [
        f"{side}_{field}" for side in SIDES for field in ("first", "last", "school")
    ]
    matches = deduplicate_rows(
        sheet, [*TOURNAMENT_KEY, "wt", "round", "type", *side_cols]
    )
    round_places = round_orders.select("round", "winner_place")
    count_conditions = {
        "wins": "is_winner",
        "losses": "NOT is_winner",
        "falls": "is_winner AND type = 'fall'",
        "titles": "is_winner AND winner_place = 1",
    }
    # Each window partition has one row per school, regardless of the tournament's match count.
    rank_window = Window.partitionBy(*TOURNAMENT_KEY).orderBy(
        desc("titles"), desc("wins")
    )
    return (
        appearances(matches.join(round_places, "round", "left"))
        .filter("school IS NOT NULL")
        .groupBy(*TOURNAMENT_KEY, "school", "first", "last", "wt")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .groupBy(*TOURNAMENT_KEY, "school")
        .agg(
            count("*").alias("entrants"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        .withColumn("standing", rank().over(rank_window))
    )


def compute_team_points(sheet: DataFrame, round_orders: DataFrame) -> DataFrame:
    """Compute team scores per school and tournament from the valid matches of a sheet with names."""
    is_winner = col("is_winner")
    point_exprs = {
        "place_points": _lookup_points(
            PLACE_POINTS, expr("if(is_winner, winner_place, loser_place)")
        ),
        "advancement_points": when(
            is_winner & isnull("winner_place"),
            _lookup_points(ADVANCEMENT_POINTS, col("bracket_side")),
        ),
        "bonus_points": when(
            is_winner, _lookup_points(BONUS_POINTS, col("result_type"))
        ),
    }
    return (
        unpivot_match_sides(get_valid_matches(sheet))
        .filter("school <> ''")
        .join(round_orders, "round", "left")
        .groupBy(*TOURNAMENT_KEY, "school")
        .agg(
            *(
                zeroifnull(F.sum(points)).alias(name)
                for name, points in point_exprs.items()
            )
        )
        .withColumn("team_score", expr(" + ".join(point_exprs)))
    )


def _lookup_points(mapping: dict, key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def compute_placements(sheet: DataFrame, round_orders: DataFrame) -> DataFrame:
    """Return each bracket's placers and their seeds, flagging places held by multiple entries."""
    entry_key = [*BRACKET_KEY, "name", "school"]
    round_places = round_orders.select("round", "winner_place", "loser_place")
    placers = materialize(
        appearances(sheet.join(round_places, "round", "left"))
        .filter("name IS NOT NULL")
        .groupBy(*entry_key)
        .agg(
            expr("min(if(is_winner, winner_place, loser_place)) AS place"),
            F.min(_valid_seed_or_null("seed")).alias("seed"),
        )
        .filter("place IS NOT NULL")
    )
    duplicate_places = (
        placers.groupBy(*BRACKET_KEY, "place").count().filter("count > 1")
    )
    return lookup(placers, duplicate_places, [*BRACKET_KEY, "place"]).selectExpr(
        *entry_key,
        "place",
        "seed",
        "seed - place AS places_gained",
        "count IS NOT NULL AS disputed",
    )


def upsets(sheet: DataFrame) -> DataFrame:
    """Compute the upset rate for each seed pairing. Duplicate rows count once."""
    winner_seed = _valid_seed_or_null("w_seed")
    loser_seed = _valid_seed_or_null("l_seed")
    favourite_seed = least(winner_seed, loser_seed)
    underdog_seed = when(
        winner_seed.isNotNull() & loser_seed.isNotNull(),
        greatest(winner_seed, loser_seed),
    )
    return (
        deduplicate_rows(
            sheet.filter(~winner_seed.eqNullSafe(loser_seed)), ["w_seed", "l_seed"]
        )
        .groupBy(
            favourite_seed.alias("favourite_seed"), underdog_seed.alias("underdog_seed")
        )
        .agg(
            count("*").alias("match_count"),
            count_if(loser_seed == favourite_seed).alias("upsets"),
        )
        .withColumn("upset_rate", col("upsets") / col("match_count"))
    )


def summarize_result_types(sheet: DataFrame) -> DataFrame:
    """Summarize result types by year and weight, by year and overall. Duplicate rows count once."""
    year_weight_stats = (
        deduplicate_rows(sheet, ["year", "wt", "type", "w_score", "l_score"])
        .groupBy("year", col("wt").alias("weight"), upper("type").alias("result_type"))
        .agg(
            count("*").alias("matches"),
            expr("sum(w_score - l_score) AS margins"),
            expr("count(w_score - l_score) AS scored"),
        )
    )
    rollup_expr = (
        "stack(3, 'year_weight', year, weight, 'year', year, NULL, 'all', NULL, NULL)"
        " AS (level, year, weight)"
    )
    group_cols = ("level", "year", "weight")
    return (
        year_weight_stats.selectExpr(
            rollup_expr, "result_type", "matches", "margins", "scored"
        )
        .groupBy(*group_cols, "result_type")
        .agg(
            F.sum("matches").alias("match_count"),
            (
                F.sum("matches")
                / F.sum(F.sum("matches")).over(Window.partitionBy(*group_cols))
            ).alias("share"),
            try_divide(F.sum("margins"), F.sum("scored")).alias("mean_margin"),
        )
    )


def find_fastest_falls(sheet: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` fastest falls for each school.

    Spark applies the rank limit within each task before the shuffle, so large schools do not
    cause skew.
    """
    order_cols = ("fall_seconds", "match_id", "year", "name")
    rank_window = Window.partitionBy("school").orderBy(*map(asc_nulls_last, order_cols))
    return (
        sheet.withColumn("fall_seconds", fall_seconds())
        .filter("fall_seconds > 0 AND match_id IS NOT NULL AND w_school IS NOT NULL")
        .selectExpr(
            "w_school AS school", "match_id", "year", "w_name AS name", "fall_seconds"
        )
        .distinct()
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("school", "position", "match_id", "year", "name", "fall_seconds")
    )


def estimate_fall_time_quantiles(sheet: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of fall time for each sex and weight."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(
        "seconds", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        sheet.withColumn("seconds", fall_seconds())
        .filter("seconds IS NOT NULL")
        .groupBy("sex", "weight")
        .agg(
            count("*").alias("falls"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
