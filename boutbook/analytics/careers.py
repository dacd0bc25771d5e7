"""Career-level wrestler reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lag,
    least,
    max_by,
    min_by,
)

from boutbook.operators.brackets import select_entities, results
from boutbook.operators.matches import get_distinct_bouts
from boutbook.operators.participants import appearances
from boutbook.scale.joins import lookup
from boutbook.scale.ordering import with_sequence_columns
from boutbook.schemas import Model


def compute_career_stats(model: Model) -> DataFrame:
    """Aggregate entries, active years, schools, wins, losses and falls per registered person."""
    participant_stats = (
        results(model)
        .withColumn("pinned", expr("is_winner AND result_type = 'FALL'"))
        .groupBy("participant_id")
        .agg(
            count_if("is_winner").alias("wins"),
            count_if(~col("is_winner")).alias("losses"),
            count_if("pinned").alias("falls"),
            expr("min(fall_time) FILTER (WHERE pinned) AS fastest_fall"),
        )
    )
    participants = select_entities(model, "participant", "role_id", "school_id", "year")
    roles = select_entities(model, "role", "person_id", "role_type")
    sum_cols = ("wins", "losses", "falls")
    person_stats = (
        lookup(
            participants.join(participant_stats, "participant_id", "left"),
            roles,
            ["role_id"],
            "inner",
        )
        .groupBy("person_id")
        .agg(
            count("*").alias("entries"),
            count_distinct("school_id").alias("schools"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            *(F.sum(name).alias(name) for name in sum_cols),
            F.min("fastest_fall").alias("fastest_fall"),
        )
        .withColumn("win_rate", expr("try_divide(wins, wins + losses)"))
    )
    coaches = roles.filter("role_type = 'coach'").selectExpr(
        "person_id", "true AS is_coach"
    )
    return (
        select_entities(model, "person", "first_name", "last_name")
        .join(person_stats, "person_id", "left")
        .join(coaches.distinct(), "person_id", "left")
        .fillna(
            {
                "is_coach": False,
                "entries": 0,
                "schools": 0,
                **dict.fromkeys(sum_cols, 0),
            }
        )
    )


def compute_head_to_head_records(sheet: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of wrestler IDs with at least one bout."""
    return (
        get_distinct_bouts(sheet, "year")
        .groupBy(
            least("winner", "loser").alias("wrestler_a"),
            greatest("winner", "loser").alias("wrestler_b"),
        )
        .agg(
            count("*").alias("meetings"),
            expr("count_if(winner < loser) AS a_wins"),
            expr("count_if(winner > loser) AS b_wins"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            expr(
                "max_by(winner, struct(year, match_id, winner < loser)) AS last_winner"
            ),
        )
    )


def compute_win_streaks(sheet: DataFrame) -> DataFrame:
    """Compute the longest and current win streak for each wrestler ID.

    Uses gaps-and-islands grouping: a loss and the wins that follow it share the same running loss
    count, which serves as the streak key.
    """
    order_cols = ("year", "match_id", "is_winner")
    sides = appearances(sheet).select("wrestler_id", *order_cols).dropna()
    outcomes = sides.distinct().withColumn("losses", expr("int(NOT is_winner)"))
    streaks = (
        with_sequence_columns(
            outcomes, ["wrestler_id"], order_cols, running=["losses"], census=sides
        )
        .withColumn("win_position", expr("if(is_winner, position, NULL)"))
        .groupBy("wrestler_id", "running_losses")
        .agg(
            count("*").alias("bouts"),
            count("win_position").alias("wins"),
            min_by("match_id", "win_position").alias("start_match_id"),
            max_by("match_id", "win_position").alias("end_match_id"),
        )
    )
    longest_then_earliest = expr("struct(wins, -running_losses)")
    return streaks.groupBy("wrestler_id").agg(
        F.sum("bouts").alias("bouts"),
        F.max("wins").alias("longest_streak"),
        max_by("start_match_id", longest_then_earliest).alias("start_match_id"),
        max_by("end_match_id", longest_then_earliest).alias("end_match_id"),
        max_by("wins", "running_losses").alias("current_streak"),
    )


def find_school_or_weight_changes(sheet: DataFrame) -> DataFrame:
    """Find seasons where a wrestler ID's school or weight differs from their previous season."""
    season_cols = ("year", "school", "weight")
    seasons = (
        appearances(sheet)
        .dropna(subset=["wrestler_id", *season_cols])
        .groupBy("wrestler_id", *season_cols)
        .count()
        .groupBy("wrestler_id", "year")
        .agg(expr("min(struct(-count, school, weight)) AS usual"))
        .select("wrestler_id", "year", "usual.school", "usual.weight")
    )
    # Each window partition has one row per year, regardless of the wrestler's match count.
    career_window = Window.partitionBy("wrestler_id").orderBy("year")
    change_type = expr(
        """CASE WHEN school <> previous_school AND weight <> previous_weight THEN 'both'
                WHEN school <> previous_school THEN 'school'
                WHEN weight <> previous_weight THEN 'weight' END"""
    )
    return (
        seasons.withColumns(
            {f"previous_{name}": lag(name).over(career_window) for name in season_cols}
        )
        .withColumn("move", change_type)
        .filter("move IS NOT NULL")
    )
