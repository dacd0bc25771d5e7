"""Queries for career records, standings and ratings."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.analytics import careers, tournaments
from boutbook.analytics.elo import compute_season_ratings
from boutbook.analytics.strengths import fit_strengths
from boutbook.queries.inputs import Inputs


def career_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each registered person's entries, years, schools, wins, losses and pins."""
    return careers.compute_career_stats(Inputs(spark, data_dir).app_model())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of opponents."""
    return careers.compute_head_to_head_records(Inputs(spark, data_dir).cleaned())


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wrestler's longest and current win streaks."""
    return careers.compute_win_streaks(Inputs(spark, data_dir).cleaned())


def career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers and weight changes, which split one person into multiple participants."""
    return careers.find_school_or_weight_changes(Inputs(spark, data_dir).cleaned())


def school_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the schools in each tournament by titles and wins."""
    inputs = Inputs(spark, data_dir)
    return tournaments.compute_standings(
        inputs.normalized(), inputs.table("round_orders")
    )


def team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute placement, advancement and bonus points per school and tournament."""
    inputs = Inputs(spark, data_dir)
    return tournaments.compute_team_points(inputs.named(), inputs.table("round_orders"))


def bracket_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bracket's champion and placers, with their placement relative to seed."""
    inputs = Inputs(spark, data_dir)
    return tournaments.compute_placements(inputs.named(), inputs.table("round_orders"))


def seed_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upset frequency for each seed pairing."""
    return tournaments.upsets(Inputs(spark, data_dir).normalized())


def result_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize result types by year and weight class, with subtotals."""
    return tournaments.summarize_result_types(Inputs(spark, data_dir).normalized())


def fastest_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's ten fastest pins of all time."""
    return tournaments.find_fastest_falls(Inputs(spark, data_dir).named())


def approx_fall_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate three fall time quantiles per weight class."""
    return tournaments.estimate_fall_time_quantiles(Inputs(spark, data_dir).cleaned())


def wrestler_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all wrestlers on a common scale, adjusted for opponent strength."""
    return fit_strengths(Inputs(spark, data_dir).cleaned())


def season_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wrestler's Elo rating by season, for use in seeding."""
    return compute_season_ratings(Inputs(spark, data_dir).cleaned())
