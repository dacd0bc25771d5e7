"""Queries that build the relational model of people, schools, tournaments and results."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.functions.time import format_iso_duration
from boutbook.operators import model
from boutbook.operators.matches import fall_seconds, get_valid_matches
from boutbook.queries.inputs import Inputs
from boutbook.schemas import MODEL_TABLES
from boutbook.sources.scratch import new_output_path


def model_person_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one person and role per wrestler id, or per name and school if the id is missing."""
    return model.build_persons(model.participants(Inputs(spark, data_dir).named()))


def model_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person table in the app's schema."""
    return model_person_role(spark, data_dir).select(
        MODEL_TABLES["person"].schema.names
    )


def model_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the role table in the app's schema."""
    return model_person_role(spark, data_dir).select(MODEL_TABLES["role"].schema.names)


def model_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct winner and loser schools with their appearance counts."""
    return model.schools(Inputs(spark, data_dir).cleaned())


def model_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one tournament row per sex, division and year."""
    return model.build_tournaments(Inputs(spark, data_dir).cleaned())


def model_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participants with integer seeds and foreign keys to role and school."""
    participants = model.participants(Inputs(spark, data_dir).named())
    id_columns = ("wrestler_id", "participant_id", "role_id", "school_id")
    return participants.select(
        "name", "school", "weight_class", "year", "seed", *id_columns
    )


def model_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with their round order and sequence number within the tournament."""
    inputs = Inputs(spark, data_dir)
    sheet = inputs.cleaned()
    round_orders = inputs.table("round_orders")
    return model.build_ordered_matches(
        get_valid_matches(sheet), round_orders, model.has_skewed_tournament(sheet)
    )


def model_participant_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match side with its winner flag, score, result type and fall time."""
    sides = model.unpivot_match_sides(
        get_valid_matches(Inputs(spark, data_dir).named())
    )
    return model.with_result_key(sides).selectExpr(
        "source_match_id",
        "is_winner",
        "name",
        "school",
        "score",
        "result_type",
        "fall_time AS fall_seconds",
        "match_id",
        "participant_id",
    )


def fall_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's fall time in seconds and as a database interval literal."""
    matches = get_valid_matches(Inputs(spark, data_dir).cleaned())
    return matches.withColumn("fall_seconds", fall_seconds()).select(
        "match_id",
        "fall_seconds",
        format_iso_duration("fall_seconds").alias("fall_time"),
    )


def next_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each side to its next match in the tournament to reconstruct the bracket."""
    inputs = Inputs(spark, data_dir)
    sheet = inputs.named()
    round_orders = inputs.table("round_orders")
    sides = model.sequence_match_sides(
        get_valid_matches(sheet), round_orders, model.has_skewed_tournament(sheet)
    )
    return sides.selectExpr(
        "source_match_id AS match_id",
        "is_winner",
        "name",
        "bout_number",
        "next_source_match_id AS next_match_id",
    )
