"""Queries that expose the app model as bracket documents and denormalized tables."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.operators import brackets
from boutbook.queries.inputs import Inputs
from boutbook.scale.joins import lookup
from boutbook.sources.scratch import new_output_path


def match_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app's results with participant details and display text."""
    return brackets.flatten_results(Inputs(spark, data_dir).app_model())


def match_winner_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its winner and the winner's next match."""
    return brackets.build_winner_edges(Inputs(spark, data_dir).app_model())


def result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display text for every result, including those with unknown participants."""
    results = brackets.results(Inputs(spark, data_dir).app_model())
    return results.select(
        "match_id", "participant_id", brackets.result_text().alias("result_text")
    )


def participant_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each known participant's result as the JSON object used in bracket documents."""
    model = Inputs(spark, data_dir).app_model()
    slots = brackets.with_slots(
        brackets.results(model), brackets.get_display_names(model)
    )
    participant_json = brackets.as_json("slot").alias("participant")
    return slots.filter("slot IS NOT NULL").select("match_id", participant_json)


def participants_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's participants as a JSON array, or null if it has none."""
    match_summaries = brackets.build_match_summaries(
        Inputs(spark, data_dir).app_model()
    )
    return match_summaries.select("match_id", brackets.as_json("participants"))


def bracket_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow winner edges from each match, reporting the endpoint and path length, or a cycle."""
    return brackets.trace_bracket_paths(Inputs(spark, data_dir).app_model())


def model_to_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the app's tables to one row per match for comparison with a sheet."""
    return brackets.flatten_model(Inputs(spark, data_dir).app_model())
