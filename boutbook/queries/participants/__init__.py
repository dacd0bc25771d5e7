"""Queries that extract participants and link them to matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from boutbook.operators import participants
from boutbook.plans.linking import write_keyed_tables
from boutbook.quality.participants import count_rows_by_step, estimate_distinct_counts
from boutbook.queries.inputs import Inputs
from boutbook.sources.scratch import new_output_path
from boutbook.sources.tables import write_table


def side_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct winner and loser participant variants, labeled by side."""
    return participants.get_variants_by_side(Inputs(spark, data_dir).named())


def stack_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the winner and loser variants; a variant on both sides appears twice."""
    return participants.get_variants_by_side(Inputs(spark, data_dir).named()).drop(
        "side"
    )


def participants_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (name, school, weight, year, seed, wrestler id) rows before corrections."""
    return participants.variants(Inputs(spark, data_dir).named())


def participant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an id to each observed participant in the uncorrected sheet."""
    return participants.observed_participants(Inputs(spark, data_dir).named())


def participant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the participant ids that the pipeline assigns for the corrected sheet."""
    variants = participants.variants(Inputs(spark, data_dir).corrected())
    return variants.agg(count("*").alias("participants"))


def participants_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate participants by name, school, weight and year, regardless of seed or wrestler id."""
    return participants.build_keyed_participants(Inputs(spark, data_dir).named())


def attach_winner_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the winners' observed participant ids to the uncorrected sheet."""
    sheet = Inputs(spark, data_dir).named()
    return participants.link_observed(
        sheet, participants.observed_participants(sheet), ["w"]
    )


def attach_loser_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the losers' observed participant ids to the uncorrected sheet."""
    sheet = Inputs(spark, data_dir).named()
    return participants.link_observed(
        sheet, participants.observed_participants(sheet), ["l"]
    )


def link_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both sides' observed participant ids to the uncorrected sheet."""
    sheet = Inputs(spark, data_dir).named()
    return participants.link_observed(sheet, participants.observed_participants(sheet))


def link_corrected_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full pipeline result as one query plan, without writing snapshots or outputs."""
    sheet = Inputs(spark, data_dir).corrected()
    return participants.link_observed(sheet, participants.observed_participants(sheet))


def link_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match, with participant ids keyed on name, school, weight and year."""
    tables = write_keyed_tables(
        Inputs(spark, data_dir).named(), new_output_path(spark, "keyed_link")
    )
    side_columns = (
        "w_name",
        "w_school",
        "l_name",
        "l_school",
        "w_participant_id",
        "l_participant_id",
    )
    return tables["matches"].select("match_id", "year", "weight", *side_columns)


def backfill_wrestler_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each match's missing wrestler ids from the participant's other matches."""
    backfilled = participants.fill_wrestler_ids(Inputs(spark, data_dir).named())
    id_columns = (
        "w_wrestler_id",
        "l_wrestler_id",
        "w_wrestler_id_filled",
        "l_wrestler_id_filled",
    )
    return backfilled.select("match_id", "w_name", "l_name", *id_columns)


def participant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each step from matches to participants, to reconcile a pipeline run."""
    return count_rows_by_step(Inputs(spark, data_dir).named())


def approx_participant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct participants and wrestler ids per year and overall, for load sizing."""
    return estimate_distinct_counts(Inputs(spark, data_dir).named())
