"""Data quality checks and suggested corrections for uploads, the sheet and app tables."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.operators.brackets import flatten_model
from boutbook.plans.intake import split_valid_rows, validate_uploads
from boutbook.quality import brackets, corrections, participants, profile, sheet
from boutbook.quality.reconciliation import (
    extract_app_bouts,
    extract_sheet_bouts,
    reconcile,
)
from boutbook.queries.inputs import Inputs, with_app_names
from boutbook.sources.scratch import new_output_path
from boutbook.sources.tables import write_table


def workbook_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's status, row count and earlier duplicate; quarantine invalid files."""
    return validate_uploads(
        Inputs(spark, data_dir).uploads(), new_output_path(spark, "intake")
    )


def validate_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined rows with all their rule violations; write valid rows separately."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_output_path(spark, "validation")
    tables = split_valid_rows(inputs.raw(), inputs.table("round_orders"), output_dir)
    return tables["quarantine"].select("match_id", "year", "problems")


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match ids with duplicate or conflicting rows, or whose bout also has a lower id."""
    return sheet.find_duplicate_matches(Inputs(spark, data_dir).cleaned())


def impossible_bracket_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wrestlers who repeat a round or advance in the championship bracket after losing in it."""
    inputs = Inputs(spark, data_dir)
    return sheet.find_invalid_progressions(inputs.named(), inputs.table("round_orders"))


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing values, distinct counts and changes made by cleaning."""
    return profile.profile_columns(Inputs(spark, data_dir).raw())


def participant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participants with multiple seeds or wrestler ids, which cause join fan-out."""
    return participants.find_conflicts(Inputs(spark, data_dir).named())


def link_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrected rows that will fan out in the participant join, and by what factor."""
    return participants.measure_link_fanout(Inputs(spark, data_dir).corrected())


def shared_wrestler_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all appearances of wrestler ids that map to more than one name."""
    return participants.find_shared_ids(Inputs(spark, data_dir).named())


def duplicate_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seeds assigned to multiple wrestlers in the same bracket."""
    return participants.find_duplicate_seeds(Inputs(spark, data_dir).named())


def corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manual correction took effect, with the reason if it did not."""
    inputs = Inputs(spark, data_dir)
    return corrections.audit_corrections(inputs.cleaned(), inputs.table("corrections"))


def corrections_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the participants added, removed or changed by corrections."""
    inputs = Inputs(spark, data_dir)
    return corrections.measure_correction_impact(
        inputs.cleaned(), inputs.table("corrections")
    )


def suggest_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for nicknames and surname typos using each wrestler id's most common name."""
    return corrections.suggest_names(Inputs(spark, data_dir).cleaned())


def suggest_seed_and_id_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for inconsistent seeds and wrestler ids using each entry's most common values."""
    return corrections.suggest_seeds_and_ids(Inputs(spark, data_dir).named())


def drafted_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft the fixes still needed after manual corrections, ready to append to that table."""
    inputs = Inputs(spark, data_dir)
    return corrections.draft_corrections(
        inputs.corrected(), inputs.table("corrections")
    )


def check_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find app matches that do not have exactly two sides and one winner."""
    return brackets.find_malformed_matches(Inputs(spark, data_dir).app_model())


def check_bracket_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid next-match links in the app's brackets."""
    return brackets.find_broken_links(Inputs(spark, data_dir).app_model())
