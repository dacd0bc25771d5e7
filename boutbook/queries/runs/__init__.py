"""End-to-end pipeline runs, from raw results to linked matches and participants."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, lit

from boutbook.functions.text import quoted
from boutbook.operators.participants import observed_participants
from boutbook.plans.linking import export_participants, link_sheet
from boutbook.plans.staged_run import PARTICIPANTS, STEPS, RunSettings, StagedRun
from boutbook.queries.inputs import Inputs
from boutbook.sources.scratch import new_output_path
from boutbook.sources.tables import create_local_dataframe, union_all


def run_match_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the results sheet, write matches and participants as CSV, and return the matches."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_output_path(spark, "sheet_run")
    sheet_path = inputs.path("raw_matches")
    corrections_path = inputs.path("corrections")
    return link_sheet(
        spark, sheet_path, corrections_path, output_dir, compression="gzip"
    ).matches


def resume_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run through the corrections stage, resume from the saved state, and return linked matches."""
    settings = _build_run_settings(spark, data_dir, "parquet")
    StagedRun(spark, settings).advance(through="manual_edits")
    return StagedRun.from_record(spark, settings.output_dir).advance()


def continue_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run through the cleaning stage, resume from its CSV snapshot, and return linked matches."""
    settings = _build_run_settings(spark, data_dir, "csv")
    StagedRun(spark, settings).advance(through="prep")
    return StagedRun.from_record(spark, settings.output_dir).advance()


def stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back a run's seven CSV outputs and report each header, row count and empty cell count.

    Outputs that feed a later stage have their metrics collected while that stage reads them.
    """
    observations: dict[str, Observation] = {}

    def observe_snapshot(stage: str, snapshot: DataFrame) -> DataFrame:
        observations[stage] = Observation()
        return snapshot.observe(observations[stage], *_count_expressions(snapshot))

    run = StagedRun(
        spark, _build_run_settings(spark, data_dir, "csv"), on_read=observe_snapshot
    )
    run.advance()
    outputs = (*STEPS, PARTICIPANTS)
    return union_all(
        *(
            _summarize_snapshot(name, run.snapshot(name), observations.get(name))
            for name in outputs
        )
    )


def participant_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the participants observed in the corrected sheet as CSV and return them."""
    observed_df = observed_participants(Inputs(spark, data_dir).corrected())
    participants, _ = export_participants(
        observed_df, new_output_path(spark, "participants")
    )
    return participants


def _build_run_settings(
    spark: SparkSession, data_dir: str, snapshot_format: str
) -> RunSettings:
    inputs = Inputs(spark, data_dir)
    return RunSettings(
        input_path=inputs.path("raw_matches"),
        output_dir=new_output_path(spark, "staged_run"),
        corrections_path=inputs.path("corrections"),
        input_format="parquet",
        snapshot_format=snapshot_format,
        csv_compression="gzip",
    )


def _summarize_snapshot(
    stage: str, snapshot: DataFrame, observation: Observation | None
) -> DataFrame:
    """Build a snapshot's report row, scanning the snapshot only if there is no ``observation``."""
    counts = snapshot.agg(*_count_expressions(snapshot))
    if observation is not None:
        values = tuple(observation.get[name] for name in counts.columns)
        counts = create_local_dataframe(snapshot.sparkSession, [values], counts.schema)
    header = ",".join(snapshot.columns)
    return counts.select(lit(stage).alias("stage"), lit(header).alias("header"), "*")


def _count_expressions(snapshot: DataFrame) -> list[Column]:
    empty_conditions = (
        (
            f"coalesce({quoted(name)}, '') = ''"
            if dtype == "string"
            else f"{quoted(name)} IS NULL"
        )
        for name, dtype in snapshot.dtypes
    )
    empty_per_row = " + ".join(f"int({condition})" for condition in empty_conditions)
    return [
        count("*").alias("row_count"),
        expr(f"coalesce(sum({empty_per_row}), 0) AS empty_cells"),
    ]
