"""A six-step pipeline from raw results to linked matches, with a snapshot after each step.

A step is recorded only after its snapshot is complete, and an error stops the run. A resumed run
starts from the last snapshot.

A run is chained if its snapshots are Parquet or have to be read back anyway: each step reads the
previous step's snapshot, so the input is read once and no step is recomputed. Multiline CSV is not
splittable, so unchained runs parse it only when resuming. Their steps read from Parquet and start
while earlier snapshots are still being written.
"""

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boutbook.operators.cleaning import conform_columns, normalize_sheet, with_name_keys
from boutbook.operators.corrections import correct_cells
from boutbook.operators.participants import link_variants, observed_participants
from boutbook.plans.intake import (
    ingest_with_optional_columns,
    ingest_workbooks,
    report_unusable_corrections,
)
from boutbook.schemas import SHEET_SCHEMA
from boutbook.session import reduce_disk_usage
from boutbook.sources.corrections import read_corrections
from boutbook.sources.csv import read_csv, write_csv
from boutbook.sources.files import Journal
from boutbook.sources.scratch import materialize, release, working_space
from boutbook.sources.tables import (
    observe_row_count,
    read_repartitioned,
    run_concurrently,
    write_table,
)

log = logging.getLogger(__name__)

# Steps in execution order. Each writes its snapshot to the directory <step>_results.
STEPS = (
    "convert_to_csv",
    "prep",
    "drop_cols",
    "manual_edits",
    "create_name",
    "create_participant_id",
)
# The last step's second output.
PARTICIPANTS = "participant_id_df"
# The outputs that feed a join, which scans them more than once.
JOIN_INPUTS = ("drop_cols", "create_name", PARTICIPANTS)


@dataclass(frozen=True)
class RunSettings:
    """Input and output settings for a run.

    Workbooks are read with the sheet schema, plus ``extra_columns`` (a DDL string such as
    ``"mat int, source_ref string"``) and the optional columns present in any workbook.
    """

    input_path: str
    output_dir: str
    corrections_path: str | None = None
    input_format: Literal["xlsx", "parquet"] = "xlsx"
    snapshot_format: Literal["csv", "parquet"] = "csv"
    with_archive_corrections: bool = False
    extra_columns: str | None = None
    with_optional_columns: bool = True
    csv_compression: Literal["none", "gzip"] = "none"


@dataclass(frozen=True)
class RunRecord:
    """A run's progress, with the row count and schema of each completed output."""

    settings: RunSettings
    last_completed_step: str | None = None
    outputs: dict[str, dict] = field(default_factory=dict)


class RunJournal:
    """Run state persisted in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._journal = Journal(spark, f"{output_dir}/run_state")

    def current(self) -> RunRecord | None:
        """Return the latest run record, or None if no run has started since the last reset."""
        entry = self._journal.latest()
        return entry and RunRecord(
            **entry | {"settings": RunSettings(**entry["settings"])}
        )

    def save(self, record: RunRecord) -> None:
        self._journal.append(asdict(record))

    def reset(self) -> None:
        """Clear the run state so that the next run starts over and overwrites the snapshots."""
        self._journal.append(None)


class StagedRun:
    """A pipeline run that can be stopped and resumed after any step."""

    def __init__(
        self,
        spark: SparkSession,
        settings: RunSettings,
        on_read: Callable[[str, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Start a run, or resume the one with the same settings in the output directory.

        If ``on_read`` is set, every output used downstream is read back from its snapshot and
        passed through the callback with its name. The callback can observe rows with no extra scan.
        """
        self._spark = spark
        self._settings = settings
        self._on_read = on_read
        self._chained = settings.snapshot_format == "parquet" or on_read is not None
        self._journal = RunJournal(spark, settings.output_dir)
        # Outputs that are fully written but whose step is not yet recorded in the journal.
        self._saved_early: dict[str, dict] = {}
        record = self._journal.current()
        if record is None:
            record = RunRecord(settings)
            self._journal.save(record)
        elif replace(record.settings, output_dir=settings.output_dir) != settings:
            raise ValueError(
                f"{settings.output_dir} holds a run with other settings; reset it"
            )
        self.record = replace(record, settings=settings)

    @classmethod
    def from_record(cls, spark: SparkSession, output_dir: str) -> "StagedRun":
        """Restore the run recorded in an output directory, even if the directory was moved."""
        record = RunJournal(spark, output_dir).current()
        if record is None:
            raise FileNotFoundError(f"{output_dir} records no run")
        return cls(spark, replace(record.settings, output_dir=output_dir))

    def advance(self, through: str = STEPS[-1]) -> DataFrame:
        """Run the pending steps up to and including ``through``, and return its snapshot."""
        last_step = self.record.last_completed_step
        pending_steps = STEPS[
            STEPS.index(last_step) + 1 if last_step else 0 : STEPS.index(through) + 1
        ]
        if not pending_steps:
            return self.snapshot(through)
        self._saved_early.clear()
        with reduce_disk_usage(self._spark), working_space(self._spark):
            sheet, commit_future = (
                self._resume_from(last_step) if last_step else self._read_input()
            ), None
            commit_step = inheritable_thread_target(self._spark)(self._finish)
            with ThreadPoolExecutor(len(pending_steps)) as pool:
                for step in pending_steps:
                    if self._chained and commit_future:
                        commit_future.result()
                        release(sheet)
                        sheet = self._resume_from(self.record.last_completed_step)
                    tables = self._run(step, sheet)
                    sheet, commit_future = tables[step], pool.submit(
                        commit_step, step, tables, commit_future
                    )
            commit_future.result()
        return self.snapshot(through)

    def snapshot(self, name: str) -> DataFrame:
        """Read the snapshot of a completed step, or of ``PARTICIPANTS``."""
        return self._read(name, self.record.outputs[name])

    def _resume_from(self, step: str) -> DataFrame:
        return self._as_input(step, self.snapshot(step))

    def _as_input(self, name: str, snapshot: DataFrame) -> DataFrame:
        """Prepare a snapshot as step input. CSV is parsed only once, even if scanned repeatedly."""
        rows = self._on_read(name, snapshot) if self._on_read else snapshot
        is_rescanned = name in JOIN_INPUTS or not self._chained
        return (
            materialize(rows)
            if is_rescanned and self._settings.snapshot_format == "csv"
            else rows
        )

    def _finish(
        self, step: str, tables: dict[str, DataFrame], previous_commit: Future | None
    ) -> None:
        """Write a step's outputs, and record the step once the previous step is recorded."""
        write_jobs = {
            name: partial(self._save, name, rows) for name, rows in tables.items()
        }
        output_metadata = run_concurrently(self._spark, write_jobs)
        if previous_commit:
            previous_commit.result()
        record = replace(
            self.record,
            last_completed_step=step,
            outputs=self.record.outputs | output_metadata,
        )
        self._journal.save(record)
        self.record = record

    def _run(self, step: str, sheet: DataFrame) -> dict[str, DataFrame]:
        """Run a step and return its outputs by name."""
        if step == STEPS[0]:
            return {step: sheet}
        if step == STEPS[-1]:
            participants = self._store(PARTICIPANTS, observed_participants(sheet))
            return {
                PARTICIPANTS: participants,
                step: link_variants(sheet, participants),
            }
        transforms = {
            "prep": normalize_sheet,
            "drop_cols": conform_columns,
            "manual_edits": self._correct,
            "create_name": with_name_keys,
        }
        return {step: transforms[step](sheet)}

    def _read_input(self) -> DataFrame:
        settings = self._settings
        if settings.input_format == "parquet":
            return read_repartitioned(self._spark, settings.input_path)
        extra_fields = (
            StructType.fromDDL(settings.extra_columns) if settings.extra_columns else []
        )
        schema = StructType([*SHEET_SCHEMA, *extra_fields])
        ingest_dir = f"{settings.output_dir}/workbooks"
        if settings.with_optional_columns:
            rows, _ = ingest_with_optional_columns(
                self._spark, settings.input_path, ingest_dir, schema
            )
        else:
            rows = ingest_workbooks(
                self._spark, settings.input_path, ingest_dir, schema
            )
        return rows.drop("path", "sheet_row")

    def _correct(self, sheet: DataFrame) -> DataFrame:
        settings = self._settings
        corrections = read_corrections(
            self._spark,
            settings.corrections_path,
            with_archive=settings.with_archive_corrections,
        )
        report_unusable_corrections(corrections, settings.output_dir)
        corrected = correct_cells(sheet, corrections)
        # Materialize the join so that it runs only once, unless the next step reads its snapshot.
        return corrected if self._chained else self._store("manual_edits", corrected)

    def _store(self, name: str, rows: DataFrame) -> DataFrame:
        """Eagerly materialize an output as Parquet for the rest of the run to read."""
        if not self._chained:
            return materialize(rows)
        self._saved_early[name] = self._save(name, rows)
        return self._as_input(name, self._read(name, self._saved_early[name]))

    def _save(self, name: str, rows: DataFrame) -> dict:
        if name in self._saved_early:
            return self._saved_early[name]
        csv_writer = partial(write_csv, compression=self._settings.csv_compression)
        write = csv_writer if self._settings.snapshot_format == "csv" else write_table
        rows, get_row_count = observe_row_count(rows)
        schema = write(rows, self._path(name)).schema
        log.info("Saved %d rows to %s", get_row_count(), self._path(name))
        return {"rows": get_row_count(), "schema": schema.jsonValue()}

    def _read(self, name: str, output: dict) -> DataFrame:
        schema = StructType.fromJson(output["schema"])
        if self._settings.snapshot_format == "csv":
            return read_csv(self._spark, self._path(name), schema)
        return self._spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._settings.output_dir}/{name}_results"
