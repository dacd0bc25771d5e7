"""Transform a raw sheet into linked matches and participants in one job, without snapshots."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from boutbook.operators.corrections import prepare_sheet
from boutbook.operators.participants import (
    build_keyed_participants,
    with_keyed_participant_ids,
    link_variants,
    observed_participants,
)
from boutbook.session import spares_disk
from boutbook.sources.corrections import read_corrections
from boutbook.sources.csv import write_csv
from boutbook.sources.scratch import materialize
from boutbook.sources.tables import (
    observe_row_count,
    read_repartitioned,
    run_concurrently,
    write_tables,
)

log = logging.getLogger(__name__)


class LinkedSheet(NamedTuple):
    """The matches and participants written by a run, with the participant count."""

    matches: DataFrame
    participants: DataFrame
    participant_count: int


def export_participants(
    participants: DataFrame, path: str, compression: str = "none"
) -> tuple[DataFrame, int]:
    """Write participants as CSV and return them with their row count."""
    participants, get_row_count = observe_row_count(participants)
    exported = write_csv(participants, path, compression=compression)
    log.info("Wrote %d participants to %s", get_row_count(), path)
    return exported, get_row_count()


@spares_disk
def link_sheet(
    spark: SparkSession,
    sheet_path: str,
    corrections_path: str | None,
    output_dir: str,
    compression: str = "none",
) -> LinkedSheet:
    """Clean, correct and link a Parquet sheet, writing ``matches`` and ``participants`` as CSV.

    The sheet is prepared once for both outputs. A missing ``wt`` column or colliding headers fail
    the job before anything is written.
    """
    sheet = prepare_sheet(
        read_repartitioned(spark, sheet_path), read_corrections(spark, corrections_path)
    )
    sheet = materialize(sheet)
    participants = materialize(observed_participants(sheet))
    matches_path = f"{output_dir}/matches"
    participants_path = f"{output_dir}/participants"
    write_jobs = {
        "matches": lambda: write_csv(
            link_variants(sheet, participants), matches_path, compression=compression
        ),
        "participants": lambda: export_participants(
            participants, participants_path, compression
        ),
    }
    outputs = run_concurrently(spark, write_jobs)
    return LinkedSheet(outputs["matches"], *outputs["participants"])


def write_keyed_tables(sheet: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write ``matches`` and ``participants`` tables from a sheet with name keys, one id per key."""
    tables = {
        "matches": with_keyed_participant_ids(sheet),
        "participants": build_keyed_participants(sheet),
    }
    return write_tables(tables, output_dir)
