"""Write one master table of bouts from the sheet, the workbooks and the app's model."""

from pyspark.sql import DataFrame

from boutbook.operators.brackets import flatten_model
from boutbook.operators.consolidation import consolidate, build_source_records
from boutbook.quality.reconciliation import standardize_app_rows, standardize_sheet_rows
from boutbook.schemas import Model
from boutbook.session import spares_disk
from boutbook.sources.scratch import materialize, working_space
from boutbook.sources.tables import (
    cached,
    require_no_path_overlap,
    write_table,
    write_tables,
)
from boutbook.sources.workbooks import DecodedWorkbooks


@spares_disk
def write_master_bouts(
    raw_sheet: DataFrame, files: DataFrame, model: Model, output_dir: str
) -> DataFrame:
    """Write and return ``bouts``: one row per bout, with each field's most common value across sources.

    Also writes ``review`` (the conflicting values of tied fields), ``ignored_rows`` and
    ``rejected_files``; the last two include a reason per row. Existing output is overwritten.
    """
    require_no_path_overlap([raw_sheet, files, *model.values()], output_dir)
    workbooks = DecodedWorkbooks(files)
    sources = {
        "app": standardize_app_rows(flatten_model(model)),
        "sheet": standardize_sheet_rows(raw_sheet),
        "workbooks": standardize_sheet_rows(workbooks.rows()),
    }
    with working_space(raw_sheet.sparkSession):
        with cached(workbooks.records):
            records = materialize(build_source_records(sources))
            write_table(workbooks.rejected(), f"{output_dir}/rejected_files")
        ignored_rows = records.filter("reason IS NOT NULL").select(
            "source", "reason", "cells"
        )
        outputs = consolidate(records)._asdict() | {"ignored_rows": ignored_rows}
        return write_tables(outputs, output_dir)["bouts"]
