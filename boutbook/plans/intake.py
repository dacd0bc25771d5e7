"""Ingestion jobs that decode uploads and quarantine invalid files and rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    explode,
    lit,
)
from pyspark.sql.types import StructType

from boutbook.operators.cleaning import clean_sheet
from boutbook.operators.corrections import unusable_corrections
from boutbook.quality.sheet import with_validation_errors
from boutbook.quality.workbooks import inspect_uploads, build_intake_report
from boutbook.scale.joins import lookup
from boutbook.schemas import OPTIONAL_COLUMNS_SCHEMA, SHEET_SCHEMA
from boutbook.session import overridden
from boutbook.sources.csv import write_csv
from boutbook.sources.scratch import materialize
from boutbook.sources.tables import (
    cached,
    observe_row_count,
    union_all,
    write_table,
    write_tables,
)
from boutbook.sources.workbooks import (
    DecodedWorkbooks,
    empty_files,
    read_files,
    workbook_scan_settings,
)

log = logging.getLogger(__name__)


def ingest_workbooks(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    schema: StructType = SHEET_SCHEMA,
) -> DataFrame:
    """Decode a workbook or a directory of workbooks into the ``rows`` table and return it.

    Files that yield no rows go to the ``rejected`` table with a reason and do not fail the job.
    """
    return _decode_and_write(spark, input_path, output_dir, schema, with_headers=False)[
        "rows"
    ]


def ingest_with_optional_columns(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    schema: StructType = SHEET_SCHEMA,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`ingest_workbooks`, but include the optional columns present in any loaded file.

    Returns the rows and the ``headers`` table, which records the layout of each loaded file.
    """
    optional_schema = StructType(
        [field for field in OPTIONAL_COLUMNS_SCHEMA if field.name not in schema.names]
    )
    extended_schema = StructType([*schema, *optional_schema])
    tables = _decode_and_write(
        spark, input_path, output_dir, extended_schema, with_headers=True
    )
    headers = tables["headers"].select(explode("headers").alias("name"))
    present_headers = (
        headers.filter(col("name").isin(optional_schema.names)).distinct().collect()
    )
    missing_columns = set(optional_schema.names) - {row.name for row in present_headers}
    return tables["rows"].drop(*missing_columns), tables["headers"]


def _decode_and_write(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    schema: StructType,
    with_headers: bool,
) -> dict[str, DataFrame]:
    files = read_files(spark, input_path)
    workbooks = DecodedWorkbooks(files, schema)
    tables = {
        "rows": workbooks.rows(),
        "rejected": union_all(workbooks.rejected(), empty_files(files)),
    }
    if with_headers:
        tables["headers"] = workbooks.loaded_headers()
    with overridden(spark, workbook_scan_settings(spark)), cached(workbooks.records):
        return write_tables(tables, output_dir)


def export_cleaned_workbooks(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Clean workbooks of any layout and write their rows to the ``cleaned`` CSV directory.

    Returns the rows with all optional columns, plus ``optional_columns``, which lists those in the
    row's source file. The ``dropped_columns`` table lists each dropped header with its file count.
    """
    rows, file_headers = ingest_with_optional_columns(spark, input_path, output_dir)
    unused_headers = array_except(
        "headers", lit([*SHEET_SCHEMA.names, *OPTIONAL_COLUMNS_SCHEMA.names, ""])
    )
    dropped_counts = (
        file_headers.select(explode(unused_headers).alias("header"))
        .groupBy("header")
        .count()
    )
    write_table(dropped_counts.toDF("header", "files"), f"{output_dir}/dropped_columns")

    cleaned = write_csv(
        clean_sheet(rows, ["path", "sheet_row"]), f"{output_dir}/cleaned"
    )
    missing_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in OPTIONAL_COLUMNS_SCHEMA
        if f.name not in rows.columns
    }
    present_columns = array_join(
        array_intersect("headers", lit(OPTIONAL_COLUMNS_SCHEMA.names)), ","
    )
    columns_by_file = file_headers.select(
        "path", present_columns.alias("optional_columns")
    )
    return lookup(cleaned.withColumns(missing_columns), columns_by_file, ["path"])


def validate_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Report on every upload, and copy those that are not ``ok`` to the ``quarantine`` table."""
    inspected = materialize(inspect_uploads(uploads))
    files = inspected.select("workbook_id", "file_name", "status", "content")
    write_table(files.filter("status <> 'ok'"), f"{output_dir}/quarantine")
    return build_intake_report(inspected)


def split_valid_rows(
    raw_sheet: DataFrame, round_orders: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write each raw row to the ``valid`` table, or to ``quarantine`` with its validation errors."""
    validated = with_validation_errors(raw_sheet, round_orders)
    tables = {
        "valid": validated.filter("problems = ''").drop("problems"),
        "quarantine": validated.filter("problems <> ''"),
    }
    return write_tables(tables, output_dir)


def report_unusable_corrections(corrections: DataFrame, output_dir: str) -> DataFrame:
    """Write the corrections that can never apply to ``unusable_corrections``, and log the count."""
    unusable, get_row_count = observe_row_count(unusable_corrections(corrections))
    path = f"{output_dir}/unusable_corrections"
    report = write_table(unusable, path)
    if get_row_count():
        log.warning(
            "%d corrections are unusable; they are listed in %s", get_row_count(), path
        )
    return report
