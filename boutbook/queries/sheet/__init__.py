"""Queries that read, clean and correct the results sheet.

The ``fix_*`` queries also apply the built-in archive corrections by default. Their match ids refer
to the historical championship workbook, so on any other sheet they would modify unrelated matches.
Pass ``with_archive=False`` for other sheets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boutbook.functions.numbers import replace_nan_with_null
from boutbook.operators import cleaning
from boutbook.operators.corrections import correct_cells
from boutbook.plans.intake import (
    export_cleaned_workbooks,
    ingest_workbooks,
    report_unusable_corrections,
)
from boutbook.quality.workbooks import inspect_headers
from boutbook.queries.inputs import Inputs
from boutbook.schemas import OPTIONAL_COLUMNS_SCHEMA, SHEET_SCHEMA
from boutbook.sources.corrections import read_corrections
from boutbook.sources.csv import write_csv
from boutbook.sources.scratch import new_output_path


def convert_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw sheet as plain CSV for other tools and read it back."""
    sheet = Inputs(spark, data_dir).raw()
    return write_csv(sheet, new_output_path(spark, "sheet_csv"), keep_empty_text=False)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's headers and how their columns are handled, to detect schema drift."""
    return inspect_headers(Inputs(spark, data_dir).uploads())


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim all strings in the sheet, keeping every column."""
    return Inputs(spark, data_dir).normalized()


def alias_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized sheet with ``wt`` copied to ``weight``."""
    return cleaning.with_weight(Inputs(spark, data_dir).normalized())


def keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns of the normalized sheet that are not used downstream."""
    return cleaning.drop_extra_columns(Inputs(spark, data_dir).normalized())


def conform_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the sheet to the standard columns without normalizing its strings."""
    return cleaning.conform_columns(
        replace_nan_with_null(Inputs(spark, data_dir).raw())
    )


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the sheet's values and conform it to the standard columns."""
    return Inputs(spark, data_dir).cleaned()


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sheet with a ``first|last`` name key for the winner and the loser."""
    return Inputs(spark, data_dir).named()


def ids_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each match's wrestler ids to strings, for systems that can't store them as numbers."""
    ids = (
        Inputs(spark, data_dir)
        .raw()
        .select("match_id", "w_wrestler_id", "l_wrestler_id")
    )
    return cleaning.cast_ids_to_string(ids)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, corrected sheet with name keys; report invalid corrections separately."""
    inputs = Inputs(spark, data_dir)
    report_unusable_corrections(
        inputs.table("corrections"), new_output_path(spark, "corrections")
    )
    return inputs.corrected()


def fix_surname(
    spark: SparkSession, data_dir: str, with_archive: bool = True
) -> DataFrame:
    """Fix only misspelled surnames. Includes archive corrections by default."""
    return _with_rule(spark, data_dir, "surname", with_archive)


def fix_missing_id(
    spark: SparkSession, data_dir: str, with_archive: bool = True
) -> DataFrame:
    """Fix only missing wrestler ids. Includes archive corrections by default."""
    return _with_rule(spark, data_dir, "missing_id", with_archive)


def fix_nickname(
    spark: SparkSession, data_dir: str, with_archive: bool = True
) -> DataFrame:
    """Fix only nicknames. Includes archive corrections by default."""
    return _with_rule(spark, data_dir, "nickname", with_archive)


def fix_short_name(
    spark: SparkSession, data_dir: str, with_archive: bool = True
) -> DataFrame:
    """Only shorten first names to their usual form. Includes archive corrections by default."""
    return _with_rule(spark, data_dir, "short_name", with_archive)


def fix_shared_ids(
    spark: SparkSession, data_dir: str, with_archive: bool = True
) -> DataFrame:
    """Fix only ids shared by two wrestlers. Includes archive corrections by default."""
    return _with_rule(spark, data_dir, "shared_id", with_archive)


def fix_seeds(
    spark: SparkSession, data_dir: str, with_archive: bool = True
) -> DataFrame:
    """Fix only incorrect seeds. Includes archive corrections by default."""
    return _with_rule(spark, data_dir, "seed", with_archive)


def _with_rule(
    spark: SparkSession, data_dir: str, rule_name: str, with_archive: bool
) -> DataFrame:
    """Apply one rule's corrections to the cleaned sheet; user corrections override archive ones."""
    inputs = Inputs(spark, data_dir)
    corrections = read_corrections(
        spark, inputs.path("corrections"), with_archive=with_archive
    )
    return correct_cells(
        inputs.cleaned(), corrections.filter(col("rule_name") == rule_name)
    )
