"""Apply an ordered table of manual, cell-level corrections to a cleaned sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from boutbook.functions.numbers import DECIMAL_PATTERN
from boutbook.operators.cleaning import clean_sheet, with_name_keys
from boutbook.scale.sieve import lookup_few
from boutbook.schemas import SIDES

TEXT_COLUMNS = tuple(
    f"{side}_{field}" for side in SIDES for field in ("first", "last", "school")
)
NUMERIC_COLUMNS = tuple(
    f"{side}_{field}" for side in SIDES for field in ("seed", "wrestler_id")
)
CORRECTABLE_COLUMNS = TEXT_COLUMNS + NUMERIC_COLUMNS
PATCH_COLUMNS = tuple(f"patch_{name}" for name in CORRECTABLE_COLUMNS)


def correction_error_reason() -> Column:
    """Return a correction's validation error, ``bad_column`` or ``bad_value``, or null if valid."""
    column = col("column_name")
    return when(~column.isin(*CORRECTABLE_COLUMNS), "bad_column").when(
        column.isin(*NUMERIC_COLUMNS) & ~col("value").rlike(DECIMAL_PATTERN),
        "bad_value",
    )


def unusable_corrections(corrections: DataFrame) -> DataFrame:
    """Return the invalid corrections, with the validation error in ``fault``."""
    return corrections.withColumn("fault", correction_error_reason()).filter(
        "fault IS NOT NULL"
    )


def build_match_patches(corrections: DataFrame) -> DataFrame:
    """Pivot the valid corrections to one row per match.

    ``patch_<column>`` holds the ``seq`` and ``value`` of the column's latest correction, or null.
    """
    patch_cols = [
        expr(
            f"max(if(column_name = '{name}', struct(seq, value), NULL)) AS patch_{name}"
        )
        for name in CORRECTABLE_COLUMNS
    ]
    return (
        corrections.filter(correction_error_reason().isNull())
        .groupBy("match_id")
        .agg(*patch_cols)
    )


def apply_patches(df: DataFrame) -> DataFrame:
    """Apply each non-null ``patch_<column>`` to its target column, if that column exists."""
    updates = {}
    for name in CORRECTABLE_COLUMNS:
        if name in df.columns:
            value = (
                f"double(patch_{name}.value)"
                if name in NUMERIC_COLUMNS
                else f"patch_{name}.value"
            )
            updates[name] = expr(f"if(patch_{name} IS NULL, {name}, {value})")
    return df.withColumns(updates)


def correct_cells(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the valid correction with the highest ``seq`` to each cell, using a single join.

    Values are applied verbatim, and null clears the cell. All rows with the match id are updated.
    Invalid corrections and unknown match ids are ignored.
    """
    joined_df = lookup_few(sheet, build_match_patches(corrections), ["match_id"])
    return apply_patches(joined_df).drop(*PATCH_COLUMNS)


def prepare_sheet(raw_sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Clean a raw sheet, apply corrections and add name keys.

    Corrections run after cleaning so their values are not normalized, and before the name keys
    are derived so a corrected name changes the participant's identity.
    """
    return with_name_keys(correct_cells(clean_sheet(raw_sheet), corrections))
