"""Normalize the headers, values and schema of a manually maintained results sheet."""

import logging
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from boutbook.functions.numbers import format_decimal, replace_nan_with_null
from boutbook.functions.text import (
    clean_text,
    name_key,
    normalize_header,
    quoted,
    strip,
)
from boutbook.schemas import KEPT_COLUMNS, SIDES

log = logging.getLogger(__name__)


class SheetLayoutError(ValueError):
    """Raised when a sheet cannot be processed because its column layout is invalid."""


def normalize_column_names(sheet: DataFrame) -> DataFrame:
    """Normalize all column names. Raise :class:`SheetLayoutError` if any of them collide."""
    names = [normalize_header(header) for header in sheet.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SheetLayoutError(
            f"headers collide once normalised: {', '.join(duplicates)}"
        )
    return sheet.toDF(*names)


def normalize_values(sheet: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Lowercase and trim string columns not in ``exclude``, and replace NaN with null."""
    string_cols = [
        name
        for name, dtype in sheet.dtypes
        if dtype == "string" and name not in exclude
    ]
    return replace_nan_with_null(sheet).withColumns(
        {name: clean_text(quoted(name)) for name in string_cols}
    )


def normalize_sheet(sheet: DataFrame) -> DataFrame:
    """Normalize headers and values, keeping every column."""
    return normalize_values(normalize_column_names(sheet))


def with_weight(sheet: DataFrame) -> DataFrame:
    """Copy ``wt`` to ``weight``, overwriting any existing column. Raise if ``wt`` is missing."""
    if "wt" not in sheet.columns:
        raise SheetLayoutError("the sheet has no wt column")
    return sheet.withColumn("weight", col("wt"))


def drop_extra_columns(
    sheet: DataFrame, keep_cols: Collection[str] = KEPT_COLUMNS
) -> DataFrame:
    """Drop and log columns not in ``keep_cols``, preserving order. Missing ones are not added."""
    extra_cols = [name for name in sheet.columns if name not in keep_cols]
    log.info("Dropped columns: %s", ", ".join(extra_cols) or "none")
    return sheet.drop(*extra_cols)


def conform_columns(sheet: DataFrame, also_keep: Collection[str] = ()) -> DataFrame:
    """Derive ``weight``, then keep only the columns in ``KEPT_COLUMNS`` or ``also_keep``."""
    return drop_extra_columns(with_weight(sheet), KEPT_COLUMNS.union(also_keep))


def clean_sheet(sheet: DataFrame, also_keep: Collection[str] = ()) -> DataFrame:
    """Normalize a raw sheet and conform its columns, leaving strings in ``also_keep`` unchanged.

    This is a single projection with no shuffle.
    """
    return conform_columns(
        normalize_values(normalize_column_names(sheet), also_keep), also_keep
    )


def with_name_keys(sheet: DataFrame) -> DataFrame:
    """Set ``w_name`` and ``l_name`` to each side's ``first|last``, with both parts trimmed."""
    keys = {
        side: name_key(strip(f"{side}_first"), strip(f"{side}_last")) for side in SIDES
    }
    return sheet.withColumns({f"{side}_name": key for side, key in keys.items()})


def clean_and_add_name_keys(
    sheet: DataFrame, also_keep: Collection[str] = ()
) -> DataFrame:
    """Combine :func:`clean_sheet` and :func:`with_name_keys` without trimming names twice."""
    keys = {f"{side}_name": name_key(f"{side}_first", f"{side}_last") for side in SIDES}
    return clean_sheet(sheet, also_keep).withColumns(keys)


def cast_ids_to_string(sheet: DataFrame) -> DataFrame:
    """Cast both wrestler ids to strings such as ``200417.0``. Missing ids become ``nan``."""
    id_cols = [f"{side}_wrestler_id" for side in SIDES]
    return sheet.withColumns(
        {name: coalesce(format_decimal(col(name)), lit("nan")) for name in id_cols}
    )
