"""Profile all columns of a raw sheet, scanning each column once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from boutbook.functions.numbers import replace_nan_with_null
from boutbook.functions.text import clean_text, quoted
from boutbook.schemas import INT, TEXT, record
from boutbook.sources.tables import create_local_dataframe, union_all

# Unpivot by type to compare numbers without a string cast. Unlisted types are cast to string.
UNPIVOT_TYPES = {
    "string": "string",
    "double": "double",
    "int": "bigint",
    "bigint": "bigint",
}

# Each metric is an aggregate over a column's distinct cleaned values.
COUNT_EXPRESSIONS = {
    "missing": "sum(cells) FILTER (WHERE is_missing)",
    "blank": "sum(cells) FILTER (WHERE cleaned = '')",
    "changed": "sum(changed)",
    "distinct_raw": "sum(spellings) FILTER (WHERE NOT is_missing)",
    "distinct_clean": "count_if(NOT is_missing)",
}


def profile_columns(raw_sheet: DataFrame) -> DataFrame:
    """Compute exact per-column counts of missing, blank, distinct and cleaning-modified values.

    Values are aggregated first, so each distinct raw value is cleaned only once. Each data type is
    aggregated in separate tasks, so each task holds fewer and narrower distinct values.
    """
    unpivot_types = dict.fromkeys(
        UNPIVOT_TYPES.get(dtype) for _, dtype in raw_sheet.dtypes
    )
    profile = (
        union_all(*(_count_cleaned_values(raw_sheet, dtype) for dtype in unpivot_types))
        .groupBy("place")
        .agg(
            *(F.expr(expr).alias(name) for name, expr in COUNT_EXPRESSIONS.items()),
            F.max("max_length").alias("max_length"),
        )
    )
    column_names = create_local_dataframe(
        raw_sheet.sparkSession,
        enumerate(raw_sheet.columns),
        record(place=INT, column_name=TEXT),
    )
    return (
        column_names.join(profile, "place", "left")
        .fillna(0, list(COUNT_EXPRESSIONS))
        .drop("place")
    )


def _count_cleaned_values(sheet: DataFrame, unpivot_type: str | None) -> DataFrame:
    """Return one row per column and distinct cleaned value, for columns of ``unpivot_type``."""
    value_counts = (
        _unpivot_columns(sheet, unpivot_type).groupBy("place", "value").count()
    )
    if unpivot_type != "string":
        return value_counts.selectExpr(
            *(
                "place",
                "string(NULL) AS cleaned",
                "value IS NULL AS is_missing",
                "count AS cells",
            ),
            *("0L AS changed", "1L AS spellings", "int(NULL) AS max_length"),
        )
    return (
        value_counts.withColumn("cleaned", clean_text("value"))
        .groupBy("place", "cleaned")
        .agg(
            F.expr("cleaned IS NULL AS is_missing"),
            F.sum("count").alias("cells"),
            F.expr("sum(count) FILTER (WHERE cleaned <> value) AS changed"),
            count("*").alias("spellings"),
            F.max(length("value")).alias("max_length"),
        )
    )


def _unpivot_columns(sheet: DataFrame, unpivot_type: str | None) -> DataFrame:
    """Unpivot columns mapped to ``unpivot_type`` into ``place`` (column index) and ``value``."""
    stack_args = [
        f"{index}, CAST({quoted(name)} AS {unpivot_type or 'string'})"
        for index, (name, dtype) in enumerate(sheet.dtypes)
        if UNPIVOT_TYPES.get(dtype) == unpivot_type
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
    return replace_nan_with_null(sheet).selectExpr(stack_expr).toDF("place", "value")
