"""Reconcile bout records across sources by natural key, ignoring match ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif

from boutbook.operators.cleaning import normalize_values
from boutbook.operators.matches import fall_seconds
from boutbook.sources.tables import union_all

BOUT_KEY = ("tournament", "year", "weight", "round", "name_a", "name_b")
# Maps each fact compared across sources to the columns that hold it.
FACT_COLUMNS = {
    "winner": ("a_won",),
    "type": ("type",),
    "score": ("score_a", "score_b"),
    "fall_time": ("fall_time",),
    "school": ("school_a", "school_b"),
    "seed": ("seed_a", "seed_b"),
}


def standardize_sheet_rows(raw_sheet: DataFrame) -> DataFrame:
    """Clean rows in the sheet schema and derive the columns common to all sources."""
    derived_columns = {"tournament": expr("sex || ' ' || div"), "weight": col("wt")}
    return _normalize_blanks_to_null(raw_sheet).withColumns(
        derived_columns | {"fall_time": fall_seconds()}
    )


def standardize_app_rows(flattened: DataFrame) -> DataFrame:
    """Clean the flattened app model and apply the column names common to all sources."""
    renames = {
        "tournament_name": "tournament",
        "weight_class": "weight",
        "result_type": "type",
    }
    return _normalize_blanks_to_null(flattened).withColumnsRenamed(renames)


def extract_sheet_bouts(raw_sheet: DataFrame) -> DataFrame:
    """Extract bouts from rows in the sheet schema."""
    return _to_bouts(standardize_sheet_rows(raw_sheet))


def extract_app_bouts(flattened: DataFrame) -> DataFrame:
    """Extract bouts from the flattened app model."""
    return _to_bouts(standardize_app_rows(flattened))


def reconcile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return bouts present in multiple ``sources``, listing any conflicting facts.

    A conflict exists if and only if multiple sources have non-null values that are not all equal.
    Comparing min and max checks both conditions in one aggregation, avoiding pairwise joins.
    """

    def build_conflict_sql(column: str) -> str:
        non_null_source = f"if({column} IS NULL, NULL, source)"
        return f"min({column}) < max({column}) AND min({non_null_source}) < max({non_null_source})"

    names = sorted(sources)
    source_exprs = (
        f"if(any(source = {index}), '{name}', NULL)" for index, name in enumerate(names)
    )
    conflict_exprs = (
        f"if({' OR '.join(map(build_conflict_sql, columns))}, '{fact}', NULL)"
        for fact, columns in FACT_COLUMNS.items()
    )
    bouts = (
        sources[name].withColumn("source", lit(index))
        for index, name in enumerate(names)
    )
    return (
        union_all(*bouts)
        .groupBy(*BOUT_KEY)
        .agg(
            expr(f"concat_ws(',', {', '.join(source_exprs)}) AS sources"),
            expr(f"concat_ws(',', {', '.join(conflict_exprs)}) AS disputes"),
            expr("min(source) < max(source) AS shared"),
        )
        .filter("shared")
        .drop("shared")
    )


def _normalize_blanks_to_null(df: DataFrame) -> DataFrame:
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return normalize_values(df).withColumns(
        {name: nullif(name, lit("")) for name in string_columns}
    )


def order_sides_by_name(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Order each bout's wrestlers by name so that the bout key is independent of the winner.

    Returns the key columns, the fact columns, and the SQL expressions in ``extra_exprs``.
    """
    name_keys = {
        f"{side}_name": expr(f"{side}_first || '|' || {side}_last") for side in "wl"
    }
    wrestler_exprs = (
        f"if(w_name {operator} l_name, w_{field}, l_{field}) AS {field}_{suffix}"
        for field in ("name", "score", "school", "seed")
        for suffix, operator in (("a", "<"), ("b", ">"))
    )
    bout_exprs = (
        *BOUT_KEY[:4],
        *wrestler_exprs,
        "w_name < l_name AS a_won",
        "type",
        "fall_time",
    )
    return df.withColumns(name_keys).selectExpr(*bout_exprs, *extra_exprs)


def _to_bouts(df: DataFrame) -> DataFrame:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in BOUT_KEY)
    # Avoid a filter: predicate pushdown would repeat the cleaning for every column reference.
    bout_expr = (
        f"inline(if({key_not_null} AND name_a <> name_b, array(struct(*)), NULL))"
    )
    return order_sides_by_name(df).selectExpr(bout_expr)
