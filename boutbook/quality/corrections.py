"""Audit existing manual corrections and suggest new ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from boutbook.functions.numbers import format_decimal
from boutbook.operators.cleaning import with_name_keys
from boutbook.operators.corrections import (
    CORRECTABLE_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    correct_cells,
    correction_error_reason,
)
from boutbook.operators.matches import get_valid_matches
from boutbook.operators.participants import appearances
from boutbook.scale.joins import semi_join, anti_join, lookup
from boutbook.scale.ordering import with_sequence_columns
from boutbook.scale.sieve import selective_semi_join, lookup_few
from boutbook.schemas import BRACKET_KEY, PARTICIPANT_KEY, VARIANT_KEY
from boutbook.session import spares_disk
from boutbook.sources.scratch import materialize


def audit_corrections(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Report whether each correction changes the cleaned sheet, with the reason if it does not.

    Sheet rows are pre-aggregated by cell value to avoid a many-to-many join between the rows and
    the corrections of a single match.
    """
    cell_key = ["match_id", "column_name"]
    is_numeric = col("column_name").isin(*NUMERIC_COLUMNS)
    typed_corrections = corrections.withColumns(
        {
            "fault": correction_error_reason(),
            "text": when(~is_numeric, col("value")),
            "number": when(is_numeric, col("value").try_cast("double")),
        }
    )
    latest_seqs = (
        typed_corrections.filter("fault IS NULL")
        .groupBy(*cell_key)
        .agg(F.max("seq").alias("last_seq"))
    )

    matched_rows = semi_join(sheet, corrections, ["match_id"])
    stack_args = [f"'{name}', {name}, double(NULL)" for name in TEXT_COLUMNS]
    stack_args += [f"'{name}', string(NULL), {name}" for name in NUMERIC_COLUMNS]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, number)"
    value_counts = materialize(
        matched_rows.selectExpr("match_id", stack_expr)
        .groupBy(*cell_key, "text", "number")
        .agg(count("*").alias("rows_holding"))
    )
    # Every row is counted once per column, so any one column's counts sum to the row count.
    first_column_counts = value_counts.filter(col("column_name") == TEXT_COLUMNS[0])
    row_counts = first_column_counts.groupBy("match_id").agg(
        F.sum("rows_holding").alias("rows_matched")
    )

    audit = lookup(
        lookup(typed_corrections, row_counts, ["match_id"]), latest_seqs, cell_key
    )
    audit = lookup(audit, value_counts, [*cell_key, "text", "number"])
    status = expr("""CASE WHEN fault IS NOT NULL THEN fault
                WHEN rows_matched = 0 THEN 'no_match'
                WHEN seq < last_seq THEN 'superseded'
                WHEN rows_holding = rows_matched THEN 'unchanged'
                ELSE 'applied' END""")
    return (
        audit.fillna(0, ["rows_matched", "rows_holding"])
        .withColumn("status", status)
        .selectExpr(
            "seq",
            "rule_name",
            *cell_key,
            "status",
            "rows_matched",
            "if(status = 'applied', rows_matched - rows_holding, 0) AS rows_changed",
        )
    )


def measure_correction_impact(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the participants whose appearance or variant count is changed by the corrections."""

    def label_appearances(df: DataFrame, phase: str) -> DataFrame:
        return appearances(with_name_keys(df)).select(
            *VARIANT_KEY, lit(phase).alias("moment")
        )

    phases = ("before", "after")
    combined = label_appearances(sheet, "before").union(
        label_appearances(correct_cells(sheet, corrections), "after")
    )
    change_type = expr("""CASE WHEN appearances_before = 0 THEN 'added'
                WHEN appearances_after = 0 THEN 'removed'
                ELSE 'changed' END""")
    return (
        combined.groupBy(*VARIANT_KEY)
        .agg(*(count_if(col("moment") == phase).alias(phase) for phase in phases))
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            *(F.sum(phase).alias(f"appearances_{phase}") for phase in phases),
            *(count_if(col(phase) > 0).alias(f"variants_{phase}") for phase in phases),
        )
        .filter(
            "appearances_before <> appearances_after OR variants_before <> variants_after"
        )
        .withColumn("change", change_type)
    )


def suggest_names(sheet: DataFrame) -> DataFrame:
    """Suggest a wrestler id's majority name where only the first or only the last name differs."""
    return _to_name_corrections(_find_name_outliers(sheet))


def _find_name_outliers(sheet: DataFrame) -> DataFrame:
    named_appearances = appearances(sheet).dropna(
        subset=["wrestler_id", "first", "last"]
    )
    return _find_majority_mismatches(
        named_appearances, ["wrestler_id"], ["first", "last"]
    )


def _suggest_unambiguous_names(sheet: DataFrame) -> DataFrame:
    """Return the name suggestions that cannot refer to a different wrestler with the same id.

    The majority name must appear for the same school in the same bracket, but not in the same
    round, since a wrestler has only one bout per round.
    """
    entry_key = (*BRACKET_KEY, "school", "wrestler_id", "usual")
    entries = appearances(sheet).withColumn("usual", struct("first", "last"))
    outliers = materialize(_find_name_outliers(sheet))
    entries = materialize(
        selective_semi_join(entries.select(*entry_key, "round"), outliers, entry_key)
    )
    candidates = semi_join(outliers, entries, entry_key)
    return _to_name_corrections(anti_join(candidates, entries, (*entry_key, "round")))


def _to_name_corrections(outliers: DataFrame) -> DataFrame:
    return (
        outliers.filter(
            "match_id IS NOT NULL AND (first = usual.first OR last = usual.last)"
        )
        .selectExpr(
            "match_id",
            "side || if(last = usual.last, '_first', '_last') AS column_name",
            "wrestler_id",
            "if(last = usual.last, first, last) AS old_value",
            "if(last = usual.last, usual.first, usual.last) AS value",
            "support",
        )
        .distinct()
    )


def suggest_seeds_and_ids(sheet: DataFrame) -> DataFrame:
    """Suggest the seed or wrestler id that an entry has in the majority of its tournament matches."""
    entry_key = [*BRACKET_KEY, "name", "school"]
    unpivoted = (
        appearances(sheet)
        .filter("name IS NOT NULL")
        .selectExpr(
            "match_id",
            "side",
            *entry_key,
            "stack(2, 'seed', seed, 'wrestler_id', wrestler_id) AS (field, number)",
        )
    )
    return (
        _find_majority_mismatches(unpivoted, [*entry_key, "field"], ["number"])
        .filter("match_id IS NOT NULL")
        .selectExpr(
            "match_id",
            "name",
            "side || '_' || field AS column_name",
            "number AS old_value",
            "usual.number AS value",
            "support",
        )
        .distinct()
    )


@spares_disk
def draft_corrections(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return suggestions for a corrected sheet as rows to append to its ``corrections``.

    A correction applies to every row with its match id, so ids with conflicting rows are skipped.
    Manually corrected cells are also skipped, and no known value is ever cleared. Names are
    inferred from wrestler ids, so no name is suggested for a side that has a suggested id change.
    """
    sheet = materialize(sheet)
    cell_key = ["match_id", "column_name"]
    numeric_suggestions = materialize(
        suggest_seeds_and_ids(sheet).filter("value IS NOT NULL")
    )
    id_column = expr("left(column_name, 2) || 'wrestler_id'")
    name_suggestions = _suggest_unambiguous_names(sheet).withColumn("own_id", id_column)
    suggestions = (
        anti_join(
            name_suggestions,
            numeric_suggestions,
            {"match_id": "match_id", "own_id": "column_name"},
        )
        .select(*cell_key, "value")
        .union(numeric_suggestions.select(*cell_key, format_decimal(col("value"))))
    )
    new_suggestions = anti_join(
        suggestions, corrections.filter(correction_error_reason().isNull()), cell_key
    )
    new_suggestions = materialize(new_suggestions)
    valid_matches = get_valid_matches(
        selective_semi_join(sheet, new_suggestions, ["match_id"])
    )
    drafts = materialize(semi_join(new_suggestions, valid_matches, ["match_id"]))

    last_seq = corrections.agg(F.max("seq")).first()[0] or 0
    column_position = array_position(lit(list(CORRECTABLE_COLUMNS)), col("column_name"))
    seq = last_seq + (col("position") - 1) * len(CORRECTABLE_COLUMNS) + column_position
    return with_sequence_columns(drafts, ["column_name"], ["match_id"]).select(
        seq.alias("seq"),
        expr("'usual' || substr(column_name, 2) AS rule_name"),
        *cell_key,
        "value",
    )


def _find_majority_mismatches(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return rows whose ``value_columns`` differ from their group's strict majority (``usual``).

    ``support`` counts the rows with the majority values. Unanimous groups are not joined.
    """
    majorities = (
        df.groupBy(*keys, *value_columns)
        .count()
        .groupBy(*keys)
        .agg(
            # A strict majority cannot tie, so every max_by picks the same row.
            struct(
                *(max_by(name, "count").alias(name) for name in value_columns)
            ).alias("usual"),
            F.max("count").alias("support"),
            F.sum("count").alias("total"),
        )
        .filter("support < total AND total < 2 * support")
        .drop("total")
    )
    equals_majority = " AND ".join(f"{name} <=> usual.{name}" for name in value_columns)
    return lookup_few(df, materialize(majorities), keys, "inner").filter(
        f"NOT ({equals_majority})"
    )
