"""Derive the seven tables of the relational model from a sheet with name keys.

Every id is computed from its row's natural key, so foreign keys require no joins. Each function
returns its natural keys alongside the model columns; :func:`derive_model` drops them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, struct, upper, when

from boutbook.functions.ids import stable_uuid
from boutbook.functions.numbers import to_exact_int
from boutbook.operators.matches import fall_seconds
from boutbook.operators.participants import appearances, participant_id
from boutbook.scale.ordering import has_hot_group, with_sequence_columns
from boutbook.scale.sieve import selective_semi_join
from boutbook.schemas import (
    BRACKET_KEY,
    MODEL_TABLES,
    PARTICIPANT_KEY,
    SIDES,
    TOURNAMENT_KEY,
    Model,
)

# A person is identified by wrestler id, falling back to name and school if the id is missing.
PERSON_KEY = ("wrestler_id", "key_name", "key_school")
# Columns the model requires from each valid match.
MATCH_COLUMNS = (
    *("match_id", *BRACKET_KEY, "round", "type", "min", "sec"),
    *(f"{side}_{field}" for side in SIDES for field in ("name", "school", "score")),
)
# Wrestler columns the model requires from every row, valid or not.
ENTRY_COLUMNS = tuple(
    f"{side}_{field}"
    for side in SIDES
    for field in ("first", "last", "seed", "wrestler_id")
)


def school_id(name: str) -> Column:
    """Derive the school id from a school name column. Null if the name is null."""
    return when(col(name).isNotNull(), stable_uuid("school", [name]))


def match_id(source_id_col: str) -> Column:
    """Derive the model's match id from a source match id column. Null if the source id is null."""
    return when(col(source_id_col).isNotNull(), stable_uuid("match", [source_id_col]))


def tournament_id() -> Column:
    """Derive the tournament id from sex, division and year."""
    return stable_uuid("tournament", TOURNAMENT_KEY)


def participants(sheet: DataFrame) -> DataFrame:
    """Return one row per participant, with their person key and canonical name parts."""
    return aggregate_participants(appearances(sheet).withColumn("appearances", lit(1)))


def aggregate_participants(appearances_df: DataFrame) -> DataFrame:
    """Aggregate per-side rows, each with an ``appearances`` count, into :func:`participants`."""
    entries = (
        appearances_df.groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min(to_exact_int(col("seed"))).alias("seed"),
            # Adding zero normalizes -0.0 to 0.0, so equal numbers yield the same string and id.
            (F.min("wrestler_id") + 0.0).alias("wrestler_id"),
            F.min(struct("first", "last")).alias("name_parts"),
            F.sum("appearances").alias("appearances"),
        )
        .selectExpr(
            "*",
            "weight AS weight_class",
            "if(wrestler_id IS NULL, name, NULL) AS key_name",
            "if(wrestler_id IS NULL, school, NULL) AS key_school",
        )
    )
    return entries.withColumns(
        {
            "participant_id": participant_id(),
            "role_id": stable_uuid("role", PERSON_KEY),
            "school_id": school_id("school"),
        }
    )


def build_persons(entries: DataFrame) -> DataFrame:
    """Aggregate :func:`participants` to one row per person, each with a single wrestler role.

    The name comes from the entry with the most appearances, to avoid one-off misspellings.
    """
    best_name = expr(
        "min(struct(name IS NULL, -appearances, name_parts)).name_parts AS parts"
    )
    return (
        entries.groupBy(*PERSON_KEY)
        .agg(count("*").alias("participants"), best_name)
        .select(
            *PERSON_KEY,
            "participants",
            col("parts.first").alias("first_name"),
            col("parts.last").alias("last_name"),
            lit("wrestler").alias("role_type"),
            stable_uuid("person", PERSON_KEY).alias("person_id"),
            stable_uuid("role", PERSON_KEY).alias("role_id"),
        )
    )


def schools(sheet: DataFrame) -> DataFrame:
    """Return one row per school on either side. ``location`` is null, as the sheet lacks it."""
    return _build_schools(appearances(sheet).withColumn("appearances", lit(1)))


def _build_schools(entries: DataFrame) -> DataFrame:
    return (
        entries.filter("school IS NOT NULL")
        .groupBy(col("school").alias("name"))
        .agg(F.sum("appearances").alias("appearances"))
        .withColumns(
            {"location": lit(None).cast("string"), "school_id": school_id("name")}
        )
    )


def build_tournaments(sheet: DataFrame) -> DataFrame:
    """Return one row per sex, division and year. ``location`` is null, as the sheet lacks it."""
    return (
        sheet.groupBy(*TOURNAMENT_KEY)
        .agg(concat_ws(" ", "sex", "div").alias("name"), count("*").alias("match_rows"))
        .withColumns(
            {"location": lit(None).cast("string"), "tournament_id": tournament_id()}
        )
    )


def _with_round_order(rows: DataFrame, round_orders: DataFrame) -> DataFrame:
    return rows.join(round_orders.select("round", "round_order"), "round", "left")


def has_skewed_tournament(sheet: DataFrame) -> bool:
    """Return whether skew requires ``sliced`` windows over tournaments and their participants."""
    return has_hot_group(sheet, TOURNAMENT_KEY)


def build_ordered_matches(
    matches: DataFrame, round_orders: DataFrame, sliced: bool
) -> DataFrame:
    """Assign ids and a per-tournament ``bracket_order`` to a sheet's valid ``matches``.

    Matches are sorted by weight, round and match id. Rounds not in ``round_orders`` sort last.
    """
    joined_df = _with_round_order(
        matches.select("match_id", *BRACKET_KEY, "round"), round_orders
    )
    order_cols = ("weight", "round_order", "match_id")
    return with_sequence_columns(
        joined_df, TOURNAMENT_KEY, order_cols, sliced=sliced
    ).select(
        col("match_id").alias("source_match_id"),
        *TOURNAMENT_KEY,
        "round",
        "round_order",
        col("position").cast("int").alias("bracket_order"),
        match_id("match_id").alias("match_id"),
        tournament_id().alias("tournament_id"),
    )


def unpivot_match_sides(matches: DataFrame) -> DataFrame:
    """Unpivot valid matches to one result row per side.

    If both sides are the same participant, only the winner's row is kept.
    """
    outcomes = matches.withColumns(
        {
            "two_sided": expr("NOT (w_name <=> l_name AND w_school <=> l_school)"),
            "result_type": upper("type"),
            "fall_time": fall_seconds(),
        }
    )
    return (
        appearances(outcomes)
        .filter("is_winner OR two_sided")
        .select(
            col("match_id").alias("source_match_id"),
            *BRACKET_KEY,
            "round",
            "name",
            "school",
            "is_winner",
            to_exact_int(col("score")).alias("score"),
            "result_type",
            "fall_time",
        )
    )


def sequence_match_sides(
    matches: DataFrame,
    round_orders: DataFrame,
    sliced: bool,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Order the :func:`unpivot_match_sides` rows of valid matches per participant and tournament.

    Adds ``bout_number`` and ``next_source_match_id``, which is null for a participant's last bout.
    If ``entries`` is given, only those participants are included.
    """
    sides = unpivot_match_sides(matches)
    if entries is not None:
        sides = selective_semi_join(sides, entries, PARTICIPANT_KEY)
    sequenced_df = with_sequence_columns(
        _with_round_order(sides, round_orders),
        (*BRACKET_KEY, "name", "school"),
        ("round_order", "source_match_id"),
        following=["source_match_id"],
        sliced=sliced,
    )
    return sequenced_df.withColumn("bout_number", col("position").cast("int")).drop(
        "position"
    )


def with_result_key(sides: DataFrame) -> DataFrame:
    """Add the model's ``match_id`` and ``participant_id`` to :func:`unpivot_match_sides` rows."""
    return sides.withColumns(
        {"match_id": match_id("source_match_id"), "participant_id": participant_id()}
    )


def derive_model(
    sheet: DataFrame,
    entries: DataFrame,
    matches: DataFrame,
    round_orders: DataFrame,
    sliced: bool,
    is_partial: bool = False,
) -> Model:
    """Build the seven model tables from a sheet, its :func:`participants` and its valid matches.

    If ``is_partial`` is set, results for participants that are not in ``entries`` are excluded.
    """
    persons = build_persons(entries)
    sides = sequence_match_sides(
        matches, round_orders, sliced, entries if is_partial else None
    )
    tables = {
        "person": persons,
        "role": persons,
        "school": _build_schools(entries),
        "tournament": build_tournaments(sheet),
        "participant": entries,
        "match": build_ordered_matches(matches, round_orders, sliced),
        "participant_match": with_result_key(sides).withColumn(
            "next_match_id", match_id("next_source_match_id")
        ),
    }
    return {
        name: tables[name].select(*table.schema.names)
        for name, table in MODEL_TABLES.items()
    }
