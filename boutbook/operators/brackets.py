"""Render the relational model as documents for the app's bracket view, or as denormalized rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from boutbook.scale.graph import follow_chains
from boutbook.scale.joins import semi_join, anti_join, lookup
from boutbook.scale.ordering import has_hot_group
from boutbook.schemas import MODEL_TABLES, Model
from boutbook.sources.scratch import materialize
from boutbook.sources.tables import union_all

KEEP_NULLS = {"ignoreNullFields": "false"}


def select_entities(model: Model, table: str, *columns: str) -> DataFrame:
    """Select a table's primary key and the given expressions, dropping null keys and duplicates."""
    key_cols = MODEL_TABLES[table].primary_key
    return (
        model[table]
        .dropna(subset=list(key_cols))
        .selectExpr(*key_cols, *columns)
        .distinct()
    )


def results(model: Model) -> DataFrame:
    """Return the ``participant_match`` rows with exact duplicates removed."""
    return model["participant_match"].distinct()


def entrants(model: Model, *columns: str) -> DataFrame:
    """Return participants with ``columns`` and person names, null if a foreign key is unmatched."""
    roles = select_entities(model, "role", "person_id")
    names = lookup(
        roles,
        select_entities(model, "person", "first_name", "last_name"),
        ["person_id"],
    )
    return lookup(
        select_entities(model, "participant", "role_id", *columns), names, ["role_id"]
    )


def get_display_names(model: Model) -> DataFrame:
    """Return each ``participant_id`` with the ``name`` displayed in the bracket."""
    return entrants(model).selectExpr(
        "participant_id", "first_name || ' ' || last_name AS name"
    )


def result_text() -> Column:
    """Format a result, e.g. ``WON 9 (MAJ)`` or ``LOST 4``. Null if the score is missing."""
    return expr(
        "if(is_winner, 'WON ', 'LOST ') || string(score) "
        "|| coalesce(' (' || result_type || ')', '')"
    )


def flatten_results(model: Model) -> DataFrame:
    """Inner join results to their participants' entry details and add the display text."""
    entry_cols = ("year", "weight_class", "seed")
    participants = select_entities(model, "participant", *entry_cols)
    return lookup(results(model), participants, ["participant_id"], "inner").select(
        "match_id",
        "participant_id",
        "is_winner",
        *entry_cols,
        result_text().alias("result_text"),
    )


def with_slots(results_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add ``slot``, the result struct used in bracket documents. Null for unknown participants."""
    slot = struct(
        col("participant_id").alias("id"),
        "name",
        col("is_winner").alias("isWinner"),
        result_text().alias("resultText"),
        lit("PLAYED").alias("status"),
    )
    joined_df = lookup(
        results_df, names_df.withColumn("known", lit(True)), ["participant_id"]
    )
    return joined_df.withColumn("slot", when(col("known"), slot)).drop("name", "known")


def collect_slots() -> Column:
    """Aggregate a match's slots into ``participants``, sorted by their JSON. Null if empty."""
    keyed_slots = transform(
        collect_list("slot"),
        lambda slot: struct(
            to_json(slot, KEEP_NULLS).alias("text"), slot.alias("slot")
        ),
    )
    return when(count("slot") > 0, sort_array(keyed_slots)["slot"]).alias(
        "participants"
    )


def build_match_summaries(model: Model, materialize_steps: bool = False) -> DataFrame:
    """Return one row per match with its ``participants`` and the next matches of its ``winners``.

    Results are joined to matches before aggregation, so arrays are only built for rows that appear
    in a document and orphaned results are dropped. The join and aggregation share one shuffle whose
    partitions can't be split, so orphans are filtered out first when ``match_id`` is skewed.

    ``materialize_steps`` materializes names and slots so no single action holds all shuffle files.
    """
    matches = select_entities(model, "match", "round", "bracket_order", "tournament_id")
    maybe_materialize = materialize if materialize_steps else lambda df: df
    slots = with_slots(results(model), maybe_materialize(get_display_names(model)))
    slots = maybe_materialize(
        slots.select("match_id", "is_winner", "next_match_id", "slot")
    )
    if has_hot_group(model["participant_match"], ["match_id"]):
        slots = semi_join(slots, matches, ["match_id"])
    joined_df = matches.join(slots, "match_id", "left")
    winners = expr(
        "collect_list(if(is_winner, struct(next_match_id), NULL)) AS winners"
    )
    return joined_df.groupBy(*matches.columns).agg(collect_slots(), winners)


def as_json(column: str) -> Column:
    """Serialize a struct or array column to compact JSON, keeping null fields."""
    return to_json(column, KEEP_NULLS).alias(column)


def document() -> Column:
    """Build a document from ``match_id``, ``round``, ``next_match_id`` and ``participants``."""
    return struct(
        col("match_id").alias("id"),
        col("round").alias("name"),
        col("next_match_id").alias("nextMatchId"),
        lit(None).cast("timestamp").alias("startTime"),
        lit("DONE").alias("state"),
        "participants",
    ).alias("document")


def documents(model: Model, materialize_steps: bool = False) -> DataFrame:
    """Return one ``document`` per (match, winner) pair, and one for each match with no winner."""
    exploded_df = build_match_summaries(model, materialize_steps).withColumn(
        "next_match_id", explode_outer("winners.next_match_id")
    )
    match_cols = ("tournament_id", "match_id", "bracket_order", "next_match_id")
    return exploded_df.select(*match_cols, document())


def build_winner_edges(model: Model) -> DataFrame:
    """Return each (match, winner) pair with its next match. Matches with no winner appear once."""
    matches = select_entities(model, "match", "round")
    winners = results(model).filter("is_winner")
    edges = winners.selectExpr(
        "match_id", "participant_id AS winner_id", "next_match_id"
    )
    # Use an anti join plus an inner join: Spark can't split the skewed inner side of an outer join.
    no_winner_df = anti_join(matches, winners, ["match_id"])
    return union_all(no_winner_df, lookup(edges, matches, ["match_id"], "inner"))


def trace_bracket_paths(model: Model) -> DataFrame:
    """Traverse winner edges from every match to the terminal match of its bracket.

    A match has a successor only if its winners agree on one next match, and that match exists.
    """
    matches = select_entities(model, "match", "round")
    successors = (
        model["participant_match"]
        .filter("is_winner")
        .groupBy("match_id")
        .agg(
            F.min("next_match_id").alias("successor"),
            F.max("next_match_id").alias("other"),
        )
        .filter("successor = other")
    )
    edges = lookup(
        matches, semi_join(successors, matches, {"successor": "match_id"}), ["match_id"]
    )
    paths = follow_chains(edges.selectExpr("match_id AS node", "successor"))
    return lookup(paths, matches, {"end": "match_id"}).selectExpr(
        "node AS match_id",
        "end AS end_match_id",
        "round AS end_round",
        "int(hops) AS hops",
        "loops",
    )


def flatten_model(model: Model) -> DataFrame:
    """Denormalize the model to one wide row per match with exactly one winner and one loser."""
    entries = lookup(
        entrants(model, "school_id", "weight_class", "seed"),
        select_entities(model, "school", "name AS school"),
        ["school_id"],
    )
    side_fields = ("first", "last", "school", "seed", "score")
    side_struct = (
        "struct(first_name AS first, last_name AS last, school, seed, score, "
        "weight_class, result_type, fall_time)"
    )
    pivoted_df = (
        lookup(
            results(model).dropna(subset=["match_id", "is_winner"]),
            entries,
            ["participant_id"],
        )
        .groupBy("match_id")
        .agg(
            expr(f"first({side_struct}) FILTER (WHERE is_winner) AS w"),
            expr(f"first({side_struct}) FILTER (WHERE NOT is_winner) AS l"),
            expr(
                "count_if(is_winner) = 1 AND count_if(NOT is_winner) = 1 AS two_sided"
            ),
        )
        .filter("two_sided")
    )
    matches = lookup(
        select_entities(model, "match", "round", "tournament_id"),
        select_entities(model, "tournament", "name AS tournament_name", "year"),
        ["tournament_id"],
    )
    return pivoted_df.join(matches, "match_id").selectExpr(
        "match_id",
        "tournament_name",
        "year",
        "w.weight_class",
        "round",
        *(
            f"{prefix}.{name} AS {prefix}_{name}"
            for prefix in "wl"
            for name in side_fields
        ),
        "w.result_type",
        "w.fall_time",
    )
