"""Find results and links in the model that would make a bracket render incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, struct

from boutbook.operators.brackets import select_entities, results
from boutbook.scale.joins import with_key_exists_flag, lookup
from boutbook.schemas import Model


def find_malformed_matches(model: Model) -> DataFrame:
    """Return matches without exactly two sides and one winner, each with its first failed check."""
    aggregations = {
        "result_rows": count("*"),
        "participants": count_distinct("participant_id"),
        "winners": count_if("is_winner"),
    }
    counts = (
        results(model)
        .groupBy("match_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    problem = F.expr("""CASE WHEN result_rows = 0 THEN 'no_results'
                WHEN winners = 0 THEN 'no_winner'
                WHEN winners > 1 THEN 'many_winners'
                WHEN result_rows <> 2 OR participants <> 2 THEN 'not_two_sides' END""")
    return (
        select_entities(model, "match")
        .join(counts, "match_id", "left")
        .fillna(0, list(aggregations))
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )


def find_broken_links(model: Model) -> DataFrame:
    """Return invalid next-match links, each with its first failed check."""
    link_columns = ("match_id", "participant_id", "next_match_id")
    result_rows = model["participant_match"]
    matches = select_entities(model, "match", "tournament_id", "round_order")
    position = struct("tournament_id", "round_order")

    links = (
        result_rows.filter("next_match_id IS NOT NULL").select(*link_columns).distinct()
    )
    links = lookup(
        links, matches.select("match_id", position.alias("here")), ["match_id"], "inner"
    )
    next_match_key = {"next_match_id": "match_id"}
    links = lookup(
        links, matches.select("match_id", position.alias("there")), next_match_key
    )
    links = with_key_exists_flag(
        links,
        result_rows,
        next_match_key | {"participant_id": "participant_id"},
        "arrives",
    )
    problem = F.expr(
        """CASE WHEN there IS NULL THEN 'missing_match'
                WHEN next_match_id = match_id THEN 'self'
                WHEN there.tournament_id <> here.tournament_id THEN 'other_tournament'
                WHEN there.round_order <= here.round_order THEN 'not_later'
                WHEN participant_id IS NOT NULL AND NOT arrives THEN 'participant_absent' END"""
    )
    return links.select(*link_columns, problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )
