"""Make one record of each bout from several sources, by a vote on every fact."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_set,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from boutbook.quality.reconciliation import BOUT_KEY, order_sides_by_name
from boutbook.scale.joins import lookup
from boutbook.scale.sieve import lookup_few
from boutbook.sources.scratch import materialize
from boutbook.sources.tables import union_all

# The facts of a bout, and their types.
FACT_TYPES = {
    "winner": "string",
    "type": "string",
    "fall_time": "int",
    "school_a": "string",
    "seed_a": "double",
    "score_a": "double",
    "school_b": "string",
    "seed_b": "double",
    "score_b": "double",
}


class Consolidation(NamedTuple):
    """The master table of ``bouts``, and for ``review`` the values claimed for each tied fact."""

    bouts: DataFrame
    review: DataFrame


def build_source_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Each row of the cleaned ``sources`` as its ``source``, the key of its bout and its facts.

    A row that names no bout has a ``reason``, and its ``cells`` as JSON.
    """
    incomplete = " OR ".join(f"{name} IS NULL" for name in (*BOUT_KEY, "a_won"))
    reason = (
        f"if({incomplete}, 'incomplete_bout', if(name_a = name_b, 'same_name', NULL))"
    )
    stated = {"winner": expr("if(a_won, name_a, name_b)"), "reason": expr(reason)}
    # Adding zero turns -0.0 into 0.0: equal numbers must print alike to count as one value.
    facts = [
        f"CAST({name} AS {kind}){' + 0' * (kind == 'double')} AS {name}"
        for name, kind in FACT_TYPES.items()
    ]
    cells = "if(reason IS NULL, NULL, to_json(cells)) AS cells"
    records = (
        order_sides_by_name(rows, "struct(*) AS cells")
        .withColumns(stated | {"source": lit(source)})
        .selectExpr("source", *BOUT_KEY, *facts, "reason", cells)
        for source, rows in sources.items()
    )
    return union_all(*records)


def consolidate(records: DataFrame) -> Consolidation:
    """Give each fact of each bout in stored :func:`source_records` the value of the most sources.

    A source counts once for each distinct value that it holds. A fact is null if no source has it,
    or if values tie for the lead; ``undecided`` lists the latter. Most bouts are settled by one
    aggregate, and only the facts with several values are put to the vote.
    """
    records = records.filter("reason IS NULL")
    disputed = ", ".join(
        f"if(min({name}) < max({name}), '{name}', NULL)" for name in FACT_TYPES
    )
    bouts = materialize(
        records.groupBy(*BOUT_KEY).agg(
            *(F.min(name).alias(name) for name in FACT_TYPES),
            _listed(collect_set("source")).alias("sources"),
            expr(f"array_compact(array({disputed})) AS disputed"),
        )
    )
    claims = materialize(_count_votes(records, bouts.filter("size(disputed) > 0")))
    # The lead is shared exactly if the least and the greatest value with the most votes differ.
    verdicts = (
        claims.groupBy(*BOUT_KEY, "fact")
        .agg(
            expr("min(struct(-votes, value)).value AS least"),
            expr("max(struct(votes, value)).value AS greatest"),
        )
        .selectExpr(*BOUT_KEY, "fact", "if(least = greatest, least, NULL) AS verdict")
    )
    review = lookup(
        claims, verdicts.filter("verdict IS NULL"), [*BOUT_KEY, "fact"], "left_semi"
    )
    return Consolidation(_with_resolved_facts(bouts, verdicts), review)


def _count_votes(records: DataFrame, contested: DataFrame) -> DataFrame:
    """Each ``value`` of each disputed ``fact`` as text, with its ``sources`` and their number."""
    pairs = ", ".join(f"'{name}', string({name})" for name in FACT_TYPES)
    holders = collect_set("source")
    return (
        lookup_few(records, contested.select(*BOUT_KEY, "disputed"), BOUT_KEY, "inner")
        .selectExpr("*", f"stack({len(FACT_TYPES)}, {pairs}) AS (fact, value)")
        .filter("value IS NOT NULL AND array_contains(disputed, fact)")
        .groupBy(*BOUT_KEY, "fact", "value")
        .agg(size(holders).alias("votes"), _listed(holders).alias("sources"))
    )


def _with_resolved_facts(bouts: DataFrame, verdicts: DataFrame) -> DataFrame:
    by_fact = expr("map_from_entries(collect_list(struct(fact, verdict))) AS voted")
    facts = (
        when(array_contains("disputed", name), col("voted")[name].cast(kind))
        .otherwise(col(name))
        .alias(name)
        for name, kind in FACT_TYPES.items()
    )
    tied = F.filter("disputed", lambda fact: col("voted")[fact].isNull())
    voted = lookup_few(
        bouts, materialize(verdicts.groupBy(*BOUT_KEY).agg(by_fact)), BOUT_KEY
    )
    return voted.select(*BOUT_KEY, *facts, "sources", _listed(tied).alias("undecided"))


def _listed(names: Column) -> Column:
    return array_join(sort_array(names), ",")
