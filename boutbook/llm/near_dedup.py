"""Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

Documents with identical sets are deduplicated first. Chosen-path trees over MinHash sketches then
generate candidate groups, candidate pairs are verified against the full sets, and the connected
components of the verified edges form the clusters. Text is never shuffled, and shingle sets are
shuffled only for candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from boutbook.llm.chosen_path import ChosenPathConfig, find_candidate_groups
from boutbook.llm.confirm import SETS_PER_BLOCK, find_verified_edges
from boutbook.llm.rows import document_key
from boutbook.llm.shingles import shingle_set, sketch
from boutbook.llm.stored_rows import StoredRows
from boutbook.scale.graph import with_connected_component
from boutbook.scale.joins import lookup
from boutbook.sources.scratch import (
    materialize,
    materialize_measured,
    materialize_numbered,
)


def mark_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    join: ChosenPathConfig = ChosenPathConfig(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Flag near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` per document.

    ``component_id`` is the minimum ``doc_id`` in the connected component (nulls last), and exactly
    one row per component is kept. Texts that are null or have no words never match. Other repeated
    rows count as duplicates; rows that share only an id do not. Texts are never truncated, empty
    input returns no rows, and only ``doc_id`` and ``text`` are read.
    """
    stored = StoredRows.of(docs.select("doc_id", "text"))
    return _compute_duplicate_flags(stored, words, join, block_sets).drop("place")


def drop_near_copies(
    docs: DataFrame, words: int = 5, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` keeps, with all of their columns."""
    stored = StoredRows.of(docs)
    return stored.without(
        _compute_duplicate_flags(stored, words, join, SETS_PER_BLOCK).filter("NOT kept")
    )


def _compute_duplicate_flags(
    docs: StoredRows, words: int, join: ChosenPathConfig, block_sets: int
) -> DataFrame:
    sketches = docs.rows.select(*document_key(), docs.place, sketch(words).alias("set"))
    sketches = materialize_numbered(
        sketches.select("doc_id", "text_hash", "place", "set.*"), "row"
    )
    sort_key = expr("struct(doc_id IS NULL, doc_id, text_hash, row, place)")
    sketches = sketches.withColumn("own", sort_key)
    grouped_by_set = sketches.filter("n_shingles > 0").groupBy(
        "set_key", "n_shingles", "sketch"
    )
    distinct_sets, metrics = materialize_measured(
        grouped_by_set.agg(F.min("own").alias("own")).withColumn(
            "member", col("own.row")
        ),
        rows=count("*"),
    )
    groups = lookup(
        find_candidate_groups(distinct_sets, metrics["rows"], join),
        distinct_sets.drop("sketch"),
        ["member"],
    )
    groups = materialize(groups)

    # Recompute shingles only for candidates, to avoid storing or shuffling every document's set.
    shingle_sets = docs.texts_of(
        groups.select("own.place", "member").distinct(), "member"
    )
    shingle_sets = materialize(
        shingle_sets.select("member", shingle_set(words).alias("shingles"))
    )
    edges = find_verified_edges(
        groups.drop("own", "set_key"), shingle_sets, join.min_percent, block_sets
    )

    components = materialize(
        with_connected_component(
            distinct_sets.select("member", "set_key", "own"), "member", edges
        )
    )
    representatives = components.groupBy("component").agg(F.min("own").alias("keeper"))
    representatives = lookup(components, representatives, ["component"]).select(
        "set_key", "keeper"
    )
    marked = lookup(sketches, representatives, ["set_key"])
    return marked.withColumn("keeper", coalesce("keeper", "own")).selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "row = keeper.row AS kept",
        "place",
    )
