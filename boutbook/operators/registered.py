"""Match the sheet's wrestlers to the persons already registered in the app."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    lit,
    struct,
    transform,
    xxhash64,
)

from boutbook.functions.text import clean_text, one_edit_keys
from boutbook.operators.brackets import select_entities, entrants
from boutbook.operators.participants import appearances
from boutbook.scale.joins import anti_join, lookup
from boutbook.scale.sieve import selective_semi_join, lookup_few
from boutbook.schemas import Model
from boutbook.session import spares_disk
from boutbook.sources.scratch import materialize, materialize_all

TEAM_KEY = ("school", "year")
WRESTLER_KEY = ("first", "last", *TEAM_KEY)


@spares_disk
def registered_persons(sheet: DataFrame, model: Model) -> DataFrame:
    """Return each fully named entry of a cleaned sheet with its best-matching registered person.

    A candidate must have been at the entry's school within one year of the entry. ``fit`` is
    ``exact`` for equal names; ``near`` if one name is equal and the other has edit distance 1, or
    the last names are equal and one first name is a prefix of the other; otherwise ``none``.
    ``person_id`` is set only if exactly one candidate has the best fit.
    """
    entries = (
        appearances(sheet).select("first", "last", "school", "weight", "year").dropna()
    )
    entries = entries.filter("'' NOT IN (first, last, school, weight)").distinct()
    entries, enrolments = materialize_all(
        {"entries": entries, "known": _get_enrolments(model)}
    ).values()

    # Blocking keys multiply rows, so generate them only where a near match could still be the best.
    unmatched = materialize(
        _filter_by_shared_name(entries.select(*WRESTLER_KEY), enrolments)
    )
    exact_matches = materialize(lookup(unmatched, enrolments, WRESTLER_KEY, "inner"))
    unmatched = materialize(anti_join(unmatched, exact_matches, WRESTLER_KEY))
    person = struct("first", "last", "person_id").alias("p")
    candidates = _filter_by_shared_name(enrolments, unmatched).select(
        *TEAM_KEY, person, _blocking_keys()
    )
    candidate_pairs = lookup(
        unmatched.select("*", _blocking_keys()),
        candidates,
        [*TEAM_KEY, "signature"],
        "inner",
    )
    similar_first_name = (
        "levenshtein(first, p.first, 1) = 1 OR startswith(first, p.first)"
        " OR startswith(p.first, first)"
    )
    fit = f"""CASE WHEN first = p.first AND levenshtein(last, p.last, 1) = 1 THEN 'near'
                   WHEN last = p.last AND ({similar_first_name}) THEN 'near' END AS fit"""
    best_matches = (
        candidate_pairs.selectExpr(*WRESTLER_KEY, "p.person_id", fit)
        .filter("fit IS NOT NULL")
        .union(exact_matches.selectExpr(*WRESTLER_KEY, "person_id", "'exact'"))
        .distinct()
        .groupBy(*WRESTLER_KEY, "fit")
        .agg(count("*").alias("candidates"), F.min("person_id").alias("person_id"))
        .groupBy(*WRESTLER_KEY)
        .agg(expr("min(struct(fit, candidates, person_id)) AS best"))
    )
    return lookup_few(entries, materialize(best_matches), WRESTLER_KEY).selectExpr(
        *entries.columns,
        "coalesce(best.fit, 'none') AS fit",
        "zeroifnull(best.candidates) AS candidates",
        "if(best.candidates = 1, best.person_id, NULL) AS person_id",
    )


def _filter_by_shared_name(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows that share a team and a first or last name with a row in ``other``."""
    by_first, by_last = (
        selective_semi_join(df, other, (*TEAM_KEY, column))
        for column in ("first", "last")
    )
    return by_first.union(by_last).distinct()


def _get_enrolments(model: Model) -> DataFrame:
    """Return each fully named person's schools and years, extended by one year in each direction."""
    schools = select_entities(model, "school", "name")
    enrolments = lookup(
        entrants(model, "school_id", "year"), schools, ["school_id"], "inner"
    )
    cleaned = enrolments.select(
        clean_text("first_name").alias("first"),
        clean_text("last_name").alias("last"),
        clean_text("name").alias("school"),
        expr("explode(sequence(year - 1L, year + 1L)) AS year"),
        "person_id",
    )
    return cleaned.filter("'' NOT IN (first, last, school)").distinct()


def _blocking_keys() -> Column:
    """Generate keys so that matching names share at least one. Each uses both names to avoid skew."""
    first, last = col("first"), col("last")
    keys = concat(
        transform(one_edit_keys(last), lambda key: xxhash64(first, key)),
        transform(one_edit_keys(first), lambda key: xxhash64(key, last)),
        array(xxhash64(last, left(first, lit(1)))),
    )
    return explode(keys).alias("signature")
