"""Learn which name variants refer to the same wrestler, using wrestler ids as labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, levenshtein, struct, when

from boutbook.functions.text import remove_punctuation
from boutbook.learning.logistic import fit_probability
from boutbook.operators.participants import appearances
from boutbook.scale.pairs import generate_candidate_pairs
from boutbook.sources.scratch import materialize

RECORD_KEY = ("div", "year", "first", "last")
# A record's most frequent context. Variants of one wrestler's name tend to match on these columns.
CONTEXT_COLUMNS = ("school", "weight", "sex")
# All larger edit distances are treated alike, as indicating a different name.
MAX_EDIT_DISTANCE = 2


def score_name_pairs(matches_df: DataFrame, from_year: int) -> DataFrame:
    """Score the pairs of names that share a division, a year and exactly one name part.

    Pairs before ``from_year`` with both ids known form the training set; all others are returned
    with ``p_same``. The ids are used only as labels, never as features.
    """
    name_part_expr = "stack(2, 'first', first, 'last', last) AS (shared, spelling)"
    records_df = materialize(_build_name_records(matches_df)).selectExpr(
        "*", name_part_expr
    )
    features = _build_pair_features()
    pairs_df = (
        generate_candidate_pairs(
            records_df, ["div", "year", "shared", "spelling"], ["first", "last"]
        )
        .selectExpr(
            "*",
            "id_a = id_b AS same_id",
            *(
                f"if(shared = 'last', first_{side}, last_{side}) AS other_{side}"
                for side in "ab"
            ),
        )
        .withColumn("edits", levenshtein("other_a", "other_b", MAX_EDIT_DISTANCE))
        .withColumns(features)
    )
    is_training = (col("year") < from_year) & col("same_id").isNotNull()
    # Materialize so the join runs once. Training rows omit the names and take only a few bits each.
    pair_key = when(
        ~is_training, struct("div", "year", "first_a", "last_a", "first_b", "last_b")
    )
    pairs_df = materialize(
        pairs_df.select(pair_key.alias("pair"), "same_id", *features)
    )
    probability = fit_probability(
        pairs_df.filter("pair IS NULL"), list(features), "same_id"
    )
    return pairs_df.filter("pair IS NOT NULL").select(
        "pair.*", "same_id", probability.alias("p_same")
    )


def _build_name_records(matches_df: DataFrame) -> DataFrame:
    return (
        appearances(matches_df)
        .filter("year IS NOT NULL AND '' NOT IN (div, first, last)")
        .groupBy(*RECORD_KEY, *CONTEXT_COLUMNS)
        .agg(
            count("*").alias("sightings"),
            F.min("wrestler_id").alias("low_id"),
            F.max("wrestler_id").alias("high_id"),
        )
        .groupBy(*RECORD_KEY)
        .agg(
            expr("if(min(low_id) = max(high_id), min(low_id), NULL) AS id"),
            F.sum("sightings").alias("sightings"),
            F.max(struct("sightings", *CONTEXT_COLUMNS)).alias("usual"),
        )
        .select(
            *RECORD_KEY,
            "id",
            "sightings",
            *(f"usual.{name}" for name in CONTEXT_COLUMNS),
        )
    )


def _build_pair_features() -> dict[str, Column]:
    """Build boolean pair features. ``other_a`` and ``other_b`` are the name parts that differ."""
    a, b = col("other_a"), col("other_b")
    return {
        "shares_last": col("shared") == "last",
        "one_edit": col("edits") == 1,
        "two_edits": col("edits") == 2,
        "shortened": a.startswith(b) | b.startswith(a),
        "same_start": expr("left(other_a, 3) = left(other_b, 3)"),
        "same_letters": remove_punctuation(a) == remove_punctuation(b),
        "one_off": least("sightings_a", "sightings_b") == 1,
        **{
            f"same_{name}": expr(f"({name}_a = {name}_b) IS TRUE")
            for name in CONTEXT_COLUMNS
        },
    }
