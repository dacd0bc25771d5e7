"""Predict bout winners from seeding and prior-season records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, log, log1p, struct, zeroifnull

from boutbook.learning.logistic import fit_probability
from boutbook.operators.matches import filter_identified_bouts
from boutbook.scale.joins import lookup
from boutbook.sources.scratch import materialize

# Pre-bout feature templates for side {0}. The model input is side a's value minus side b's.
SIDE_FEATURES = {
    "seeded": "int(seed_{0} IS NOT NULL)",
    "seed_depth": "ln(coalesce(seed_{0}, 1))",
    "wrestler_form": "coalesce(wrestler_past_{0}.form, 0)",
    "experience": "coalesce(wrestler_past_{0}.experience, 0)",
    "school_form": "coalesce(school_past_{0}.form, 0)",
}
# Pseudocounts added to both wins and losses to smooth records with few bouts.
PRIOR_BOUTS = {"wrestler": 2, "school": 20}


def predict_win_probabilities(matches_df: DataFrame, from_year: int) -> DataFrame:
    """Train on bouts before ``from_year`` and predict ``p_a`` for bouts from that year onwards.

    To avoid label leakage, side a is the wrestler with the smaller id, and win-loss records
    include only the years before each bout.
    """
    bouts_df = materialize(_order_sides_by_id(matches_df))
    features_df = bouts_df
    for entity in PRIOR_BOUTS:
        history_df = _compute_prior_records(bouts_df, entity)
        for side in "ab":
            side_history_df = history_df.withColumnRenamed(
                "past", f"{entity}_past_{side}"
            )
            features_df = lookup(
                features_df,
                side_history_df,
                {f"{entity}_{side}": "holder", "year": "year"},
            )
    features_df = features_df.withColumns(
        {
            name: expr(f"{template.format('a')} - {template.format('b')}")
            for name, template in SIDE_FEATURES.items()
        }
    )
    bout_columns = ("match_id", "year", "wrestler_a", "wrestler_b", "a_won")
    features_df = materialize(features_df.select(*bout_columns, *SIDE_FEATURES))
    is_training = col("year") < from_year
    train_df = features_df.filter(is_training)
    probability = fit_probability(
        train_df, list(SIDE_FEATURES), "a_won", intercept=False
    )
    return features_df.filter(~is_training).select(
        *bout_columns, probability.alias("p_a")
    )


def _order_sides_by_id(matches_df: DataFrame) -> DataFrame:
    """Return deduplicated bouts with sides ordered by wrestler id instead of by outcome."""
    side_exprs = []
    for side, won_expr in (("a", "a_won"), ("b", "NOT a_won")):
        side_exprs += [
            f"if({won_expr}, w_wrestler_id, l_wrestler_id) AS wrestler_{side}",
            f"if({won_expr}, w_seed, l_seed) AS seed_{side}",
            f"if({won_expr}, w_school, l_school) AS school_{side}",
        ]
    return (
        filter_identified_bouts(matches_df, "year")
        .withColumn("a_won", expr("w_wrestler_id < l_wrestler_id"))
        .selectExpr("match_id", "year", "a_won", *side_exprs)
        .groupBy("match_id", "year", "wrestler_a", "wrestler_b")
        .agg(
            expr("array_distinct(array(min(a_won), max(a_won))) AS outcomes"),
            *(
                expr(f"min(seed_{s}) FILTER (WHERE seed_{s} >= 1) AS seed_{s}")
                for s in "ab"
            ),
            *(expr(f"min(school_{s}) AS school_{s}") for s in "ab"),
        )
        .withColumn("a_won", explode("outcomes"))
        .drop("outcomes")
    )


def _compute_prior_records(bouts_df: DataFrame, entity: str) -> DataFrame:
    """Compute form and experience over all prior years, per wrestler or school and year."""
    unpivot_expr = (
        f"stack(2, {entity}_a, a_won, {entity}_b, NOT a_won) AS (holder, won)"
    )
    # Bouts are aggregated first, so each window partition holds only one row per year.
    entity_window = Window.partitionBy("holder").orderBy("year")
    prior_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    wins, losses = (
        zeroifnull(F.sum(name).over(prior_window)) for name in ("wins", "losses")
    )
    pseudocount = PRIOR_BOUTS[entity]
    prior_stats = struct(
        log((wins + pseudocount) / (losses + pseudocount)).alias("form"),
        log1p(wins + losses).alias("experience"),
    )
    return (
        bouts_df.selectExpr(unpivot_expr, "year")
        .filter("holder IS NOT NULL")
        .groupBy("holder", "year")
        .agg(expr("count_if(won) AS wins"), expr("count_if(NOT won) AS losses"))
        .select("holder", "year", prior_stats.alias("past"))
    )
