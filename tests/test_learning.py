"""Evaluate each model on held-out rows or labels."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from boutbook.learning.result_types import RESULT_TYPES, predict_types
from boutbook.learning.styles import STYLES, cluster_wrestler_styles
from boutbook.learning.winners import predict_win_probabilities
from boutbook.queries import learning
from boutbook.queries.inputs import Inputs
from tests.support.compare import assert_same_rows, select, collect_sorted_tuples
from tests.support.rows import bout, create_cleaned_sheet


def test_winner_model_holdout_log_loss_beats_random_baseline(spark, medium_dir):
    bouts = learning.predict_match_winner(spark, medium_dir).toPandas()
    assert len(bouts) > 1000
    assert -np.log(np.where(bouts.a_won, bouts.p_a, 1 - bouts.p_a)).mean() < 0.63


def test_every_holdout_bout_is_scored_without_label_leakage(spark, odd_dir):
    sheet_df = Inputs(spark, odd_dir).cleaned()
    opposite_prefix = {"w_": "l_", "l_": "w_"}
    last_year_df = sheet_df.where("year = 2021")
    swapped_df = last_year_df.toDF(
        *(
            opposite_prefix.get(name[:2], name[:2]) + name[2:]
            for name in sheet_df.columns
        )
    )
    predictions, swapped_predictions = (
        collect_sorted_tuples(
            predict_win_probabilities(
                sheet_df.where("year < 2021").unionByName(df), 2019
            )
        )
        for df in (last_year_df, swapped_df)
    )

    sql = """SELECT DISTINCT match_id, year, least(w_wrestler_id, l_wrestler_id),
        greatest(w_wrestler_id, l_wrestler_id), w_wrestler_id < l_wrestler_id FROM normalized
        WHERE match_id IS NOT NULL AND year >= 2019 AND w_wrestler_id <> l_wrestler_id
        ORDER BY ALL"""
    assert [row[:5] for row in predictions] == select(odd_dir, sql)
    probabilities = {row[:4]: row[5] for row in predictions}
    assert all(0 < probability < 1 for probability in probabilities.values())
    assert {row[:4]: row[5] for row in swapped_predictions} == pytest.approx(
        probabilities
    )


def test_result_type_imputation_is_accurate_on_holdout(spark, medium_dir):
    labeled = (
        learning.impute_result_type(spark, medium_dir)
        .toPandas()
        .dropna(subset="known_type")
    )
    assert len(labeled) > 500
    assert (labeled.known_type == labeled.predicted_type).mean() > 0.98


def test_every_non_training_row_gets_result_type_without_label_leakage(spark, odd_dir):
    sheet_df = Inputs(spark, odd_dir).cleaned()
    predictions_df = predict_types(sheet_df, 2019)
    masked_predictions_df = predict_types(
        sheet_df.withColumn("type", expr("if(year < 2019, type, 'dq')")), 2019
    )

    sql = f"""SELECT match_id, year, if(type IN {RESULT_TYPES}, type, NULL) AS known FROM cleaned
        WHERE known IS NULL OR year IS NULL OR year >= 2019 ORDER BY ALL"""
    assert collect_sorted_tuples(predictions_df.drop("predicted_type")) == select(
        odd_dir, sql
    )
    assert {
        result_type
        for (result_type,) in collect_sorted_tuples(predictions_df, "predicted_type")
    } <= set(RESULT_TYPES)
    assert_same_rows(
        masked_predictions_df.drop("known_type"), predictions_df.drop("known_type")
    )


def test_same_id_pairs_score_higher_than_different_id_pairs(spark, medium_dir):
    pairs = learning.learn_same_wrestler(spark, medium_dir).dropna().toPandas()
    positive_scores, negative_scores = (
        pairs.p_same[pairs.same_id == label].to_numpy() for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 10
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.97


def test_every_non_training_name_pair_is_scored(spark, odd_dir):
    sql = """WITH records AS (
            SELECT div, year, first, last,
                if(count(DISTINCT wrestler_id) = 1, min(wrestler_id), NULL) AS id
            FROM sides WHERE '' NOT IN (div, first, last) GROUP BY div, year, first, last)
        SELECT div, year, a.first, a.last, b.first, b.last, a.id = b.id AS same_id
        FROM records a JOIN records b USING (div, year)
        WHERE (a.first = b.first) <> (a.last = b.last) AND (a.first, a.last) < (b.first, b.last)
            AND (year >= 2019 OR same_id IS NULL) ORDER BY ALL"""
    scored_pairs = collect_sorted_tuples(learning.learn_same_wrestler(spark, odd_dir))
    assert [row[:-1] for row in scored_pairs] == select(odd_dir, sql)
    assert all(0 <= row[-1] <= 1 for row in scored_pairs)


def test_three_style_clusters_explain_most_variance(spark, medium_dir):
    clusters_df = learning.wrestler_style_clusters(spark, medium_dir)
    sql = """SELECT w_wrestler_id, count(*) AS wins, avg((type = 'fall')::INT),
            avg((type IN ('maj', 'tech'))::INT), avg((type = 'dec')::INT)
        FROM (SELECT DISTINCT match_id, w_wrestler_id, type FROM normalized)
        WHERE match_id + w_wrestler_id IS NOT NULL AND type IN ('dec', 'maj', 'tech', 'fall')
        GROUP BY w_wrestler_id HAVING wins >= 5 ORDER BY ALL"""
    expected_profiles = np.array(select(medium_dir, sql))
    assert np.array(
        collect_sorted_tuples(clusters_df.drop("cluster_id"))
    ) == pytest.approx(expected_profiles)

    wrestlers = clusters_df.toPandas()
    shares = wrestlers[list(STYLES)]
    squared_residuals = (
        shares - shares.groupby(wrestlers.cluster_id).transform("mean")
    ) ** 2
    assert (
        squared_residuals.sum().sum()
        <= 0.4 * ((shares - shares.mean()) ** 2).sum().sum()
    )
    assert wrestlers.groupby("cluster_id").fall_share.mean().is_monotonic_decreasing
    assert set(wrestlers.cluster_id) == {0, 1, 2}


def test_styles_count_only_distinct_valid_wins_and_cluster_equal_shares_together(spark):
    win_type_by_wrestler = {
        1.0: "FALL",
        2.0: " fall",
        3.0: "Tech",
        4.0: "DEC",
        5.0: "DQ",
        float("nan"): "DEC",
    }
    wins = [
        bout(match_id, w_wrestler_id=wrestler_id, type=win_type)
        for wrestler_id, win_type in win_type_by_wrestler.items()
        for match_id in (1, 2, 3, 4, 5, 5, None)
    ]
    clusters_df = cluster_wrestler_styles(
        create_cleaned_sheet(spark, *wins, bout(1, w_wrestler_id=6.0))
    )
    assignments = collect_sorted_tuples(
        clusters_df, "wrestler_id", "wins", "cluster_id"
    )
    assert assignments == [(1.0, 5, 0), (2.0, 5, 0), (3.0, 5, 1), (4.0, 5, 2)]


# Synthetic records grouped by person: (name and school, year, division, wrestler ID[, weight]).
SYNTHETIC_CASES = {
    "nickname, misspelling, missing id, then a transfer under a new id": [
        ("Christopher Quill North", 2000, "d1", 1.0),
        ("Christopher Quill North", 2000, "d1", 1.0),
        ("Chris Quill North", 2000, "d1", None),
        ("Christopher Quil North", 2001, "d1", None),
        ("Christopher Quill South", 2002, "d1", 2.0),
    ],
    "a busier namesake of another time": [("Christopher Quill East", 2020, "d1", 3.0)]
    * 9,
    "an accent that a short name lacks": [
        ("Rávemund Oak North", 2000, "d1", 5.0),
        ("Rave Oak North", 2000, "d1", None),
    ],
    "a name that starts like a teammate's": [("Martin Quill North", 2000, "d1", None)],
    "one of two who share a short name": [("Alexander Pine North", 2000, "d1", 9.0)],
    "the other one of them": [("Alexis Pine North", 2000, "d1", 10.0)],
    "that short name, which could be either": [("Alex Pine North", 2000, "d1", None)],
    "one of two namesakes in a season": [
        ("Lou Marsh North", 2000, "d1", 7.0),
        ("Lou Marsh North", 2001, "d1", 7.0),
    ],
    "the other one at another school and weight": [
        ("Lou Marsh South", 2000, "d1", 8.0, "197")
    ],
    "a brother under the id of the first": [("Norbert Quill East", 2001, "d1", 1.0)],
    "a stranger under the first one's id": [("Dee Fox West", 2000, "d1", 1.0)],
    "a teammate with the same surname": [("Martha Quill North", 2000, "d1", 4.0)],
}


def make_walkover_bout(winner, year, div, wrestler_id, weight="125"):
    null_loser_name = {"l_first": None, "l_last": None}
    return bout(
        1,
        winner,
        year=year,
        div=div,
        wt=weight,
        w_wrestler_id=wrestler_id,
        **null_loser_name,
    )
