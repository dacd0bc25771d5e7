import random
from collections import defaultdict

import numpy as np
import pytest

from boutbook.analytics import strengths
from boutbook.analytics.strengths import fit_strengths
from boutbook.queries import analytics
from boutbook.sources.scratch import materialize, materialize_measured
from tests.support.compare import select, collect_sorted_tuples
from tests.support.rows import bout, create_cleaned_sheet
from tests.test_large_tables import count_shuffled_rows

BOUTS_SQL = """SELECT DISTINCT match_id, w_wrestler_id, l_wrestler_id {} FROM normalized
    WHERE match_id IS NOT NULL AND w_wrestler_id <> l_wrestler_id"""


def assert_optimal(strengths_df, bouts):
    """Assert that the fitted strengths are within 1% of a full-Hessian Newton's method solution."""
    ids = sorted({wrestler for pair in bouts for wrestler in pair})
    design = np.zeros((len(bouts), len(ids)))
    for row, (winner, loser) in enumerate(bouts):
        design[row, [ids.index(winner), ids.index(loser)]] = 1, -1
    x = np.zeros(len(ids))
    for _ in range(30):
        upset_prob = 1 / (1 + np.exp(design @ x))
        hessian = np.eye(len(ids)) + design.T * (upset_prob * (1 - upset_prob)) @ design
        x -= np.linalg.solve(hessian, x - design.T @ upset_prob)

    actual = collect_sorted_tuples(strengths_df)
    assert [row[:3] for row in actual] == list(
        zip(ids, (design > 0).sum(0), (design < 0).sum(0))
    )
    assert [row[3] for row in actual] == pytest.approx(np.exp(x), rel=0.01)


def test_strengths_are_within_one_percent_of_optimum(spark, odd_dir):
    bouts = [pair for _, *pair in select(odd_dir, BOUTS_SQL.format(""))]
    assert_optimal(analytics.wrestler_strengths(spark, odd_dir), bouts)


def test_strengths_converge_with_undefeated_wrestler_repeated_pairs_and_disconnected_groups(
    spark,
):
    rng = random.Random(5)
    bouts = (
        [(0, rng.randrange(1, 30)) for _ in range(300)]
        + [(1, 2)] * 200
        + [(2, 1)] * 100
    )
    bouts += [rng.sample(range(1, 30), 2) for _ in range(200)]
    bouts += [(n, n + 1) for n in range(50, 70)]
    rows = (
        bout(n, w_wrestler_id=w + 0.5, l_wrestler_id=l + 0.5)
        for n, (w, l) in enumerate(bouts)
    )
    assert_optimal(
        fit_strengths(create_cleaned_sheet(spark, *rows)),
        [(w + 0.5, l + 0.5) for w, l in bouts],
    )


def test_iteration_shuffles_only_messages_between_bounded_blocks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_counts, block_sizes = [], []

    def materialize_measured_spy(df, **metrics):
        if "loss" in metrics and len(shuffle_counts) < 4:
            shuffle_counts.append(count_shuffled_rows(df))
        return materialize_measured(df, **metrics)

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "winners" in materialized_df.columns:
            block_sizes.extend(
                len(block.winners) for block in materialized_df.collect()
            )
        return materialized_df

    monkeypatch.setattr(strengths, "materialize_measured", materialize_measured_spy)
    monkeypatch.setattr(strengths, "materialize", materialize_spy)
    monkeypatch.setattr(strengths, "BLOCK_PAIRS", 100, raising=False)
    bouts = [(0.0, n + 1.0) for n in range(200)] + [(n + 1.0, 0.0) for n in range(190)]
    rows = (bout(n, w_wrestler_id=w, l_wrestler_id=l) for n, (w, l) in enumerate(bouts))
    initial_cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    assert_optimal(fit_strengths(create_cleaned_sheet(spark, *rows)), bouts)
    # Each of the 4 wrestler blocks exchanges one message per direction with each of the 4 pair blocks.
    assert max(shuffle_counts) <= 2 * 4 * 4
    assert sum(block_sizes) == 390 and max(block_sizes) < 150
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdd_ids


def test_strengths_are_empty_without_valid_bouts(spark):
    strengths_df = fit_strengths(
        create_cleaned_sheet(spark, bout(1, w_wrestler_id=5.0, l_wrestler_id=5.0))
    )
    assert strengths_df.columns == ["wrestler_id", "wins", "losses", "strength"]
    assert strengths_df.isEmpty()


def test_elo_ratings_match_sequential_reference_implementation(spark, odd_dir):
    bouts_by_year = defaultdict(lambda: defaultdict(list))
    for _, winner, loser, year in select(
        odd_dir, BOUTS_SQL.format(", year") + " AND year IS NOT NULL"
    ):
        bouts_by_year[year][winner].append((loser, 1))
        bouts_by_year[year][loser].append((winner, 0))
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for year in sorted(bouts_by_year):
        prev_ratings = ratings.copy()
        for wrestler, bouts in bouts_by_year[year].items():
            wins = sum(won for _, won in bouts)
            expected_wins = sum(
                1
                / (1 + 10 ** ((prev_ratings[opponent] - prev_ratings[wrestler]) / 400))
                for opponent, _ in bouts
            )
            ratings[wrestler] = prev_ratings[wrestler] + 32 * (wins - expected_wins)
            expected.append(
                (
                    wrestler,
                    year,
                    len(bouts),
                    wins,
                    prev_ratings[wrestler],
                    ratings[wrestler],
                )
            )

    actual = collect_sorted_tuples(analytics.season_elo_ratings(spark, odd_dir))
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)), abs=1e-8)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_fall_time_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT sex, weight, list(60 * min + sec) FROM cleaned
        WHERE type = 'fall' AND min IN range(60) AND sec IN range(60) GROUP BY ALL ORDER BY ALL"""
    estimates = collect_sorted_tuples(
        analytics.approx_fall_time_quantiles(spark, data_dir)
    )
    for estimate, (sex, weight, times) in zip(
        estimates, select(data_dir, sql), strict=True
    ):
        assert estimate[:3] == (sex, weight, len(times))
        for quantile, value in zip((0.1, 0.5, 0.9), estimate[3:]):
            ranks = (
                rank for rank, time in enumerate(sorted(times), 1) if time == value
            )
            assert any(
                abs(rank - quantile * len(times)) <= 0.005 * len(times) + 1
                for rank in ranks
            )
