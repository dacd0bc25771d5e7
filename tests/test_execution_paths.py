"""Verify query results on code paths used only with large inputs and production settings."""

import pytest

from boutbook.operators import model as model_operators
from boutbook.queries import analytics, model, participants, runs
from boutbook.queries.catalog import load_equivalent_sql
from boutbook.scale import ordering
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query", [model.model_match, model.next_match, analytics.win_streaks]
)
def test_skewed_window_path_matches_equivalent_sql(
    spark, odd_dir, configure, monkeypatch, query
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for module in (ordering, model_operators):
        monkeypatch.setattr(module, "has_hot_group", lambda df, keys: True)
    assert_same_rows(
        query(spark, odd_dir), run_sql(odd_dir, load_equivalent_sql(query))
    )
