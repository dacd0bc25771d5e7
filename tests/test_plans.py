"""Check that physical plans scale to large inputs."""

import re

import pytest

from boutbook.operators.participants import (
    with_keyed_participant_ids,
    link_variants,
    observed_participants,
)
from boutbook.quality.sheet import with_validation_errors
from boutbook.queries import analytics, brackets, model, participants, quality, sheet
from boutbook.queries.inputs import Inputs
from boutbook.sources.scratch import materialize
from tests.support.compare import get_physical_plan


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        sheet.apply_corrections,
        participants.link_corrected_sheet,
        participants.backfill_wrestler_ids,
        model.model_match,
        model.next_match,
        brackets.model_to_sheet,
        quality.corrections_audit,
        quality.check_bracket_links,
        analytics.career_records,
        analytics.school_standings,
    ],
)
def test_plan_has_no_broadcast_cross_join_python_udf_or_single_partition(
    spark, odd_dir, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.findall("Broadcast|Cartesian|Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "query, scans, shuffles",
    [
        (sheet.clean_matches, 1, 0),
        (participants.participant_ids, 1, 1),
        (model.model_participant, 1, 1),
        (model.model_participant_match, 1, 1),
    ],
)
def test_plan_has_no_redundant_scans_or_shuffles(
    spark, odd_dir, query, scans, shuffles
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)


def test_keyed_participant_ids_require_no_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(
        with_keyed_participant_ids(Inputs(spark, odd_dir).named())
    )


def test_link_variants_does_not_shuffle_sheet_with_few_conflicts(
    spark, medium_dir, configure
):
    sheet_df = Inputs(spark, medium_dir).named()
    observed_df = materialize(observed_participants(sheet_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert "hashpartitioning" not in get_physical_plan(
        link_variants(sheet_df, observed_df)
    )


def test_distinct_values_are_counted_only_for_conflicting_participants(spark, odd_dir):
    plan = get_physical_plan(quality.participant_conflicts(spark, odd_dir))
    assert plan.index("Expand") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "query, columns",
    [
        (model.model_school, ["w_school", "l_school"]),
        (model.model_tournament, ["sex", "div", "year"]),
        (
            analytics.head_to_head,
            ["match_id", "year", "w_wrestler_id", "l_wrestler_id"],
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, odd_dir, query, columns):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(query(spark, odd_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns


def test_fastest_falls_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(analytics.fastest_falls(spark, odd_dir)),
    )


def test_codegen_for_widest_projections_stays_below_jit_method_size_limit(
    spark, odd_dir, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            "spark.sql.codegen.factoryMode": "FALLBACK",
            "spark.sql.codegen.wholeStage": "true",
        }
    )
    inputs = Inputs(spark, odd_dir)
    validated_df = with_validation_errors(inputs.raw(), inputs.table("round_orders"))
    for df in (
        with_keyed_participant_ids(inputs.corrected()),
        validated_df.filter("problems <> ''"),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000
