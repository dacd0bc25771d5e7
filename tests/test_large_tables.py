"""Test shuffle volume and disk output when no table is small enough to broadcast."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from boutbook.operators.consolidation import FACT_TYPES, consolidate
from boutbook.operators.corrections import prepare_sheet
from boutbook.operators.matches import (
    find_duplicate_ids,
    with_content_hash,
    resolve_duplicate_ids,
)
from boutbook.operators.participants import (
    CROWDED_VARIANTS,
    link_observed,
    link_variants,
    observed_participants,
    side_key,
)
from boutbook.operators.registered import registered_persons
from boutbook.plans.staged_run import PARTICIPANTS, STEPS
from boutbook.quality.corrections import suggest_seeds_and_ids
from boutbook.quality.reconciliation import BOUT_KEY
from boutbook.queries import brackets, model, participants, quality, runs
from boutbook.queries.catalog import load_equivalent_sql
from boutbook.scale import pairs, sieve
from boutbook.scale.joins import lookup
from boutbook.schemas import PARTICIPANT_KEY, SIDES
from boutbook.sources.keyed_table import KeyedTable
from boutbook.sources.scratch import OUTPUT_SETTING, materialize, get_shared_root
from boutbook.streaming.brackets import BracketFeed
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.rows import (
    app_model,
    bout,
    corrections,
    feed,
    create_cleaned_sheet,
    create_raw_sheet,
    update,
)


@pytest.fixture(autouse=True)
def outputs(configure, tmp_path):
    output_dir = tmp_path / "outputs"
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
            OUTPUT_SETTING: str(output_dir),
        }
    )
    return output_dir


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total shuffle records written across its plan."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return total


def list_scratch_files(spark) -> set[Path]:
    return set(Path(get_shared_root(spark)).glob("scratch-*/**/*.parquet"))


def assert_equals_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, load_equivalent_sql(query))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_words", [2, sieve.MAX_WORDS])
def test_prefiltered_lookup_matches_plain_lookup(spark, monkeypatch, how, max_words):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(900).selectExpr(
        "int(nullif(id % 300, 7)) AS a", "-0.0D AS b", "id"
    )
    lookup_df = spark.range(60).selectExpr(
        "nullif(id % 40, 7) AS a", "0.0D AS b", "id AS found"
    )
    for right_df in (lookup_df, lookup_df.filter("found < 0")):
        expected_df = lookup(df, right_df, ["a", "b"], how)
        assert_same_rows(sieve.lookup_few(df, right_df, ["a", "b"], how), expected_df)


def test_only_corrected_rows_are_shuffled(spark):
    sheet_df = create_raw_sheet(spark, *map(bout, range(500)))
    corrected_df = prepare_sheet(
        sheet_df, corrections(spark, (1, 3, "w_school", "east"))
    )
    assert count_shuffled_rows(corrected_df) < 20
    assert collect_sorted_tuples(corrected_df.groupBy("w_school").count()) == [
        ("east", 1),
        ("north", 499),
    ]


def get_compression_codecs(directory: Path) -> set[str]:
    footers = (pq.read_metadata(path) for path in directory.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_result_aggregation_reuses_join_partitioning(spark, odd_dir):
    plan = get_physical_plan(brackets.participants_array(spark, odd_dir))
    assert "Exchange" not in plan[: plan.index("partial_collect_list")]


def test_keyed_table_read_shuffles_only_changed_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.upsert(0, spark.range(1000).selectExpr("id", "'old' AS state"))
    table.upsert(1, spark.range(3).selectExpr("id", "'new' AS state"))
    assert count_shuffled_rows(table.read()) < 50
    assert collect_sorted_tuples(table.read().groupBy("state").count()) == [
        ("new", 3),
        ("old", 997),
    ]


def create_sheet_with_one_conflict(spark):
    rows = (bout(n, f"Ann Lee{n} North", f"Bo Kim{n} South") for n in range(400))
    return create_cleaned_sheet(spark, *rows, bout(400, "Ann Lee0 North", w_seed=2.0))


def test_link_variants_shuffles_only_rows_with_conflicting_keys(spark):
    sheet_df = create_sheet_with_one_conflict(spark)
    linked_df = link_variants(sheet_df, materialize(observed_participants(sheet_df)))
    assert count_shuffled_rows(linked_df) < 50
    assert (
        linked_df.dropna(subset=["w_participant_id", "l_participant_id"]).count() == 403
    )


def test_match_with_one_conflicting_side_is_shuffled_once_before_fanout(spark):
    wins = (bout(n, loser=f"Bo Kim{n} South", w_seed=n % 10 + 0.0) for n in range(100))
    sheet_df = create_cleaned_sheet(spark, *wins)
    linked_df = link_variants(sheet_df, materialize(observed_participants(sheet_df)))
    assert count_shuffled_rows(linked_df) < 200
    assert linked_df.count() == 1000


@pytest.mark.parametrize("seeds", [2, CROWDED_VARIANTS + 1])
def test_link_variants_matches_plain_join_with_conflicts_on_either_or_both_sides(
    spark, seeds
):
    sheet_df = create_cleaned_sheet(
        spark,
        *(
            bout(n, w_first=None, w_seed=n + 0.0, l_seed=n % 2 + 0.0)
            for n in range(seeds)
        ),
        bout(50, loser="Cy Fox East", w_first=None),
        bout(51, "Cy Fox East", "Ann Lee North", l_first=None),
        bout(52, "Cy Fox East", "Di Orr West"),
    )
    observed_df = materialize(observed_participants(sheet_df))
    expected_df = sheet_df
    for side in SIDES:
        ids_df = observed_df.selectExpr(
            *PARTICIPANT_KEY, f"participant_id AS {side}_participant_id"
        )
        expected_df = lookup(expected_df, ids_df, side_key(side))
    linked_df = link_variants(sheet_df, observed_df)
    assert linked_df.columns == expected_df.columns
    assert_same_rows(linked_df, expected_df)


def test_link_observed_limits_shuffle_and_respects_supplied_participants(spark):
    sheet_df = create_sheet_with_one_conflict(spark)
    observed_df = observed_participants(sheet_df)
    assert count_shuffled_rows(link_observed(sheet_df, observed_df)) < 50

    partially_linked_df = link_observed(
        sheet_df, observed_df.filter("name <> 'bo|kim7'")
    )
    assert collect_sorted_tuples(
        partially_linked_df.filter("l_participant_id IS NULL"), "match_id"
    ) == [(7,)]
    custom_ids_df = link_observed(
        sheet_df, observed_df.withColumn("participant_id", observed_df["name"])
    )
    assert custom_ids_df.filter("w_participant_id = w_name").count() == 403


def test_link_corrected_sheet_matches_equivalent_sql(spark, odd_dir):
    assert_equals_sql(spark, odd_dir, participants.link_corrected_sheet)


def test_majority_value_join_does_not_shuffle_consistent_entries(spark):
    other_rows = (bout(n, f"Cy Fox{n} East", f"Di Orr{n} West") for n in range(3, 300))
    seeded_rows = (bout(n, w_seed=seed) for n, seed in enumerate([1.0, 1.0, 4.0]))
    suggestions_df = suggest_seeds_and_ids(
        create_cleaned_sheet(spark, *seeded_rows, *other_rows)
    )
    assert count_shuffled_rows(suggestions_df) < 50
    assert collect_sorted_tuples(
        suggestions_df, "match_id", "column_name", "value"
    ) == [(2, "w_seed", 1.0)]


def test_singleton_signatures_are_shuffled_only_for_counting(spark, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(pairs, "materialize", materialize_spy)
    records_df = spark.range(1000).selectExpr("id", "greatest(id, 1) AS signature")
    assert collect_sorted_tuples(
        pairs.generate_candidate_pairs(records_df, ["signature"], ["id"])
    ) == [(1, 0, 1)]
    assert sum(shuffle_counts) < 1100


def test_teammates_sharing_no_name_with_registered_person_are_not_shuffled(spark):
    app_tables = app_model(
        spark,
        person=[("p", "Ann", "Lee")],
        role=[("r", "p")],
        school=[("s", "North")],
        participant=[("e", "r", "s", 2000)],
    )
    teammate_rows = (bout(n, f"Cy Fox{n} North") for n in range(1, 300))
    result_df = registered_persons(
        create_cleaned_sheet(spark, bout(0, loser="Anna Lee North"), *teammate_rows),
        app_tables,
    )
    assert count_shuffled_rows(result_df) < 50
    assert collect_sorted_tuples(result_df.dropna(), "first", "fit") == [
        ("ann", "exact"),
        ("anna", "near"),
    ]


def test_deduplication_shuffles_only_duplicate_match_ids(spark):
    sheet_df = create_cleaned_sheet(
        spark, *map(bout, range(500)), bout(1), bout(2, w_score=9.0)
    )
    hashed_df = with_content_hash(sheet_df)
    valid_df = resolve_duplicate_ids(
        hashed_df, materialize(find_duplicate_ids(hashed_df))
    )
    assert count_shuffled_rows(valid_df) < 50
    assert collect_sorted_tuples(valid_df, "match_id") == [
        (n,) for n in range(500) if n != 2
    ]


def test_backfill_renders_batch_without_rereading_results(spark, tmp_path, monkeypatch):
    app_tables = app_model(
        spark, match=[("m", "qf")], participant_match=[("m", "e", True)]
    )
    job = BracketFeed(spark, str(tmp_path / "feed"), app_tables)
    monkeypatch.setattr(job._results, "read", None)
    assert collect_sorted_tuples(
        job.backfill([app_tables["participant_match"]]), "match_id"
    ) == [("m",)]


def test_resumed_run_writes_each_snapshot_once(ask, monkeypatch):
    large_outputs = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        original_write(writer, path)
        if pq.read_table(path).num_rows >= 100:
            large_outputs.append(Path(path).name)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    rows = (bout(n, f"Ann Lee{n} North", f"Bo Kim{n} South") for n in range(100))
    assert ask(runs.resume_run, *rows).count() == 100
    assert sorted(large_outputs) == sorted(
        f"{name}_results" for name in (*STEPS, PARTICIPANTS)
    )


def test_link_participants_does_not_shuffle_uncorrected_sheet(ask):
    rows = (bout(n, f"Ann Lee{n} North", f"Bo Kim{n} South") for n in range(300))
    linked_df = ask(participants.link_participants, *rows)
    assert count_shuffled_rows(linked_df) < 20
    assert (
        linked_df.dropna(subset=["w_participant_id", "l_participant_id"]).count() == 300
    )


@pytest.mark.parametrize("sides", [["w", "l"], ["w"]])
def test_sheet_derived_participants_are_detected_without_extra_shuffle(
    spark, monkeypatch, sides
):
    sheet_df = create_sheet_with_one_conflict(spark)
    shuffle_counts = []

    def make_action_spy(action):
        return lambda df: shuffle_counts.append(count_shuffled_rows(df)) or action(df)

    for name in ("first", "isEmpty"):
        monkeypatch.setattr(
            type(sheet_df), name, make_action_spy(getattr(type(sheet_df), name))
        )
    assert (
        link_observed(sheet_df, observed_participants(sheet_df), sides).count() == 403
    )
    # The sheet has 802 variants and 802 participants, so shuffling both would exceed the limit.
    assert 802 <= sum(shuffle_counts) < 900


def test_conflict_resolution_shuffles_only_conflicting_bouts(spark):
    records_df = spark.range(402).selectExpr(
        *(f"string(greatest(id, 2)) AS {name}" for name in BOUT_KEY),
        *(
            f"CAST(int(id = 0) AS {dtype}) AS {name}"
            for name, dtype in FACT_TYPES.items()
        ),
        *("string(id) AS source", "string(NULL) AS reason"),
    )
    bouts_df = consolidate(records_df).bouts
    assert count_shuffled_rows(bouts_df) < 50
    assert collect_sorted_tuples(bouts_df, "fall_time") == [(0,)] * 400


def test_column_profile_scans_by_data_type_and_reads_each_column_once(
    spark, odd_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(quality.sheet_column_profile(spark, odd_dir))
    scans = [
        re.findall(r":(\w+)", schema)
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ]
    assert [set(dtypes) for dtypes in scans] == [
        {"bigint", "int"},
        {"string"},
        {"double"},
    ]
    assert sum(map(len, scans)) == 26
