import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from boutbook.operators import participants
from boutbook.plans.linking import write_keyed_tables
from boutbook.quality import participants as checks
from boutbook.queries.participants import approx_participant_counts
from boutbook.sources.scratch import materialize
from tests.support.compare import assert_same_rows, select, collect_sorted_tuples
from tests.support.rows import bout, create_cleaned_sheet


@pytest.fixture(scope="module")
def sheet(spark):
    """Return a sheet where Bo's ID is sometimes null, Cy has two seeds and Dee shares Ann's ID."""
    ann_fields = {"w_seed": 1.0, "w_wrestler_id": 10.0}
    return create_cleaned_sheet(
        spark,
        bout(1, w_first=" Ann ", w_last="LEE", l_wrestler_id=20.0, **ann_fields),
        bout(2, loser="Cy Diaz", l_seed=2.0, l_wrestler_id=30.0, **ann_fields),
        bout(3, winner="Cy Diaz", w_seed=3.0, w_wrestler_id=30.0),
        bout(4, loser="? Orr East", l_first=None, l_wrestler_id=40.0, **ann_fields),
        bout(
            5,
            "Dee Fox West",
            "Eli Roy West",
            w_seed=4.0,
            w_wrestler_id=10.0,
            l_wrestler_id=1.5,
        ),
    )


def test_conflicting_variants_cause_join_fanout(sheet):
    observed_df = participants.observed_participants(sheet)
    linked_df = participants.link_observed(sheet, observed_df)

    assert collect_sorted_tuples(linked_df.groupBy("match_id").count()) == [
        (1, 2),
        (2, 2),
        (3, 4),
        (4, 1),
        (5, 1),
    ]
    linked_ids = {
        participant_id
        for pair in collect_sorted_tuples(
            linked_df, "w_participant_id", "l_participant_id"
        )
        for participant_id in pair
    }
    assert sorted(linked_ids) == [
        participant_id
        for (participant_id,) in collect_sorted_tuples(observed_df, "participant_id")
    ]
    assert len(linked_ids) == 8
    assert collect_sorted_tuples(
        checks.measure_link_fanout(sheet), "match_id", "linked_rows"
    ) == [(1, 2), (2, 2), (3, 4)]


@pytest.mark.parametrize(
    "link", [participants.link_observed, participants.link_variants]
)
def test_key_with_many_variants_is_spread_across_partitions(spark, monkeypatch, link):
    null_name_rows = [
        bout(n, l_first=None, l_wrestler_id=float(n % 300)) for n in range(400)
    ]
    null_name_rows += [bout(400, l_first=None)] * 400
    seeded_rows = [bout(1000 + n, "Cy Diaz West", w_seed=float(n)) for n in range(20)]
    seeded_rows[0] |= {"l_first": None}
    sheet_df = materialize(
        create_cleaned_sheet(
            spark, *null_name_rows, *seeded_rows, bout(2000), bout(2001, l_seed=1.0)
        )
    )
    observed_df = materialize(participants.observed_participants(sheet_df))

    def get_partition_sizes_and_checksum(linked_df):
        row_hash = xxhash64("match_id", "w_participant_id", "l_participant_id").cast(
            "decimal(38)"
        )
        partition_stats = (
            linked_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum(row_hash))
            .collect()
        )
        return [row[1] for row in partition_stats], sum(
            row[2] for row in partition_stats
        )

    sizes, checksum = get_partition_sizes_and_checksum(link(sheet_df, observed_df))
    monkeypatch.setattr(participants, "CROWDED_VARIANTS", 1000)
    baseline_sizes, baseline_checksum = get_partition_sizes_and_checksum(
        link(sheet_df, observed_df)
    )
    assert (sum(sizes), checksum) == (sum(baseline_sizes), baseline_checksum)
    assert sum(sizes) == (800 + 20) * 301 + (19 * 20 + 2) * 2
    assert sum(size > 1000 for size in sizes) >= 7 and max(sizes) < sum(sizes) / 3


def test_keyed_tables_preserve_row_count_and_referential_integrity(sheet, tmp_path):
    tables = write_keyed_tables(sheet, str(tmp_path))
    appearances_df = participants.appearances(tables["matches"]).select(
        "name", "school", "participant_id"
    )

    assert (tables["matches"].count(), tables["participants"].count()) == (5, 6)
    assert_same_rows(
        appearances_df.distinct(), tables["participants"].select(appearances_df.columns)
    )


def test_ids_do_not_depend_on_partitioning(sheet):
    repartitioned_df = sheet.repartition(5, "l_name")
    assert_same_rows(
        *map(participants.observed_participants, (sheet, repartitioned_df))
    )


def test_quality_checks_detect_conflicts_and_shared_ids(sheet):
    assert collect_sorted_tuples(
        checks.find_conflicts(sheet), "name", "seed_values", "id_values"
    ) == [
        ("bo|kim", 1, 2),
        ("cy|diaz", 2, 1),
    ]
    assert collect_sorted_tuples(
        checks.find_shared_ids(sheet), "wrestler_id", "match_id"
    ) == [(10.0, match_id) for match_id in (1, 2, 4, 5)]


def test_missing_wrestler_id_is_filled_when_unambiguous(sheet):
    filled_df = participants.fill_wrestler_ids(sheet)
    missing_id_df = filled_df.filter("match_id = 3")
    assert collect_sorted_tuples(
        missing_id_df, "l_wrestler_id", "l_wrestler_id_filled"
    ) == [(None, 20)]
    assert_same_rows(participants.fill_wrestler_ids(filled_df), filled_df)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_counts_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT grouping(year) = 1, year, count(*) // 2,
        count(DISTINCT (name, school, weight, year)), count(DISTINCT wrestler_id)
        FROM sides GROUP BY ROLLUP (year) ORDER BY ALL"""
    estimates = collect_sorted_tuples(approx_participant_counts(spark, data_dir))
    for estimate, exact in zip(estimates, select(data_dir, sql), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03)
