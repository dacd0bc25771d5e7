"""Check that skew-handling utilities match brute-force results and spread hot keys across tasks."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from boutbook.scale import graph, ordering, pairs
from boutbook.scale.joins import lookup
from boutbook.schemas import INT, LONG, TEXT, record
from boutbook.sources.tables import create_local_dataframe
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_against_aggregate_uses_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS load"
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"], how)
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where the null and "hot" keys each hold about a third of the rows.

    The leading sort column contains nulls and ties.
    """
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, "hot", f"cold {rng.randrange(60)}"]),
            rng.choice([None, 1, 2]),
            serial,
            rng.choice([None, "x", "y"]),
            rng.randrange(3),
        )
        for serial in rng.sample(range(900), 900)
    ]
    return create_local_dataframe(
        spark, rows, record(key=TEXT, stage=INT, serial=INT, tag=TEXT, points=INT)
    )


def test_hot_group_must_exceed_size_threshold_and_average_partition_size(
    skewed, configure
):
    assert not ordering.has_hot_group(skewed, ["key"])
    configure({ordering.HOT_GROUP_SETTING: "2"})
    assert ordering.has_hot_group(skewed, ["key"])
    assert not ordering.has_hot_group(skewed.filter("key LIKE 'cold%'"), ["key"])
    assert not ordering.has_hot_group(skewed.filter("false"), ["key"])


def test_sliced_windows_match_plain_windows_and_split_hot_groups(
    spark, skewed, configure
):
    def compute_sequence_columns():
        window_columns = {
            "previous": ["tag"],
            "following": ["tag", "serial"],
            "running": ["points"],
        }
        return ordering.with_sequence_columns(
            skewed, ["key"], ["stage", "serial"], **window_columns
        )

    baseline_df = compute_sequence_columns()
    configure(
        {
            ordering.HOT_GROUP_SETTING: "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sliced_df = compute_sequence_columns()

    assert sliced_df.dtypes == baseline_df.dtypes
    assert_same_rows(sliced_df, baseline_df)
    max_window_size = (
        spark.read.parquet(*sliced_df.inputFiles()).agg(F.max("position")).first()[0]
    )
    assert max_window_size < 150 < baseline_df.agg(F.max("position")).first()[0]


def test_skewed_signature_is_tiled_without_dropping_pairs(spark, configure):
    configure({pairs.TILE_SETTING: "10"})
    rows = [("hot", n) for n in range(80)]
    rows += [("cold", 1), ("cold", 2), ("lone", 3), (None, 4), (None, 5)]
    pairs_df = pairs.generate_candidate_pairs(
        create_local_dataframe(spark, rows, record(key=TEXT, n=INT)), ["key"], ["n"]
    )

    expected = [("cold", 1, 2), *(("hot", a, b) for a, b in combinations(range(80), 2))]
    assert collect_sorted_tuples(pairs_df) == expected
    assert get_max_partition_size(pairs_df) < len(expected) / 3


def test_shared_keys_produce_one_edge_per_non_root_member(spark):
    rows = [(n, "hot", None) for n in range(50)]
    rows += [(60, None, "x"), (61, "x", None), (62, None, "x")]
    members_df = create_local_dataframe(
        spark, rows, record(node=LONG, left=TEXT, right=TEXT)
    )
    edges_df = graph.build_shared_key_edges(members_df, "node", [["left"], ["right"]])
    assert collect_sorted_tuples(edges_df) == [
        *((0, n) for n in range(1, 50)),
        (60, 62),
    ]


def test_connected_components_handle_long_chains_stars_cycles_and_isolated_nodes(spark):
    expected_groups = [
        range(0, 200),
        range(200, 300),
        range(300, 303),
        range(303, 304),
        range(304, 305),
    ]
    edges = [(n, n + 1) for n in range(199)] + [(n, 250) for n in range(200, 300)]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (303, 303)]
    labeled_df = graph.with_connected_component(
        spark.range(305),
        "id",
        create_local_dataframe(spark, edges, record(a=LONG, b=LONG)),
    )

    components_df = labeled_df.groupBy("component").agg(
        sort_array(collect_list("id")).alias("members")
    )
    assert sorted(row.members for row in components_df.collect()) == [
        list(group) for group in expected_groups
    ]


def test_follow_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = [(n, n - 1 if n else None) for n in range(70)]
    edges += [
        (100, 100),
        (101, 100),
        (102, 103),
        (103, 104),
        (104, 102),
        (105, 102),
        (106, None),
    ]
    chains_df = graph.follow_chains(
        create_local_dataframe(spark, edges, record(node=INT, successor=INT))
    )
    assert collect_sorted_tuples(chains_df) == [
        *((n, 0, n, False) for n in range(70)),
        *((n, None, None, True) for n in range(100, 106)),
        (106, 106, 0, False),
    ]
