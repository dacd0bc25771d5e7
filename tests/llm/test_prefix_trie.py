"""Tests for the conversation prefix trie. All chat turns in this file are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from boutbook.llm import prefix_trie, time_forward
from boutbook.llm.prefix_trie import build_prefix_trie, compute_member_digests
from boutbook.llm.time_forward import SpillingQueue
from boutbook.scale.ordering import HOT_GROUP_SETTING
from boutbook.schemas import BINARY, LONG, TEXT, record
from boutbook.sources.tables import create_local_dataframe
from tests.support.compare import collect_sorted_tuples

TURNS_SCHEMA = record(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
OUTPUT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        internal_nodes = {node[:-1] for node in subtree if node != prefix}
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        num_children = sum(len(node) == len(prefix) + 1 for node in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            for node in subtree
            if node
        )
        num_leaves = len(subtree) - len(internal_nodes)
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_conv_id,
                len(ids),
                num_children,
                num_leaves,
                saved_tokens,
            )
        )
    return sorted(nodes)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 2 * turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_local_dataframe(spark, rows, TURNS_SCHEMA)


@pytest.mark.parametrize("capacity", [1, 7, 10_000])
def test_queue_pops_items_in_order_with_or_without_spilling(
    tmp_path, monkeypatch, capacity
):
    monkeypatch.setattr(time_forward, "BLOCK_ITEMS", 3)
    queue = SpillingQueue(f"file:{tmp_path}/with space", capacity)
    rng = random.Random(0)
    pending, peak_spill_files = defaultdict(list), 0
    for time in range(400):
        assert sorted(queue.pop_all((time,))) == sorted(pending.pop(time, []))
        for _ in range(rng.randint(0, 12) * (time < 200)):
            item = (time + rng.randint(1, 200), rng.randint(0, 3))
            queue.push(item)
            pending[item[0]].append(item)
        peak_spill_files = max(peak_spill_files, len(list(tmp_path.glob("*/*"))))
    assert (0 < peak_spill_files <= time_forward.MAX_RUNS) == (capacity < 10_000)
    assert not pending and not list(tmp_path.glob("*/*"))


def test_queue_falls_back_to_memory_when_spill_directory_is_unreachable():
    queue = SpillingQueue("unheard://store/shared", capacity=2)
    for time in reversed(range(10)):
        queue.push((time, -time))
    assert [list(queue.pop_all((time,))) for time in range(10)] == [
        [(n, -n)] for n in range(10)
    ]


def test_skewed_prefixes_duplicates_and_long_conversation_are_sharded_and_match_brute_force(
    spark, configure, monkeypatch
):
    rng = random.Random(1)
    sample_turns = [("user", "hi"), ("bot", "hi"), ("user", "héllo 😀")]
    conversations = {
        n: [sample_turns[0], *rng.choices(sample_turns, k=rng.randint(0, 6))]
        for n in range(-5, 150)
    }
    conversations |= {
        n: [("user", f"question {n}"), ("bot", "no")] for n in range(150, 200)
    }
    conversations |= {n: [("user", "same"), ("bot", "same")] for n in range(200, 500)}
    conversations[500] = [("user", f"step {n % 5}") for n in range(700)]
    conversations[501] = conversations[500][:130] + [("bot", "stop")]
    conversations[502] = []

    shard_sizes = []

    def pass_totals_up_spy(nodes, *args):
        shard_sizes.append(
            nodes.groupBy("shard").count().agg(F.max("count")).first()[0]
        )
        return time_forward.pass_totals_up(nodes, *args)

    configure({HOT_GROUP_SETTING: "100"})
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", (1, 40))
    monkeypatch.setattr(prefix_trie, "pass_totals_up", pass_totals_up_spy)
    conv_ids_df = create_local_dataframe(
        spark, [(n,) for n in conversations], record(conv_id=LONG)
    )
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), conv_ids_df, trunk_levels=30, queue_items=2
    )
    assert collect_sorted_tuples(trie.nodes, *OUTPUT_COLUMNS) == brute_force_trie(
        conversations
    )
    assert collect_sorted_tuples(trie.ends(), "conv_id") == [
        (n,) for n in conversations
    ]
    assert max(shard_sizes) <= 40


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "x" * 1_000_000
    rows = [(1, 5, "a", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "ab", "")]
    rows += [(3, 0, "u", "p"), (3, 0, "u", "q"), (4, 7, "u", "q"), (4, 7, "u", "p")]
    rows += [
        (5, 0, "u", long_text),
        (5, 0, "u", long_text),
        (6, 0, "u", long_text),
        (7, 0, "u", long_text[1:] + "y"),
    ]
    rows += [(None, 0, "u", long_text)]
    conflicting_columns = dict.fromkeys(
        ("depth", "node", "digest", "tokens", "position"), lit("extra")
    )
    trie = build_prefix_trie(
        create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
            conflicting_columns
        )
    )
    conversations = {1: [("", ""), ("a", "b")], 2: [("", ""), ("ab", "")]}
    conversations |= dict.fromkeys((3, 4), [("u", "p"), ("u", "q")])
    conversations |= {
        5: [("u", long_text)] * 2,
        6: [("u", long_text)],
        7: [("u", long_text[1:] + "y")],
        99: [("u", long_text)],
    }
    assert collect_sorted_tuples(trie.nodes, *OUTPUT_COLUMNS) == brute_force_trie(
        conversations
    )


def test_empty_input_builds_empty_trie(spark):
    trie = build_prefix_trie(create_local_dataframe(spark, [], TURNS_SCHEMA))
    assert trie.nodes.count() == compute_member_digests(trie.ends()).count() == 0


def test_member_ids_are_hashed_in_numeric_order_across_ranges(spark):
    ids = [-70_000, -3, 2, 10, *range(65_000, 66_000), 2**40]
    rows = [(b"a", n) for n in reversed(ids)] + [(b"b", 7), (b"b", None)]
    digests_df = compute_member_digests(
        create_local_dataframe(spark, rows, record(node=BINARY, conv_id=LONG))
    )
    expected = [
        sha256(text.encode()).hexdigest() for text in (",".join(map(str, ids)), "7")
    ]
    assert collect_sorted_tuples(digests_df) == list(zip((b"a", b"b"), expected))
