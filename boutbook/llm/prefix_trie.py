"""Build a trie of conversation turns to find shared prefixes and estimate prefix cache savings.

Each node is a distinct prefix of turns, identified by a 128-bit key derived from running sums of
turn hashes. Texts are therefore read once and never shuffled, and a conversation of any length can
be split across tasks. Subtree totals are aggregated bottom-up by time-forward processing: first
within shards (the largest subtrees that fit in a task), then through the trunk above their roots.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    min_by,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from boutbook.llm.rows import text_or_empty
from boutbook.llm.time_forward import MAX_QUEUE_ITEMS, pass_totals_up
from boutbook.scale.joins import semi_join, anti_join, lookup
from boutbook.scale.ordering import has_hot_group, with_sequence_columns
from boutbook.schemas import BINARY, TEXT, record
from boutbook.session import get_shuffle_partitions
from boutbook.sources.scratch import materialize, materialize_measured
from boutbook.sources.tables import union_all

TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
# The shard size limit is the average number of turns per task, clamped to this range.
SHARD_TURNS = (50, 1_000_000)
# The trunk is partitioned at this depth interval, so very long conversations are split.
TRUNK_LEVELS = 10_000
# A turn's hash is summed as four 32-bit parts, which can't overflow in 2**31 turns.
HASH_COLUMNS = tuple(f"hash_{part}" for part in range(4))
# Conversation ids that differ only in this many low-order bits are collected into one list.
ID_RANGE_BITS = 16
DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and ``paths`` mapping each ``conv_id`` and ``depth`` to a ``node``.

    Each path row also has the ``turn`` that leads to the node and the count of ``remaining`` turns.
    """

    nodes: DataFrame
    paths: DataFrame

    def ends(self) -> DataFrame:
        """Return the terminal ``node`` of each ``conv_id``."""
        return self.paths.filter("remaining = 0").select("node", "conv_id")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    token_count: Column | None = None,
    trunk_levels: int = TRUNK_LEVELS,
    queue_items: int = MAX_QUEUE_ITEMS,
) -> PrefixTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text), with an empty root at depth 0.

    A node's members are the conversations with that prefix. Each node has ``node, parent, depth``,
    ``conv_id`` and ``parent_conv_id`` (the smallest member id of the node and of its parent),
    ``n_convs`` and ``n_children``. Two totals cover its subtree, including the node itself:
    ``n_leaves`` counts leaves, and ``saved_tokens`` sums ``n_convs - 1`` times the ``token_count``
    of each node's last turn (by default, its length in code points). Pass ``conversations``
    (conv_id) to include conversations with no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by a hash of role and text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are
    never truncated. Rows with a null ``conv_id`` form one conversation. With no conversations, the
    trie has no nodes. Other columns are ignored.
    """
    paths, metrics = materialize_measured(
        _build_paths(turns, conversations, token_count), rows=count("*")
    )
    min_turns, max_turns = SHARD_TURNS
    shard_turns = min(
        max(metrics["rows"] // get_shuffle_partitions(turns.sparkSession), min_turns),
        max_turns,
    )
    nodes = materialize(
        paths.groupBy("node", "parent", "depth").agg(
            expr("min(conv_id) AS conv_id"),
            expr("count(*) AS n_convs"),
            expr("0L AS n_children"),
            expr("if(max(remaining) = 0, 1L, 0L) AS n_leaves"),
            expr("(count(*) - 1) * max(tokens) AS saved_tokens"),
            expr(f"depth = 0 OR sum(remaining + 1) > {shard_turns} AS in_trunk"),
        )
    )
    trunk, subtrees = (
        nodes.filter(condition).drop("in_trunk")
        for condition in ("in_trunk", "NOT in_trunk")
    )
    shard_roots = anti_join(
        semi_join(paths, trunk, {"parent": "node"}), trunk, ["node"]
    )
    subtrees = lookup(
        subtrees, shard_roots.selectExpr("conv_id", "node AS shard"), ["conv_id"]
    )
    subtrees = materialize(pass_totals_up(subtrees, TOTAL_COLUMNS, queue_items))
    trunk = _add_child_shard_totals(
        _shard_by_depth(trunk, paths, trunk_levels), subtrees.filter("node = shard")
    )
    node_totals = subtrees.unionByName(
        _aggregate_trunk(materialize(trunk), trunk_levels, queue_items)
    )

    shared_nodes = nodes.filter("n_convs > 1").selectExpr(
        "node", "conv_id AS shared_by"
    )
    output_nodes = lookup(node_totals, shared_nodes, {"parent": "node"}).selectExpr(
        "node",
        "parent",
        "conv_id",
        "depth",
        "if(depth > 0, coalesce(shared_by, conv_id), NULL) AS parent_conv_id",
        "n_convs",
        "n_children",
        *TOTAL_COLUMNS,
    )
    return PrefixTrie(output_nodes, paths.drop("parent", "tokens"))


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, token_count: Column | None
) -> DataFrame:
    """Return one row per node on each conversation's path, including the root."""
    conv_id = col("conv_id").cast("long").alias("conv_id")
    role = coalesce(col("role").cast("string"), lit(""))
    digest = unhex(sha2(concat_ws(":", length(role), role, text_or_empty()), 256))
    token_count = zeroifnull(
        length("text") if token_count is None else token_count
    ).cast("long")
    turn_digests = turns.select(
        conv_id, "turn", digest.alias("digest"), token_count.alias("tokens")
    )
    turn_digests = materialize(turn_digests).withColumn(
        "has_turn", col("turn").isNotNull()
    )

    is_skewed = has_hot_group(turn_digests, ["conv_id"])
    numbered = with_sequence_columns(
        turn_digests, ["conv_id"], ["has_turn", "turn", "digest"], sliced=is_skewed
    )
    hashed = numbered.selectExpr(
        "conv_id",
        "turn",
        "tokens",
        "position AS depth",
        "sha2(concat(digest, binary(string(position))), 256) AS hash",
    )
    hash_parts = {
        name: conv(substring("hash", 1 + 8 * part, 8), 16, 10).cast("long")
        for part, name in enumerate(HASH_COLUMNS)
    }
    hashed = hashed.withColumns(hash_parts).drop("hash")
    running_sums = with_sequence_columns(
        hashed, ["conv_id"], ["depth"], running=HASH_COLUMNS, sliced=is_skewed
    )

    turn_counts = turn_digests.selectExpr("conv_id", "1 AS turns")
    if conversations is not None:
        turn_counts = turn_counts.union(conversations.select(conv_id, lit(0)))
    conv_lengths = turn_counts.groupBy("conv_id").agg(F.sum("turns").alias("turns"))
    node_sums = [f"running_{name}" for name in HASH_COLUMNS]
    parent_sums = [f"running_{name} - {name}" for name in HASH_COLUMNS]
    edges = lookup(running_sums, conv_lengths, ["conv_id"]).select(
        "conv_id",
        "turn",
        "depth",
        _node_key("depth", *node_sums).alias("node"),
        _node_key("depth - 1", *parent_sums).alias("parent"),
        "tokens",
        expr("turns - depth AS remaining"),
    )
    roots = conv_lengths.selectExpr(
        "conv_id", "0L AS depth", "0L AS tokens", "turns AS remaining"
    )
    return union_all(edges, roots.withColumn("node", _root_key()))


def _node_key(depth: str, *sums: str) -> Column:
    return unhex(
        substring(sha2(concat_ws(",", *map(expr, (depth, *sums))), 256), 1, 32)
    )


def _root_key() -> Column:
    return _node_key("0", *("0" for _ in HASH_COLUMNS))


def _shard_by_depth(trunk: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Assign a ``shard`` to the root and to each connected component per band of ``levels``."""
    root_depth = expr(f"if(depth = 0, 0, depth - (depth - 1) % {levels})")
    shard_roots = paths.filter(col("depth") == root_depth).selectExpr(
        "conv_id", "depth AS top", "node AS shard"
    )
    return lookup(
        trunk.withColumn("top", root_depth), shard_roots, ["conv_id", "top"], "inner"
    ).drop("top")


def _add_child_shard_totals(nodes: DataFrame, shard_roots: DataFrame) -> DataFrame:
    """Pre-aggregate the totals of ``shard_roots`` by parent and add them to the parent nodes."""
    sums = (F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    child_totals = shard_roots.groupBy("parent").agg(
        struct(expr("count(*) n_children"), *sums).alias("sent")
    )
    updated_totals = {
        name: col(name) + zeroifnull(f"sent.{name}")
        for name in ("n_children", *TOTAL_COLUMNS)
    }
    return (
        lookup(nodes, child_totals, {"node": "parent"})
        .withColumns(updated_totals)
        .drop("sent")
    )


def _aggregate_trunk(trunk: DataFrame, levels: int, queue_items: int) -> DataFrame:
    """Aggregate trunk totals, first over a tree with one node per shard, then within each shard."""
    shards = trunk.groupBy(col("shard").alias("node")).agg(
        expr(f"(min(depth) + {levels - 1}) DIV {levels} AS depth"),
        min_by("parent", "depth").alias("hangs_from"),
        *(F.sum(name).alias(name) for name in ("n_children", *TOTAL_COLUMNS)),
    )
    shards = lookup(
        shards, trunk.selectExpr("node", "shard AS parent"), {"hangs_from": "node"}
    )
    shards = shards.withColumn("shard", _root_key())
    shard_roots = pass_totals_up(shards, TOTAL_COLUMNS, queue_items).withColumn(
        "parent", col("hangs_from")
    )
    return pass_totals_up(
        _add_child_shard_totals(trunk, shard_roots), TOTAL_COLUMNS, queue_items
    )


def compute_member_digests(members: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of the ascending, comma-separated ``conv_id`` values of each ``node``.

    Id ranges are collected in parallel. A node's lists must then be hashed sequentially, but are
    streamed into SHA-256 one at a time. Null ids are excluded.
    """
    grouped_by_range = members.filter("conv_id IS NOT NULL").groupBy(
        "node", shiftright("conv_id", ID_RANGE_BITS).alias("range")
    )
    id_lists = grouped_by_range.agg(
        array_join(sort_array(collect_list("conv_id")), ",").alias("ids")
    )
    sorted_lists = (
        id_lists.repartition("node").sortWithinPartitions("node", "range").drop("range")
    )
    return sorted_lists.mapInArrow(_hash_member_lists, record(node=BINARY, sha256=TEXT))


def _hash_member_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, node_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, ids) in enumerate(node_rows):
                digest.update(f",{ids}".encode() if index else ids.encode())
            yield {"node": node, "sha256": digest.hexdigest()}

    digests = iter_digests()
    while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
