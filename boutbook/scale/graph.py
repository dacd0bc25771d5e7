"""Graph algorithms built from aggregates and equi-joins, with a logarithmic iteration count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    min_by,
    posexplode,
    struct,
)

from boutbook.functions.ids import complete_fingerprint
from boutbook.scale.joins import lookup
from boutbook.sources.scratch import materialize, materialize_measured, release


def build_shared_key_edges(
    members: DataFrame,
    node_column: str,
    keys: Sequence[Sequence[str]],
    rank: Column | None = None,
) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes that match on any of the ``keys``.

    Each key is a list of columns and is ignored if any of them is null. Each node is linked to its
    group's hub, the node with the lowest ``rank``, so a group of n nodes needs n - 1 edges. Keys
    are hashed to fingerprints so that they all share one shuffle.
    """
    memberships = members.select(
        col(node_column).alias("b"),
        (col(node_column) if rank is None else rank).alias("rank"),
        posexplode(array(*map(complete_fingerprint, keys))).alias("kind", "key"),
    )
    memberships = memberships.filter("key IS NOT NULL").select(
        "b", "rank", "kind", "key.*"
    )
    group_keys = ("kind", "high", "low")
    hub = F.min("b") if rank is None else min_by("b", "rank")
    hubs = (
        memberships.groupBy(*group_keys)
        .agg(hub.alias("a"), count("*").alias("size"))
        .filter("size > 1")
    )
    # Prevent a broadcast: Spark's size estimate ignores that each member explodes into many keys.
    return (
        lookup(memberships, hubs.hint("merge"), group_keys, "inner")
        .select("a", "b")
        .filter("a <> b")
    )


def with_connected_component(
    nodes: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, the smallest node in each connected component of ``edges`` (a, b).

    Each iteration runs the large-star and small-star steps of Kiveris et al. (2014), which preserve
    components and never add edges, until every edge points directly to its component's smallest
    node. Edges that already form such stars converge in one iteration.
    """
    stars = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS hub"
    )
    stars = materialize(stars.distinct())
    changed = True
    while changed:
        large_star = lookup(
            stars, _min_hub_per_node(stars), {"hub": "node"}
        ).selectExpr(
            "node", "coalesce(lowest, hub) AS hub", "lowest IS NOT NULL AS moved"
        )
        small_star = lookup(
            large_star, _min_hub_per_node(large_star), ["node"]
        ).selectExpr(
            "if(hub = lowest, node, hub) AS node",
            "lowest AS hub",
            "moved OR hub > lowest AS moved",
        )
        small_star, metrics = materialize_measured(
            small_star.groupBy("node", "hub").agg(F.max("moved").alias("moved")),
            moved=count_if("moved"),
        )
        release(stars)
        stars, changed = small_star, metrics["moved"]
    labeled_df = lookup(
        nodes, stars.selectExpr("node", "hub AS component"), {node_column: "node"}
    )
    return labeled_df.withColumn("component", coalesce("component", node_column))


def _min_hub_per_node(stars: DataFrame) -> DataFrame:
    return stars.groupBy("node").agg(F.min("hub").alias("lowest"))


def follow_chains(links: DataFrame) -> DataFrame:
    """Follow ``(node, successor)`` links to terminal nodes and return ``node, end, hops, loops``.

    ``links`` must have one row per node, and every non-null successor must be a node. A chain that
    enters a cycle has ``loops`` true and a null ``end``. Pointer jumping doubles the distance
    covered in each iteration. Chains of every length up to the longest exist, so if an iteration
    resolves none, all remaining chains lead into cycles.
    """
    paths = links.selectExpr(
        "node",
        "coalesce(successor, node) AS reached",
        "if(successor IS NULL, 0L, 1L) AS hops",
        "successor IS NULL AS finished",
    )
    previous_paths, previous_open_count = paths, None
    while True:
        paths, metrics = materialize_measured(paths, open=count_if(~col("finished")))
        release(previous_paths)
        if metrics["open"] in (0, previous_open_count):
            break
        previous_paths = paths
        previous_open_count = metrics["open"]
        next_hops = paths.select(
            "node", struct("reached", "hops", "finished").alias("onward")
        )
        extended_paths = lookup(
            paths.filter("NOT finished"), next_hops, {"reached": "node"}
        ).selectExpr(
            "node", "onward.reached", "hops + onward.hops AS hops", "onward.finished"
        )
        paths = paths.filter("finished").unionByName(extended_paths)
    return paths.selectExpr(
        "node",
        "if(finished, reached, NULL) AS end",
        "if(finished, hops, NULL) AS hops",
        "NOT finished AS loops",
    )
