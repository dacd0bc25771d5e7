import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from boutbook.llm import chosen_path, confirm, link_bounds
from boutbook.llm.chosen_path import ChosenPathConfig, find_candidate_groups
from boutbook.llm.near_dedup import drop_near_copies, mark_near_duplicates
from boutbook.llm.shingles import shingle_set, sketch
from boutbook.llm.tiles import compare_tile
from boutbook.scale.graph import with_connected_component
from boutbook.sources.scratch import materialize
from tests.llm.support import (
    ASCII_LOWER,
    CONFLICTING_COLUMNS,
    corpus,
    documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples


def brute_force_near_dedup(texts):
    shingle_sets = []
    for text in texts:
        words = tuple(
            re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        )
        shingle_sets.append(
            {words[i : i + 5] for i in range(max(len(words) - 4, bool(words)))}
        )
    components = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in range(len(texts))
    ]


def build_sketches(spark, texts):
    sketches_df = corpus(spark, texts).select(
        col("doc_id").alias("member"), sketch(5).alias("set")
    )
    return materialize(sketches_df.select("member", "set.*"))


def make_near_duplicate_groups(num_groups, group_size):
    """Generate a near-duplicate group per variant of one text (variant similarity is about 0.67)."""
    words = make_random_text(0, 200).split()
    texts = []
    for group in range(num_groups):
        start = 10 + 30 * group
        variant = " ".join(
            [*words[:start], make_random_text(1 + group, 15), *words[start + 15 :]]
        )
        texts += [
            replace_random_words(variant, 1 + n % 2, 10_000 * group + n)
            for n in range(group_size)
        ]
    return texts


def cluster_single_neighborhood(spark, monkeypatch, texts, block_sets):
    """Return each text's connected component and the number of shingle sets sent to tiles."""
    shingles_df = (
        corpus(spark, texts).select("doc_id", shingle_set(5)).toDF("member", "shingles")
    )
    shingles_df = materialize(shingles_df)
    tile_input_count = spark.sparkContext.accumulator(0)

    def compare_tile_spy(tile, min_percent):
        tile_input_count.add(len(tile))
        return compare_tile(tile, min_percent)

    monkeypatch.setattr(confirm, "compare_tile", compare_tile_spy)
    neighborhoods_df = shingles_df.selectExpr(
        "0L AS hood", "member", "length(shingles) DIV 8 AS n_shingles"
    )
    edges_df = confirm.find_verified_edges(
        neighborhoods_df, shingles_df, 75, block_sets
    )
    component_rows = collect_sorted_tuples(
        with_connected_component(shingles_df.select("member"), "member", edges_df)
    )
    return [component for _, component in component_rows], tile_input_count.value


def test_components_match_brute_force_on_chains_ties_and_edge_cases(spark):
    chain = [make_random_text(1, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 4, step))
    words = make_random_text(2, 104).split()
    long_text = make_random_text(3, 60_000)
    threshold_texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    short_texts = [
        "A b",
        "a\x0bB ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts = [
        *chain[::-1],
        *threshold_texts,
        *short_texts,
        None,
        "",
        " ",
        None,
        long_text,
        replace_random_words(long_text, 500, 0),
    ]
    texts.append(long_text[:150_000] + make_random_text(4, 35_000))
    assert collect_sorted_tuples(
        mark_near_duplicates(corpus(spark, texts))
    ) == brute_force_near_dedup(texts)


def test_dense_clusters_and_shared_passages_match_brute_force_with_small_leaves_and_tiles(
    spark,
):
    base_text = make_random_text(1, 120)
    passage = make_random_text(2, 50)
    cluster_texts = [
        replace_random_words(base_text, seed % 9, seed) for seed in range(150)
    ]
    border_texts = [replace_random_words(text, 2, 0) for text in cluster_texts[8::9]]
    overlapping_texts = [
        f"{passage} {make_random_text(seed, 50)}" for seed in range(10, 130)
    ]
    texts = [
        *cluster_texts,
        *border_texts,
        *overlapping_texts,
        *(replace_random_words(text, 2, 0) for text in overlapping_texts[::10]),
    ]
    marked_df = mark_near_duplicates(
        corpus(spark, texts), join=ChosenPathConfig(leaf_size=6), block_sets=10
    )
    assert collect_sorted_tuples(marked_df) == brute_force_near_dedup(texts)


def test_pairs_at_similarity_threshold_meet_configured_recall(spark):
    full_texts = [make_random_text(seed, 104) for seed in range(600)]
    sketches_df = build_sketches(
        spark, [*full_texts, *(" ".join(text.split()[:79]) for text in full_texts)]
    )

    def measure_recall(config):
        matches_df = find_candidate_groups(sketches_df, 1_200, config).filter(
            "member = hood + 600"
        )
        return matches_df.count() / len(full_texts)

    single_tree_config = ChosenPathConfig(recall=0.55, depth=3)
    assert single_tree_config.trees == 1
    # All pairs share the root, which has one or two branches; mean recall over both cases is 0.6.
    assert measure_recall(single_tree_config) in (
        pytest.approx(0.52, abs=0.06),
        pytest.approx(0.77, abs=0.06),
    )
    assert measure_recall(ChosenPathConfig()) == 1


def test_trees_sharing_one_sketch_meet_configured_recall():
    config = ChosenPathConfig()
    rng = np.random.default_rng(0)
    num_pairs = 1_000_000
    sketch_similarity = rng.binomial(128, 0.75, num_pairs) / 128
    node_counts = np.full(num_pairs, config.trees)
    for _ in range(config.depth):
        node_counts = rng.binomial(
            node_counts + rng.binomial(node_counts, 1 / 3), sketch_similarity
        )
    assert (node_counts > 0).mean() >= config.recall


def test_adds_trees_when_shared_passage_increases_depth(spark, monkeypatch):
    original_grow = chosen_path._grow
    tree_ids = []
    depths = []

    def grow_spy(sketches_df, size, config, trees, is_open):
        passes = original_grow(sketches_df, size, config, trees, is_open)
        tree_ids.extend(trees)
        depths.append(chosen_path.LEVELS_PER_PASS * len(passes))
        return passes

    monkeypatch.setattr(chosen_path, "_grow", grow_spy)
    sketches_df = build_sketches(
        spark,
        [
            f"{make_random_text(0, 60)} {make_random_text(seed, 60)}"
            for seed in range(1, 101)
        ],
    )
    find_candidate_groups(sketches_df, 100, ChosenPathConfig(depth=3, leaf_size=30))
    assert max(depths) > 3
    assert tree_ids == list(range(ChosenPathConfig(depth=max(depths)).trees))


def test_dense_cluster_needs_only_pivot_edges(spark):
    docs = corpus(
        spark,
        [
            replace_random_words(make_random_text(1, 200), 1, seed)
            for seed in range(300)
        ],
    )
    shingles_df = materialize(
        docs.select("doc_id", shingle_set(5)).toDF("member", "shingles")
    )
    neighborhoods_df = shingles_df.selectExpr(
        "0L AS hood", "member", "196L AS n_shingles"
    )
    edges_df = confirm.find_verified_edges(
        neighborhoods_df, shingles_df, 75, block_sets=10
    )
    assert 299 <= edges_df.count() < 3 * 300


@pytest.mark.parametrize("count", [2, 5])
def test_tile_input_scales_linearly_with_size_of_similar_groups(
    spark, monkeypatch, count
):
    tile_input_counts = {}
    for group_size in (300, 600):
        components, tile_input_counts[group_size] = cluster_single_neighborhood(
            spark, monkeypatch, make_near_duplicate_groups(count, group_size), 60
        )
        assert components == [
            group * group_size for group in range(count) for _ in range(group_size)
        ]
    assert tile_input_counts[600] < 2.6 * tile_input_counts[300]
    assert tile_input_counts[600] < 2.5 * count * 600


def test_finds_bridge_edges_between_groups_and_to_border_members(spark, monkeypatch):
    texts = make_near_duplicate_groups(5, 60)
    for n, (left_id, right_id) in enumerate([(0, 70), (130, 200), (250, 20)]):
        # Members of different groups only reach the similarity threshold with a long shared suffix.
        suffix_words = make_random_text(100 + n, 180).split()
        for length in (50, 110, 180):
            texts += [
                f"{texts[member]} {' '.join(suffix_words[:length])}"
                for member in (left_id, right_id)
            ]
    texts += [
        f"{texts[n]} {make_random_text(n, length)}"
        for n in range(5, 300, 40)
        for length in (45, 100)
    ]
    expected = [component for _, _, component, _ in brute_force_near_dedup(texts)]
    assert set(expected) == {0, 120}
    assert cluster_single_neighborhood(spark, monkeypatch, texts, 6)[0] == expected


def test_prunes_templated_pages_that_cannot_reach_similarity_threshold(spark):
    template = make_random_text(0, 124)
    pages = [f"{template} {make_random_text(seed, 30)}" for seed in range(1, 121)]
    # These two pages have a Jaccard similarity of 120/160, which is exactly the threshold.
    pages += [f"{template} {make_random_text(seed, 20)}" for seed in (200, 201)]
    # This near-duplicate leaves the first page with no exclusive shingles.
    pages.append(f"{pages[0]} more")
    shingles_df = (
        corpus(spark, pages).select("doc_id", shingle_set(5)).toDF("member", "shingles")
    )
    shingles_df = materialize(shingles_df)
    neighborhoods_df = shingles_df.selectExpr(
        "0L AS hood", "member", "length(shingles) DIV 8 AS n_shingles"
    )

    linkable_df = link_bounds.filter_linkable_members(
        neighborhoods_df,
        link_bounds.count_exclusive_shingles(neighborhoods_df, shingles_df),
        75,
    )
    assert collect_sorted_tuples(linkable_df, "member") == [
        (0,),
        (120,),
        (121,),
        (122,),
    ]
    edges_df = confirm.find_verified_edges(
        neighborhoods_df, shingles_df, 75, block_sets=4
    )
    assert collect_sorted_tuples(edges_df.distinct()) == [(0, 122), (120, 121)]


def test_deduplicates_rows_with_duplicate_or_null_ids(spark):
    text = make_random_text(1, 100)
    other_text = make_random_text(2, 100)
    expected_rows = [
        (1, "own words"),
        (1, text),
        (2, None),
        (2, None),
        (None, other_text),
    ]
    duplicate_rows = [
        (1, text),
        (None, text),
        (3, replace_random_words(text, 1, 0)),
        (None, other_text),
    ]
    deduped_df = drop_near_copies(
        with_conflicting_columns(documents(spark, *duplicate_rows, *expected_rows))
    )
    assert sorted(collect_sorted_tuples(deduped_df), key=str) == sorted(
        [(*row, *CONFLICTING_COLUMNS) for row in expected_rows], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_copies(corpus(spark, [])).count() == 0
