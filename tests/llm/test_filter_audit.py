import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from boutbook.llm import queries
from boutbook.llm.filter_audit import (
    MAX_FILTERS,
    audit_filter_orders,
    iter_removal_intervals,
)
from boutbook.llm.text_facts import TEXT_STAT_COLUMNS, compute_text_stats
from boutbook.schemas import BOOLEAN, INT, LONG, TEXT, record
from boutbook.sources.tables import create_local_dataframe
from tests.llm.support import (
    corpus,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples


def brute_force_audit(rows, filter_names):
    """Audit (part, failed_filters, is_good) rows by applying every permutation of the filters."""
    results = []
    for part in {part for part, _, _ in rows}:
        part_rows = [
            (failed, is_good) for row_part, failed, is_good in rows if row_part == part
        ]
        steps, shapley = [], Counter()
        for order in permutations(filter_names):
            remaining, already_removed = part_rows, []
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[0]]
                remaining = [row for row in remaining if name not in row[0]]
                redundant_fails = sum(name in failed for failed, _ in already_removed)
                unique_fails = sum(failed == {name} for failed, _ in part_rows)
                counts = (
                    len(remaining),
                    len(removed),
                    redundant_fails,
                    unique_fails,
                    sum(g for _, g in removed),
                )
                steps.append(((part, "".join(order), step, *counts), name))
                already_removed += removed
                shapley[name] += len(removed)
        results += [(*counts, shapley[name], name) for counts, name in steps]
    return sorted(results)


@pytest.mark.parametrize("filters", [1, 3, 5])
def test_removal_intervals_cover_each_permutation_once_at_first_failing_step(filters):
    for mask in range(1 << filters):
        covered = [
            (rank, step)
            for step, start, end in iter_removal_intervals(mask, filters)
            for rank in range(start, end)
        ]
        expected = [
            (rank, [mask >> bit & 1 for bit in order].index(1) + 1)
            for rank, order in enumerate(permutations(range(filters)))
            if mask
        ]
        assert covered == expected


def test_audit_matches_brute_force_with_nulls_duplicates_and_conflicting_columns(spark):
    rng = random.Random(0)
    columns = ("mask", "rank", "removed", "step", "bit", "kept")
    rows = [
        (rng.choice(["x", "", None]), *rng.choices([True, False, False, None], k=6))
        for _ in range(150)
    ]
    rows += rows[:30] + [("all pass", *[False] * 6), ("all fail", *[True] * 6)]
    df = create_local_dataframe(
        spark, rows, record(part=TEXT, **dict.fromkeys(columns, BOOLEAN))
    )
    failure_conditions = dict(zip("VWXYZ", map(col, columns)))
    audit_df = audit_filter_orders(
        df, failure_conditions, col("part"), {"good_lost": col("kept")}
    )

    reference_rows = [
        (
            part or "",
            {name for name, fails in zip("VWXYZ", flags) if fails},
            bool(is_good),
        )
        for part, *flags, is_good in rows
    ]
    assert collect_sorted_tuples(audit_df) == brute_force_audit(reference_rows, "VWXYZ")


def test_text_stats_handle_edge_cases(spark):
    long_text = "Ab " * 100_000
    rows = [
        (1, "a A\x0ba\xa0b  É😀\n"),
        (2, None),
        (3, ""),
        (4, long_text + "|"),
        (5, long_text + "|"),
    ]
    rows += [(6, "x"), (6, "x"), (None, "x"), (7, "x"), (8, "x "), (9, long_text + "!")]
    stats_df = compute_text_stats(
        with_conflicting_columns(documents(spark, *rows)), ["a.b", "digest", "n_words"]
    )
    assert collect_sorted_tuples(stats_df.select("`a.b`", "digest").distinct()) == [
        ("a.b", "digest")
    ]
    assert collect_sorted_tuples(stats_df, "doc_id", *TEXT_STAT_COLUMNS) == [
        (1, 4, 4, 1, 12, False, False),
        (2, 0, 0, 0, 0, False, False),
        (3, 0, 0, 0, 0, False, True),
        (4, 100_001, 2, 100_000, 300_001, True, False),
        (5, 100_001, 2, 100_000, 300_001, True, True),
        *[(6, 1, 1, 0, 1, False, False)] * 2,
        (7, 1, 1, 0, 1, False, True),
        (8, 1, 1, 0, 2, False, False),
        (9, 100_001, 2, 100_000, 300_001, False, False),
        (None, 1, 1, 0, 1, False, False),
    ]


def test_filters_accept_boundary_values_and_count_duplicate_labels_once(
    spark, tmp_path
):
    def make_text_with_uppercase(uppercase_count):
        text = make_random_text(uppercase_count, 200).ljust(
            2_000 - uppercase_count, "x"
        )
        return text + "X" * uppercase_count

    half_unique_text = " ".join(f"w{i // 2}" for i in range(200))
    passing = [make_random_text(1, 200), half_unique_text, make_text_with_uppercase(60)]
    failing = [
        make_random_text(2, 199),
        f"{half_unique_text} w0",
        make_text_with_uppercase(61),
        f"{make_random_text(3, 200)}#",
        passing[0],
    ]
    docs = corpus(spark, passing + failing).withColumn("lang", lit(None).cast("string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(3, 1, 0), (3, 1, 1), (4, None, 1), (None, 1, 1), (99, 1, 1)]
    labels = create_local_dataframe(
        spark, labels, record(doc_id=LONG, quality=INT, toxic=INT)
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    audit_df = queries.filter_interactions(spark, str(tmp_path)).filter(
        "filter_order = 'ABCDE'"
    )
    assert collect_sorted_tuples(
        audit_df, "part", "step", "kept", "unique_fails", "good_lost", "toxic_lost"
    ) == [
        ("", 1, 7, 1, 1, 1),
        ("", 2, 6, 1, 0, 1),
        ("", 3, 5, 1, 0, 0),
        ("", 4, 4, 1, 0, 0),
        ("", 5, 3, 1, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    stats_df = compute_text_stats(corpus(spark, []))
    assert audit_filter_orders(stats_df, {"E": col("is_copy")}).count() == 0


def test_exceeding_max_filters_raises(spark):
    with pytest.raises(ValueError, match="filters"):
        audit_filter_orders(
            spark.range(1), {str(n): lit(True) for n in range(MAX_FILTERS + 1)}
        )
