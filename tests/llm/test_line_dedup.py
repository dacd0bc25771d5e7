import random
import re
import string
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from boutbook.llm import line_dedup
from boutbook.llm.line_dedup import remove_repeated_lines
from boutbook.llm.line_index import LineIndex
from boutbook.sources.files import Journal
from tests.llm.support import (
    ASCII_LOWER,
    CONFLICTING_COLUMNS,
    corpus,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, collect_sorted_tuples
from tests.support.faults import crashing

NOTICE = "All rights are reserved by the Émile Fund"


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.strip(string.whitespace).translate(ASCII_LOWER)

    docs_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            docs_by_line[line_key].append((doc_id is not None, doc_id or 0))
    results = []
    for doc_id, text in rows:
        lines, doc_key = (text or "").split("\n"), (doc_id is not None, doc_id or 0)
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 40
            or len(docs_by_line[normalize(line)]) < 5
            or max(docs_by_line[normalize(line)]) == doc_key
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(results, key=str)


def cleaned(docs, **kwargs):
    deduped_df = remove_repeated_lines(docs, **kwargs)
    return sorted(
        collect_sorted_tuples(deduped_df, "doc_id", "text", "n_lines", "n_dropped"),
        key=str,
    )


def holders(spark, doc_id, hash_range):
    return spark.range(*hash_range).selectExpr(
        f"{doc_id}L AS doc_id", "id AS high", "-id AS low"
    )


@pytest.mark.parametrize("batches, filter_words", [(1, 1), (4, 2**20)])
def test_matches_brute_force_with_multiple_batches_or_saturated_filter(
    spark, monkeypatch, batches, filter_words
):
    rng = random.Random(0)
    lines = [
        NOTICE,
        f"\x0b {NOTICE.swapcase()}\r",
        NOTICE.upper(),
        f"\xa0{NOTICE}",
        "",
        " " * 50,
    ]
    lines += ["é" * 39, "😀" * 40, f" {'a' * 39} ", "A" * 40, "a" * 40]
    lines += [make_random_text(seed, 12) for seed in range(80)]
    rows = [
        (n * 7 % 101, "\n".join(rng.choices(lines, k=rng.randint(1, 9))))
        for n in range(100)
    ]
    rows += [(n, "\n".join(lines[:11])) for n in range(-3, 0)]
    monkeypatch.setattr(line_dedup, "FILTER_WORDS", filter_words)
    assert cleaned(documents(spark, *rows), batches=batches) == brute_force_line_dedup(
        rows
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    unique_line = make_random_text(1, 12)
    below_threshold_line = make_random_text(2, 12)
    null_id_line = make_random_text(3, 12)
    long_text = "\n".join(f"{NOTICE}\n{unique_line} {i}" for i in range(20_000))
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, NOTICE),
        (None, NOTICE),
        (9, NOTICE),
        (9, NOTICE),
    ]
    rows += [
        (4, f"{unique_line}\n{NOTICE}\n"),
        *(
            (n, f"{below_threshold_line}\n{below_threshold_line}")
            for n in range(10, 14)
        ),
    ]
    rows += [(None, null_id_line)] * 5
    docs = with_conflicting_columns(documents(spark, *rows))
    docs = docs.withColumns(
        dict.fromkeys(("n_lines", "_bits", "_loss", "_lines"), lit("extra"))
    )
    deduped_df = remove_repeated_lines(docs, batches=2)

    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    result_rows = deduped_df.collect()
    assert {row[2 : 2 + len(CONFLICTING_COLUMNS)] for row in result_rows} == {
        CONFLICTING_COLUMNS
    }
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result_rows]
    assert sorted(actual, key=str) == brute_force_line_dedup(rows)
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(deduped_df))


def test_empty_input_returns_no_rows(spark):
    assert cleaned(corpus(spark, []), batches=2) == []


def test_index_compacts_levels_and_recovers_from_crash_and_replay(spark, tmp_path):
    def open_index():
        return LineIndex(spark, f"{tmp_path}/it's here", buckets=2, fanout=2)

    index, levels = open_index(), []
    for batch_id in range(5):
        if batch_id == 3:
            with crashing(Journal, "append", before=True):
                index.add(batch_id, holders(spark, 99, (0, 100)))
            index = open_index()
            index.add(2, holders(spark, 99, (0, 100)))
        index.add(batch_id, holders(spark, batch_id, (batch_id, batch_id + 3)))
        levels.append([run.level for run in index.runs])

    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0], [2, 0]]
    expected_counts = [(1, 2, 1), (2, 3, 2), (3, 3, 3), (4, 3, 4), (5, 2, 4)]
    assert (
        collect_sorted_tuples(index.repeated(2), "high", "documents", "keeper")
        == expected_counts
    )
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="batch 5"):
        index.add(6, holders(spark, 6, (0, 1)))

    unseen_df = index.unseen(holders(spark, 5, (0, 9)).repartition(2, "high", "low"))
    plan = get_physical_plan(unseen_df)
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
    assert collect_sorted_tuples(unseen_df, "high") == [(7,), (8,)]
