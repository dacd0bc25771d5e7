"""SQL parity tests for the corpus queries and end-to-end tests for the pipeline."""

from importlib.resources import files

import pytest

import corpus_pipeline
from boutbook.llm import queries
from boutbook.queries.catalog import load_equivalent_sql
from boutbook.sources.scratch import OUTPUT_SETTING
from boutbook.sources.tables import create_local_dataframe
from tests.llm.support import (
    ITEMS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.mark.parametrize(
    "name", sorted(sql_file.stem for sql_file in files(queries).glob("*.sql"))
)
def test_query_matches_equivalent_sql(spark, medium_dir, name):
    query = getattr(queries, name)
    assert_same_rows(
        query(spark, medium_dir), run_sql(medium_dir, load_equivalent_sql(query))
    )


def write_inputs(spark, data_dir, rows, labels, benchmark_items):
    docs = with_conflicting_columns(documents(spark, *rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_dataframe(spark, benchmark_items, ITEMS_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs


def test_each_stage_drops_only_expected_documents(spark, tmp_path, configure):
    # "zorblat" is a placeholder for a toxic word.
    texts = [make_random_text(n, 80) for n in range(60)] + [
        f"{make_random_text(n, 80)} zorblat" for n in range(60, 80)
    ]
    benchmark_text = make_random_text(500, 20)
    texts += [
        texts[0],
        replace_random_words(texts[1], 1, 0),
        f"{make_random_text(501, 80)} {benchmark_text}",
        None,
    ]
    labels = [(doc_id, int(doc_id >= 60)) for doc_id in range(78)]
    docs = write_inputs(
        spark, tmp_path, enumerate(texts), labels, [(1, benchmark_text)]
    )
    configure({OUTPUT_SETTING: f"{tmp_path}/out"})
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    remaining_ids = set(range(len(texts)))
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(60, 80), [80], [81], [82]]
    ):
        remaining_ids -= set(dropped_ids)
        stage_df = spark.read.parquet(f"{tmp_path}/out/*/{stage_name}")
        assert stage_df.columns == docs.columns
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


def test_pipeline_handles_nulls_duplicates_and_long_texts(spark, tmp_path):
    text = make_random_text(1, 80)
    benchmark_text = make_random_text(2, 20)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (None, make_random_text(3, 80)),
        (2, None),
        (3, ""),
        (4, benchmark_text),
    ]
    rows.append((5, make_random_text(4, 50_000)))
    labels = [(None, 1), (1, None), (5, 0), (5, 0)]
    write_inputs(
        spark, tmp_path, rows, labels, [(None, benchmark_text), (7, None), (7, None)]
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    totals = collect_sorted_tuples(
        packed_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert [doc_id for doc_id, _, _ in totals] == [1, 2, 5, None]
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert queries.shard_placements(spark, str(tmp_path)).count() == 0
