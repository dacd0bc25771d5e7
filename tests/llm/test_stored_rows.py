"""Test that row marks are applied at scan time, so deduplication avoids shuffling document text."""

import pytest
from pyspark.sql.functions import array, explode, expr, rand, when

from boutbook.llm import stored_rows
from boutbook.llm.exact_dedup import drop_exact_copies
from boutbook.llm.near_dedup import drop_near_copies
from boutbook.llm.shared_folder import arrow_reaches
from boutbook.llm.stored_rows import StoredRows
from boutbook.sources.files import Folder
from tests.llm.support import make_random_text
from tests.support.compare import get_physical_plan, collect_sorted_tuples


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_with_mark_marks_correct_rows_regardless_of_file_splits(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(stored_rows, "STRETCH_ROWS", 700)
    source_df = spark.range(0, 6_000, 1, 3).selectExpr(
        "id", "id % 2 AS part", "'own' AS _metadata"
    )
    source_df.write.partitionBy("part").option("parquet.block.size", 2_000).parquet(
        f"{tmp_path}/a b"
    )
    df = spark.read.parquet(f"{tmp_path}/a b").filter("id >= 50").drop("part")
    stored = StoredRows.of(df)
    assert stored.rows is df

    should_mark = expr("id % 3 = 0 AND id < 4500")
    marked_df = stored.with_mark(
        df.select("id", stored.place).filter(should_mark), array("id"), "mark"
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert collect_sorted_tuples(marked_df) == collect_sorted_tuples(
        df.withColumn("mark", when(should_mark, array("id")))
    )
    assert "Exchange" not in get_physical_plan(marked_df)


def test_materializes_input_with_repeated_source_rows_or_nondeterministic_filter(
    spark, tmp_path
):
    spark.range(5).write.parquet(path := f"{tmp_path}/table")
    source_df = spark.read.parquet(path)
    duplicated_dfs = [
        spark.read.parquet(path, path),
        source_df.select(explode(array("id", "id"))),
    ]
    for df in (
        *duplicated_dfs,
        source_df.union(source_df),
        source_df.filter(rand() < 2),
    ):
        stored = StoredRows.of(df)
        assert stored.rows is not df
        assert stored.rows.select(stored.place).distinct().count() == df.count()


def test_raises_when_task_cannot_read_marks(spark, monkeypatch):
    monkeypatch.setattr(Folder, "add_text", lambda folder, name, text: None)
    stored = StoredRows.of(spark.range(3))
    with pytest.raises(Exception, match="can't read the shared folder"):
        stored.without(stored.rows.select(stored.place)).collect()


def test_arrow_supports_mounted_paths_but_not_unknown_schemes():
    assert arrow_reaches("file:/shared/a b") and arrow_reaches("/shared")
    assert not arrow_reaches("unheard://store/shared")


@pytest.mark.parametrize("drop_copies", [drop_exact_copies, drop_near_copies])
def test_deduplication_does_not_shuffle_non_candidate_texts(
    spark, folder_of, configure, drop_copies
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_texts = [make_random_text(seed, 20_000) for seed in range(30)]
    docs = spark.read.parquet(
        f"{folder_of(long_texts + [make_random_text(99, 30)] * 3)}/documents.parquet"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert collect_sorted_tuples(drop_copies(docs)) == [
        *enumerate(long_texts),
        (30, make_random_text(99, 30)),
    ]
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < 0.1 * sum(map(len, long_texts))
    )
