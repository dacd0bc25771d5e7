"""Incremental index of the lines in a corpus, stored as LSM-style levelled runs of line hashes.

A run is a Parquet table bucketed and sorted by hash. Each batch is repartitioned once to match
those buckets and then sort-merge joined with every run, so lookups never shuffle the index.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boutbook.schemas import LONG, record
from boutbook.session import get_shuffle_partitions
from boutbook.sources.files import Folder, Journal
from boutbook.sources.tables import cached, create_local_dataframe, union_all

HASH_COLUMNS = ["high", "low"]
# Line hash, number of documents containing the line, and their maximum doc_id.
LINE_COUNT_SCHEMA = record(high=LONG, low=LONG, documents=LONG, keeper=LONG)
FANOUT = 3


class IndexRun(NamedTuple):
    """A directory of counts for new lines (``firsts``) and already indexed lines (``recounts``)."""

    name: str
    level: int


class LineIndex:
    """Persistent index of each line's document frequency, updated one batch at a time.

    Each hash appears in the ``firsts`` table of exactly one run. Each batch adds a run to level 0.
    Every ``fanout`` batches, level 0 is compacted into the single run of level 1; every ``fanout``
    such compactions, level 1 is compacted into level 2, and so on. A batch is committed only once
    the journal lists its run, so writes are atomic and replays are idempotent. Concurrent writers
    are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        buckets: int | None = None,
        fanout: int = FANOUT,
    ) -> None:
        if fanout < 2:
            raise ValueError(
                "a level must be at least twice the size of the one before"
            )
        self._spark = spark
        self._folder = index_dir
        self._fanout = fanout
        self._journal = Journal(spark, f"{index_dir}/journal")
        state = self._journal.latest() or {}
        self._buckets = state.get("buckets", buckets or get_shuffle_partitions(spark))
        self._written: set[IndexRun] = set()
        self.batches: int = state.get("batches", 0)
        self.runs = [IndexRun(*run) for run in state.get("runs", ())]

    def add(self, batch_id: int, doc_lines: DataFrame) -> None:
        """Index a batch of distinct ``doc_id, high, low`` rows. Batch ids start at 0."""
        if batch_id < self.batches:
            return
        if batch_id > self.batches:
            raise ValueError(
                f"batch {self.batches} must be added before batch {batch_id}"
            )
        self._compact()
        line_counts = doc_lines.selectExpr(
            *HASH_COLUMNS, "1L AS documents", "doc_id AS keeper"
        )
        with cached(self._dealt(_merge_line_counts(line_counts))) as line_counts:
            run = self._new_run(0, self.unseen(line_counts))
            recounts = line_counts.join(
                self._firsts(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
            recounts.write.parquet(self._path(run, "recounts"))
        self._commit([*self.runs, run], batch_id + 1)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose hash is not yet indexed."""
        for run in self.runs:
            lines = lines.join(
                self._firsts(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        return lines

    def repeated(self, min_documents: int) -> DataFrame:
        """Return the counts of lines that appear in at least ``min_documents`` documents.

        Consume the result before the next :meth:`add`, which may compact the underlying files.
        """
        run_counts = [create_local_dataframe(self._spark, [], LINE_COUNT_SCHEMA)]
        for run in self.runs:
            recounts = self._dealt(self._recounts(self.runs)).toDF(
                *HASH_COLUMNS, "more", "later_keeper"
            )
            run_counts.append(
                self._firsts(run)
                .join(recounts.hint("merge"), HASH_COLUMNS, "left")
                .selectExpr(
                    *HASH_COLUMNS,
                    "documents + zeroifnull(more) AS documents",
                    "greatest(keeper, later_keeper) AS keeper",
                )
            )
        return union_all(*run_counts).filter(col("documents") >= min_documents)

    def _compact(self) -> None:
        level = 0
        while self.batches and self.batches % self._fanout ** (level + 1) == 0:
            level += 1
        source_runs = [run for run in self.runs if run.level <= level]
        if not level or len(source_runs) < 2:
            return
        merged = self._new_run(
            level, self._dealt(union_all(*map(self._firsts, source_runs)))
        )
        self._recounts(source_runs).write.parquet(self._path(merged, "recounts"))
        self._commit(
            [*(run for run in self.runs if run not in source_runs), merged],
            self.batches,
        )
        for run in self._written.intersection(source_runs):
            Folder(self._spark, self._path(run)).remove()

    def _commit(self, runs: list[IndexRun], num_batches: int) -> None:
        self._journal.append(
            {"buckets": self._buckets, "batches": num_batches, "runs": runs}
        )
        self.runs, self.batches = runs, num_batches

    def _dealt(self, line_counts: DataFrame) -> DataFrame:
        return line_counts.repartition(self._buckets, *HASH_COLUMNS)

    def _new_run(self, level: int, line_counts: DataFrame) -> IndexRun:
        run = IndexRun(uuid.uuid4().hex, level)
        writer = line_counts.write.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(
            *HASH_COLUMNS
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=self._path(run, "firsts"))
        self._written.add(run)
        return run

    def _firsts(self, run: IndexRun) -> DataFrame:
        columns = ", ".join(HASH_COLUMNS)
        path = self._path(run, "firsts").replace("'", r"\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({LINE_COUNT_SCHEMA.toDDL()}) USING parquet CLUSTERED BY ({columns})"
                f" SORTED BY ({columns}) INTO {self._buckets} BUCKETS LOCATION '{path}'"
            )
            return self._spark.table(name)

    def _recounts(self, runs: list[IndexRun]) -> DataFrame:
        paths = (self._path(run, "recounts") for run in runs)
        return _merge_line_counts(
            self._spark.read.schema(LINE_COUNT_SCHEMA).parquet(*paths)
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
        leaves the data files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _path(self, run: IndexRun, table: str = "") -> str:
        return Folder(self._spark, f"{self._folder}/runs/{run.name}/{table}").absolute()


def _merge_line_counts(line_counts: DataFrame) -> DataFrame:
    return line_counts.groupBy(*HASH_COLUMNS).agg(
        F.sum("documents").alias("documents"),
        F.max("keeper").cast("long").alias("keeper"),
    )
