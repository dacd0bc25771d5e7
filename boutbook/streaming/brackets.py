"""Streaming job that incrementally updates bracket documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from boutbook.operators.brackets import (
    as_json,
    get_display_names,
    document,
    select_entities,
    collect_slots,
    with_slots,
)
from boutbook.scale.joins import semi_join, lookup
from boutbook.schemas import MODEL_TABLES, Model
from boutbook.session import spares_disk, reduce_disk_usage
from boutbook.sources.keyed_table import KeyedTable
from boutbook.sources.scratch import materialize, temporary_path, working_space
from boutbook.streaming.job import StreamJob, version_of

RESULT_COLUMNS = MODEL_TABLES["participant_match"].schema.names


class BracketFeed(StreamJob):
    """Re-renders a match's document whenever a result for that match arrives.

    Results for known matches are stored as rows, so each side can arrive in a different batch.
    Matches and display names are resolved from ``model`` once, at initialization.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Model) -> None:
        super().__init__(spark, folder)
        self._results = KeyedTable(spark, f"{folder}/results", ["match_id"])
        self._documents = KeyedTable(spark, f"{folder}/documents", ["match_id"])
        self._matches = KeyedTable(spark, temporary_path(spark), ["match_id"])
        self._matches.upsert(0, select_entities(model, "match", "round"))
        self._names = KeyedTable(spark, temporary_path(spark), ["participant_id"])
        self._names.upsert(0, get_display_names(model))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(RESULT_COLUMNS).writeStream.foreachBatch(self._render)

    def read(self) -> DataFrame:
        return self._documents.read()

    def _render(self, batch_df: DataFrame, batch_id: int) -> None:
        with reduce_disk_usage(self.spark), working_space(self.spark):
            self._store(batch_df, batch_id)

    @spares_disk
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Render and upsert a micro-batch, which uses a different session from the stored tables."""
        matches = materialize(self._matches.read(batch_df))
        results = semi_join(batch_df, matches, ["match_id"])
        if self._results.version() is not None:
            results = results.union(self._results.read(batch_df))
        # This is the full, deduplicated set of results for the batch's matches, even on replay.
        results = materialize(results.distinct())
        self._results.upsert(version_of(batch_id), results)

        documents = (
            with_slots(
                lookup(results, matches, ["match_id"], "inner"),
                self._names.read(results),
            )
            .groupBy("match_id", "round")
            .agg(
                expr("min(next_match_id) FILTER (WHERE is_winner) AS next_match_id"),
                collect_slots(),
            )
            .withColumn("document", document())
            .select("match_id", as_json("document"))
        )
        self._documents.upsert(version_of(batch_id), documents)
