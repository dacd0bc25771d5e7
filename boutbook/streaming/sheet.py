"""Streaming jobs that build the cleaned sheet and apply corrections to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sha2, struct
from pyspark.sql.streaming import DataStreamWriter

from boutbook.operators.cleaning import (
    clean_and_add_name_keys,
    clean_sheet,
    with_name_keys,
)
from boutbook.operators.corrections import (
    PATCH_COLUMNS,
    build_match_patches,
    prepare_sheet,
    unusable_corrections,
    apply_patches,
)
from boutbook.operators.participants import with_keyed_participant_ids
from boutbook.scale.joins import lookup
from boutbook.schemas import BINARY, TEXT, record
from boutbook.session import overridden
from boutbook.sources.batch_log import BatchLog, DeduplicatedLog
from boutbook.sources.keyed_table import KeyedTable
from boutbook.sources.tables import cached, create_local_dataframe, union_all
from boutbook.sources.workbooks import (
    DecodedWorkbooks,
    empty_files,
    read_files,
    save_uploads,
    stream_files,
    workbook_scan_settings,
)
from boutbook.streaming.job import StreamJob, version_of


class WorkbookIntake(StreamJob):
    """Ingests workbooks from ``inbox``, deduplicates them by content, and appends cleaned rows."""

    def __init__(self, spark: SparkSession, folder: str, inbox: str) -> None:
        super().__init__(spark, folder)
        self._inbox = inbox
        self._contents = DeduplicatedLog(spark, f"{folder}/contents", "content_sha256")
        self._empty = DeduplicatedLog(spark, f"{folder}/empty_files", "path")
        self._rows = BatchLog(spark, f"{folder}/rows")
        self._rejected = BatchLog(spark, f"{folder}/rejected")

    def arrivals(self, **options: str) -> DataFrame:
        """Read the inbox as a stream of files."""
        return stream_files(self.spark, self._inbox, **options)

    def land(self, uploads_df: DataFrame) -> DataFrame:
        save_uploads(uploads_df, self._inbox)
        return self.arrivals()

    def catch_up(self, stream_df: DataFrame) -> None:
        # A file source uses the config of the session that created it, not the query's copy.
        with overridden(self.spark, workbook_scan_settings(self.spark)):
            super().catch_up(stream_df)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def read(self) -> DataFrame:
        if self._rows.exists():
            return self._rows.read()
        empty_df = create_local_dataframe(
            self.spark, [], record(content_sha256=TEXT, content=BINARY)
        )
        return self._cleaned_rows(DecodedWorkbooks(empty_df))

    def rejected(self) -> DataFrame:
        """Return the files that produced no rows, with the reason in ``status``."""
        return self._rejected.read()

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        # Deduplicate using only the digest and path to avoid shuffling file contents.
        by_digest = files_df.groupBy(sha2("content", 256).alias("content_sha256"))
        deduplicated_df = by_digest.agg(F.min("path").alias("path"))
        new_files_df = self._contents.write_unseen(batch_id, deduplicated_df)
        empty_files_df = self._empty.write_unseen(
            batch_id, empty_files(read_files(self.spark, self._inbox))
        )
        workbooks = DecodedWorkbooks(files_df.join(new_files_df, "path"))
        with cached(workbooks.records):
            self._rejected.write(
                batch_id, union_all(workbooks.rejected(), empty_files_df)
            )
            self._rows.write(batch_id, self._cleaned_rows(workbooks))

    @staticmethod
    def _cleaned_rows(workbooks: DecodedWorkbooks) -> DataFrame:
        return clean_sheet(workbooks.rows(), also_keep=["content_sha256", "sheet_row"])


class MatchLinker(StreamJob):
    """Cleans, corrects and links incoming sheet rows, and appends them to a table.

    Participant ids are derived from participant keys, so the job is stateless.
    """

    def __init__(
        self, spark: SparkSession, folder: str, corrections: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._corrections = corrections

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        linked_df = with_keyed_participant_ids(
            prepare_sheet(stream_df, self._corrections)
        )
        return linked_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/matches"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/matches")


class SheetPatcher(StreamJob):
    """Applies incoming corrections to a stored, cleaned sheet, rewriting only affected matches.

    Each row stores the latest correction applied to each cell, so a late-arriving correction with
    a lower ``seq`` is ignored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._sheet = KeyedTable(spark, f"{folder}/sheet", ["match_id"])
        self._unusable = BatchLog(spark, f"{folder}/unusable_corrections")

    def load(self, raw_sheet: DataFrame) -> None:
        """Store the initial sheet to be patched. This is a no-op if one is already stored."""
        null_patch = lit(None).cast("struct<seq: bigint, value: string>")
        cleaned_df = clean_and_add_name_keys(raw_sheet)
        self._sheet.upsert(
            0, cleaned_df.withColumns(dict.fromkeys(PATCH_COLUMNS, null_patch))
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._patch)

    def read(self) -> DataFrame:
        return self._sheet.read().drop(*PATCH_COLUMNS)

    def unusable(self) -> DataFrame:
        """Return the invalid corrections received so far, with the reason in ``fault``."""
        return self._unusable.read()

    def _patch(self, corrections: DataFrame, batch_id: int) -> None:
        self._unusable.write(batch_id, unusable_corrections(corrections))
        new_patches = struct(*PATCH_COLUMNS).alias("new")
        patches_df = build_match_patches(corrections).select("match_id", new_patches)
        latest_patches = {
            name: expr(f"greatest({name}, new.{name})") for name in PATCH_COLUMNS
        }
        affected_df = lookup(
            self._sheet.read(corrections), patches_df, ["match_id"], "inner"
        )
        patched_df = apply_patches(affected_df.withColumns(latest_patches).drop("new"))
        self._sheet.upsert(version_of(batch_id), with_name_keys(patched_df))
