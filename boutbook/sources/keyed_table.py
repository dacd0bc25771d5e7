"""Upserts into plain Parquet, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct
from pyspark.sql.types import IntegralType, StructType

from boutbook.functions.ids import row_hash
from boutbook.scale.joins import lookup
from boutbook.scale.seeks import MAX_VALUES, Seek, seek_filters
from boutbook.scale.sieve import selective_semi_join, lookup_few
from boutbook.schemas import LONG, TEXT, record
from boutbook.sources.files import Folder, Journal
from boutbook.sources.tables import observe_row_count

# Compaction rewrites the base part only once the deltas reach this fraction of its row count.
REWRITE_RATIO = 0.25
# Rows per Parquet page, the smallest unit read by a key lookup.
PAGE_SETTING = "spark.boutbook.pageRows"
DEFAULT_PAGE_ROWS = 256
# Below this page count, a full scan is faster than a seek.
MIN_SEEK_PAGES = 64
# Reading a page also loads its column's dictionary, so keep dictionaries small.
DICTIONARY_OPTIONS = {
    "parquet.dictionary.page.size": 64 * 1024,
    "parquet.enable.dictionary#_order": False,
}
# Parts with at least this many files also store a per-file min/max key index for file pruning.
MIN_FILES_FOR_RANGE_INDEX = 32
FILE_RANGES_SCHEMA = record(file=TEXT, low=LONG, high=LONG)
# Spark ignores underscore-prefixed folders when reading a table.
FILE_RANGES_FOLDER = "_files/spans"
# Maximum number of explicit file paths per part. Above this, the whole folder is read.
MAX_EXPLICIT_FILES = 10_000


class _Part(NamedTuple):
    """A Parquet folder holding the merged result of versions ``first`` through ``last``."""

    first: int
    last: int
    rows: int
    spanned_files: int = 0

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}"


class KeyedTable:
    """A versioned table in which each upsert replaces all rows for the keys it contains.

    Each version writes only its own rows and is committed once recorded in the journal, so upserts
    are crash-safe and idempotent. Parts are sorted by key, so a batch reads only the files and
    pages that contain its keys. Parts are compacted when their count exceeds ``max_parts``.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], max_parts: int = 16
    ) -> None:
        self._spark = spark
        self._root = f"{folder}/parts"
        self._keys = keys
        self._max_parts = max_parts
        self._journal = Journal(spark, f"{folder}/journal")
        self._written: set[str] = set()

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        parts, _ = self._committed()
        return parts[-1].last if parts else None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to rows whose key is in ``keys``."""
        parts, schema = self._committed()
        if not parts:
            raise FileNotFoundError(f"nothing has been stored in {self._root}")
        return self._net_rows(parts, schema, keys).drop("_version", "_order")

    def upsert(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as ``version``, unless the table is already at or past that version."""
        parts, _ = self._committed()
        if parts and parts[-1].last >= version:
            return
        df = df.select(
            "*", lit(version).cast("long").alias("_version"), self._order(df)
        )
        if len(parts) >= self._max_parts:
            # Parts superseded by the previous compaction no longer have active readers.
            self.expire()
        parts.append(self._write(version, version, df))
        if len(parts) > self._max_parts:
            delta_row_count = sum(part.rows for part in parts[1:])
            start = 0 if delta_row_count >= REWRITE_RATIO * parts[0].rows else 1
            compacted_df = self._net_rows(parts[start:], df.schema)
            parts[start:] = [self._write(parts[start].first, version, compacted_df)]
        self._journal.append({"parts": parts, "schema": df.schema.jsonValue()})

    def retired(self) -> list[str]:
        """Return the paths of parts that are no longer referenced and can be deleted."""
        active_names = {part.name for part in self._committed()[0]}
        stored_names = Folder(self._spark, self._root).names()
        return [
            f"{self._root}/{name}" for name in stored_names if name not in active_names
        ]

    def expire(self) -> None:
        """Delete only the :meth:`retired` parts that this instance wrote and therefore owns."""
        for path in self._written.intersection(self.retired()):
            self._remove(path)

    def _committed(self) -> tuple[list[_Part], StructType]:
        entry = self._journal.latest()
        if entry is None:
            return [], StructType()
        return [_Part(*part) for part in entry["parts"]], StructType.fromJson(
            entry["schema"]
        )

    def _net_rows(
        self, parts: Sequence[_Part], schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame:
        rows_per_page, seek = self._page_rows(), None

        def count_pages(selected_parts: Sequence[_Part]) -> int:
            return sum(part.rows for part in selected_parts) // rows_per_page

        if keys is not None:
            keys = keys.select(
                *(col(key).cast(schema[key].dataType) for key in self._keys)
            )
            if count_pages(parts) >= MIN_SEEK_PAGES:
                seek = seek_filters(
                    keys.select(self._order(keys)), min(count_pages(parts), MAX_VALUES)
                )
        paths_by_part = {part: self._sources(part, seek) for part in parts}

        def scan_parts(selected_parts: Sequence[_Part]) -> DataFrame:
            paths = (path for part in selected_parts for path in paths_by_part[part])
            df = self._spark.read.schema(schema).parquet(*paths)
            if seek and count_pages(selected_parts) >= MIN_SEEK_PAGES:
                df = df.filter(seek.rows)
            return df if keys is None else selective_semi_join(df, keys, self._keys)

        if len(parts) == 1:
            return scan_parts(parts)
        # Join on a struct. If this join were partitioned on the raw key columns, a downstream join
        # on them would share its stage, and Spark could not split skewed keys in either join.
        key = struct(*self._keys).alias("_key")
        latest_df = (
            scan_parts(parts[1:]).groupBy(key).agg(F.max("_version").alias("_latest"))
        )
        # Superseded rows are rare in a full scan but common in a key lookup.
        join_fn = lookup_few if keys is None else lookup
        joined_df = join_fn(scan_parts(parts).select("*", key), latest_df, ["_key"])
        return joined_df.filter("_latest IS NULL OR _latest = _version").drop(
            "_key", "_latest"
        )

    def _sources(self, part: _Part, seek: Seek | None) -> list[str]:
        """Return the files that may match ``seek``, or the part's folder if under half are pruned."""
        path = self._path(part)
        max_files = min(part.spanned_files // 2, MAX_EXPLICIT_FILES)
        if not (seek and max_files):
            return [path]
        ranges_df = self._spark.read.schema(FILE_RANGES_SCHEMA).parquet(
            f"{path}/{FILE_RANGES_FOLDER}"
        )
        matches = ranges_df.filter(seek.spans).take(max_files + 1)
        return (
            [path]
            if len(matches) > max_files
            else [f"{path}/{row.file}" for row in matches]
        )

    def _order(self, df: DataFrame) -> Column:
        """Build the sort key. A single integer key is not hashed, so recent ids stay clustered."""
        first_key, *other_keys = self._keys
        if other_keys or not isinstance(df.schema[first_key].dataType, IntegralType):
            return row_hash(self._keys).alias("_order")
        return coalesce(col(first_key).cast("long"), lit(-(2**63))).alias("_order")

    def _page_rows(self) -> int:
        return int(self._spark.conf.get(PAGE_SETTING, str(DEFAULT_PAGE_ROWS)))

    def _write(self, first_version: int, last_version: int, df: DataFrame) -> _Part:
        # Salt with the source partition id so a hot key stays spread over as many tasks as before.
        output_df = df.withColumn("_origin", spark_partition_id())
        output_df = output_df.repartitionByRange("_order", "_origin").drop("_origin")
        output_df, get_row_count = observe_row_count(output_df)
        options = DICTIONARY_OPTIONS | {
            "parquet.page.row.count.limit": self._page_rows()
        }
        path = self._path(_Part(first_version, last_version, 0))
        output_df.sortWithinPartitions("_order").write.options(**options).parquet(
            path, "overwrite"
        )
        self._written.add(path)
        return _Part(
            first_version, last_version, get_row_count(), self._write_spans(path)
        )

    def _write_spans(self, path: str) -> int:
        """Write per-file key ranges if the part has enough files; return the number indexed."""
        file_count = Folder(self._spark, path).count("*.parquet")
        if file_count < MIN_FILES_FOR_RANGE_INDEX:
            return 0
        part_df = self._spark.read.schema(record(_order=LONG)).parquet(path)
        ranges_df = part_df.groupBy("_metadata.file_name").agg(
            F.min("_order"), F.max("_order")
        )
        ranges_df.toDF(*FILE_RANGES_SCHEMA.names).write.parquet(
            f"{path}/{FILE_RANGES_FOLDER}"
        )
        return file_count

    def _remove(self, path: str) -> None:
        self._written.remove(path)
        Folder(self._spark, path).remove()

    def _path(self, part: _Part) -> str:
        return f"{self._root}/{part.name}"
