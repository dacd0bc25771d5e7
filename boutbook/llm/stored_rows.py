"""Attach per-row values (marks) to a stored table at scan time, without shuffling its rows.

A row's location (``place``) is its file and row index. Marks are written to the shared folder,
partitioned by file and row range (``stretch``), and each task of a later scan reads the marks for
its own rows. No text is shuffled, nothing is broadcast, and the query plan is independent of the
number of marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from boutbook.functions.text import quoted
from boutbook.llm.rows import unique_column_name
from boutbook.llm.shared_folder import resolve_arrow_path, arrow_reaches
from boutbook.sources.files import Folder
from boutbook.sources.scratch import materialize, temporary_path

STRETCH_ROWS = 2**17
# Row group size for marks. Within a partition, a task decodes only the row groups it needs.
ROW_GROUP_BYTES = 4 * 2**20
# Distinguishes a folder with no marks from one that an executor can't access.
COMPLETION_MARKER = "_COMPLETE"
ROW_WISE_PLAN_NODES = ("Project", "Filter", "SubqueryAlias", "View")


@dataclass(frozen=True)
class StoredRows:
    """Wraps a DataFrame in which each row has a unique location that is stable across scans."""

    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "StoredRows":
        """Wrap a Parquet scan as is, even if filtered or projected; materialize anything else."""
        return cls(df if _reads_each_row_once(df) else materialize(df))

    @property
    def place(self) -> Column:
        """The row location column ``place``, to be selected from ``rows``."""
        metadata = self.rows.metadataColumn("_metadata")
        range_id = xxhash64(
            metadata["file_path"], floor(metadata["row_index"] / STRETCH_ROWS)
        )
        location = struct(
            range_id.alias("stretch"), metadata["row_index"].alias("position")
        )
        return location.alias("place")

    def with_mark(self, marks_df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the ``value`` of the mark matching each row's ``place``.

        Expects at most one mark per row. Unmatched rows get null.
        """
        spark = marks_df.sparkSession
        folder = temporary_path(marks_df.sparkSession)
        if not arrow_reaches(folder):
            return self._joined(marks_df, value, name)
        partitioned_df = marks_df.select("place.*", value.alias("mark")).repartition(
            "stretch"
        )
        writer = partitioned_df.sortWithinPartitions(
            "stretch", "position"
        ).write.partitionBy("stretch")
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        Folder(spark, folder).add_text(COMPLETION_MARKER, "")
        mark_type = partitioned_df.schema.toNullable()["mark"].dataType
        schema = pa.schema({"position": pa.int64(), "mark": to_arrow_type(mark_type)})

        def lookup_marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            filesystem, root = resolve_arrow_path(folder)
            if not filesystem.get_file_info(f"{root}/{COMPLETION_MARKER}").is_file:
                raise FileNotFoundError(
                    f"this executor can't read the shared folder {folder}"
                )
            for locations in batches:
                range_ids, positions = locations.flatten()
                starts = np.flatnonzero(np.diff(range_ids.to_numpy())) + 1
                for start, end in pairwise([0, *starts, len(locations)]):
                    path = f"{root}/stretch={range_ids[start].as_py()}"
                    yield _read_marks_at(filesystem, path, schema, positions[start:end])

        # Spark would re-evaluate a deterministic UDF for each filter on its result.
        lookup_udf = arrow_udf(lookup_marks, mark_type).asNondeterministic()
        return self.rows.withColumn(name, lookup_udf(self.place))

    def without(self, marks_df: DataFrame) -> DataFrame:
        """Return the rows whose ``place`` is not in ``marks_df``."""
        drop_flag = unique_column_name(self.rows, "_goes")
        return (
            self.with_mark(marks_df, lit(True), drop_flag)
            .where(col(drop_flag).isNull())
            .drop(drop_flag)
        )

    def texts_of(self, marks_df: DataFrame, column: str) -> DataFrame:
        """Return the ``text`` of each marked row, along with ``column`` from its mark."""
        marked_df = self.with_mark(
            marks_df, col(column), name := unique_column_name(self.rows, column)
        )
        return marked_df.where(col(name).isNotNull()).select(
            col(name).alias(column), "text"
        )

    def _joined(self, marks_df: DataFrame, value: Column, name: str) -> DataFrame:
        """Attach marks with a shuffle join, the fallback when only Hadoop can read the folder."""
        join_key = unique_column_name(self.rows, "_place")
        marks_df = marks_df.select(
            col("place").alias(join_key), value.alias(name)
        ).hint("shuffle_hash")
        joined_df = self.rows.withColumn(join_key, self.place).join(
            marks_df, join_key, "left"
        )
        return joined_df.select(*map(quoted, self.rows.columns), name)


def _read_marks_at(
    filesystem: fs.FileSystem, path: str, schema: pa.Schema, positions: pa.Array
) -> pa.Array:
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        return pa.nulls(len(positions), schema.field("mark").type)
    in_range = (pc.field("position") >= pc.min(positions)) & (
        pc.field("position") <= pc.max(positions)
    )
    marks = pq.read_table(
        path, schema=schema, filesystem=filesystem, filters=in_range, use_threads=False
    )
    return (
        marks["mark"].combine_chunks().take(pc.index_in(positions, marks["position"]))
    )


def _reads_each_row_once(df: DataFrame) -> bool:
    """Return whether ``df`` scans distinct Parquet files with only deterministic row-wise steps."""
    plan = df._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ROW_WISE_PLAN_NODES:
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return len(plan.relation().inputFiles()) == len(df._jdf.inputFiles())
