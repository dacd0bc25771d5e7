"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
any executor, and lets later steps prune columns and choose joins by measured size.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from boutbook.sources.files import Folder
from boutbook.sources.tables import write_table, write_tables

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.boutbook.outputDir"

# The directory of the innermost working_space() block, and the path of each materialize() result.
_subfolder: ContextVar[str] = ContextVar("subfolder", default="")
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured on a cluster.

    In local mode it is optional and defaults to a directory under ``hadoop.tmp.dir``.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{sc._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/boutbook"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for persistent output, under the output directory or shared root."""
    root = spark.conf.get(OUTPUT_SETTING, None) or get_shared_root(spark)
    output_dir = f"{root}/{prefix}-{uuid.uuid4().hex}"
    log.info("Writing to %s", output_dir)
    return output_dir


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path under the shared root that is deleted when the application exits."""
    return f"{_subfolder.get() or _temporary_root(spark, get_shared_root(spark))}/{uuid.uuid4().hex}"


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary data that this thread wrote inside the block."""
    scratch_dir = temporary_path(spark)
    token = _subfolder.set(scratch_dir)
    try:
        yield
    finally:
        _subfolder.reset(token)
        Folder(spark, scratch_dir).remove()


@cache
def _temporary_root(spark: SparkSession, root: str) -> str:
    return Folder(spark, root).new_temporary_folder("scratch")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    materialized_df = write_table(rows, path := temporary_path(rows.sparkSession))
    _paths[materialized_df] = path
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete a :func:`materialize` result that is no longer in use; ignore other DataFrames."""
    if path := _paths.pop(df, None):
        Folder(df.sparkSession, path).remove()


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return write_tables(
        tables, temporary_path(next(iter(tables.values())).sparkSession)
    )


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_numbered(rows: DataFrame, id_column: str) -> DataFrame:
    """Materialize ``rows`` with a unique id, a compact key to shuffle instead of the full row."""
    return materialize(rows.withColumn(id_column, monotonically_increasing_id()))
