"""Utilities for reading and writing Parquet tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boutbook.sources.files import Folder

Result = TypeVar("Result")

# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 512 * 1024


def read_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose rows are expensive to process.

    A table with fewer input splits than the cluster has cores is repartitioned to increase
    parallelism. Larger tables are read without a shuffle.
    """
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_splits >= num_cores:
        return df
    num_tasks = min(num_cores, Folder(spark, path).size() // MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks, "_metadata.row_index")
        if num_tasks > num_splits
        else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows. Arrow avoids Python tasks and gives it a known size."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting existing output, and return the written table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table to ``folder/<name>`` concurrently and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = {
        name: partial(write_table, df, f"{folder}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, writes)


def text_compression_options(codec: str) -> dict[str, str]:
    """Return CSV/JSON writer options. Gzip's fastest level saves nearly as much as its default."""
    return {"compression": codec, "zlib.compress.level": "BEST_SPEED"}


def require_no_path_overlap(inputs: Iterable[DataFrame], output_dir: str) -> None:
    """Raise if ``output_dir`` contains an input, which Spark would delete before reading it."""
    for df in inputs:
        output_path = Folder(df.sparkSession, output_dir).absolute()
        if any(f"{root}/".startswith(f"{output_path}/") for root in _root_paths(df)):
            raise ValueError(
                f"{output_dir} holds one of the job's inputs; write to another folder"
            )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    return sum(Folder(df.sparkSession, root).size() for root in set(_root_paths(df)))


def _root_paths(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of a DataFrame's file scans, without listing the files under them."""
    jvm = df.sparkSession._jvm
    datasources = jvm.org.apache.spark.sql.execution.datasources
    as_list = jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for leaf in as_list(df._jdf.queryExecution().analyzed().collectLeaves()):
        if datasources.LogicalRelation._java_lang_class.isInstance(leaf):
            if datasources.HadoopFsRelation._java_lang_class.isInstance(
                leaf.relation()
            ):
                yield from map(str, as_list(leaf.relation().location().rootPaths()))


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently to avoid idle cores between them."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gets its row count after an action."""
    observation = Observation()
    return (
        rows.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
