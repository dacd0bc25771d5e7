"""Spark session configuration tuned for these jobs. Results are the same with any other session."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat their stages, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile longer methods, so very wide sheets run faster with smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
DISK_SETTINGS = {
    # Snappy leaves UUID strings at full size, whereas zstd halves them.
    "spark.sql.parquet.compression.codec": "zstd",
    # Spark otherwise keeps a finished action's shuffle files until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("boutbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def reduce_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each action."""
    overrides = {
        name: value
        for name, value in DISK_SETTINGS.items()
        if spark.conf.get(name) != value
    }
    return overridden(spark, overrides)


def spares_disk(func: Callable) -> Callable:
    """Wrap a function that takes a SparkSession or DataFrame in :func:`reduce_disk_usage`."""

    @wraps(func)
    def wrapper(*args, **kwargs):
        all_args = (*args, *kwargs.values())
        spark_or_df = next(
            value for value in all_args if isinstance(value, (SparkSession, DataFrame))
        )
        with reduce_disk_usage(
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        ):
            return func(*args, **kwargs)

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
