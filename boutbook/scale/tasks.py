"""Partition sizing that keeps task size bounded as a job's input grows.

Spark sizes tasks by compressed bytes, but a sort or aggregation needs about ten times that much
memory. Spark also never splits a row group or adds shuffle partitions for an aggregate.
"""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from boutbook.session import overridden, get_shuffle_partitions

# Target compressed bytes of table or shuffle input per task.
TASK_BYTES_SETTING = "spark.boutbook.taskBytes"
DEFAULT_TASK_BYTES = "16m"
# Spark's size limits for file scan partitions and coalesced shuffle partitions.
PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def limit_task_size(
    spark: SparkSession, shuffle_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes so that more data produces more tasks, not larger ones.

    ``shuffle_bytes`` is the approximate size of the large shuffles in the ``with`` block; Spark
    coalesces the partitions of smaller ones. Existing settings for smaller tasks or more
    partitions are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_bytes = parse_bytes(spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    settings = {
        **{
            name: min(max_bytes, parse_bytes(spark.conf.get(name)))
            for name in PARTITION_SIZE_SETTINGS
        },
        # Scans read whole row groups, so write row groups smaller than the task size.
        "parquet.block.size": max_bytes // 4,
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), shuffle_bytes // max_bytes
        ),
    }
    return overridden(spark, {name: str(value) for name, value in settings.items()})
