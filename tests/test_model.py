import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from boutbook.operators.brackets import flatten_model
from boutbook.scale.tasks import (
    PARTITION_SIZE_SETTINGS,
    TASK_BYTES_SETTING,
    limit_task_size,
)
from boutbook.schemas import MODEL_TABLES
from boutbook.sources.tables import write_table
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import app_model, bout, create_cleaned_sheet


@pytest.fixture(scope="module")
def sheet(spark):
    fall_result = {"type": "Fall", "min": 2.0, "sec": 5.0, "l_score": 0.5}
    return create_cleaned_sheet(
        spark,
        bout(1, "Ann Lee North", "Cy Diaz West", round="Final", **fall_result),
        bout(2, "Ann Lee North", "Bo Kim South", round="SF", mat=1),
        bout(2, "ANN Lee North", "Bo Kim South", round="SF", mat=2),
        bout(3, "Cy Diaz West", "Cy Diaz West", round="pigtail"),
        bout(4, w_score=1.0),
        bout(4, w_score=3.0),
        bout(None, "Dee Fox East", year=2001),
    )


def read_model(spark, model_dir):
    return {name: spark.read.parquet(str(model_dir / name)) for name in MODEL_TABLES}


def get_counts_by_table(report_df, *columns):
    return {
        name: tuple(counts)
        for name, *counts in collect_sorted_tuples(report_df, "table_name", *columns)
    }


def test_limit_task_size_splits_large_file_and_restores_config(
    spark, configure, tmp_path
):
    configure({TASK_BYTES_SETTING: "64k"})
    config_keys = (
        *PARTITION_SIZE_SETTINGS,
        "parquet.block.size",
        "spark.sql.shuffle.partitions",
    )
    original_values = [spark.conf.get(key, None) for key in config_keys]
    with limit_task_size(spark, 2**20):
        df = spark.range(20_000, numPartitions=1).selectExpr("sha1(string(id)) AS id")
        partition_counts_df = (
            write_table(df, str(tmp_path)).groupBy(spark_partition_id()).count()
        )
        assert max(collect_sorted_tuples(partition_counts_df, "count")) < (5000,)
    assert [spark.conf.get(key, None) for key in config_keys] == original_values
