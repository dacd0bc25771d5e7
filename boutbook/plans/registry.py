"""A persistent registry of all participants. Later batches add participants but never remove them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from boutbook.functions.time import to_utc_date
from boutbook.operators.participants import appearances, participant_id
from boutbook.schemas import PARTICIPANT_KEY
from boutbook.sources.batch_log import DeduplicatedLog
from boutbook.sources.keyed_table import KeyedTable


def _get_appearances(sheet: DataFrame, added_on_expr: str, in_sheet: bool) -> DataFrame:
    return appearances(sheet).selectExpr(
        *PARTICIPANT_KEY,
        f"{added_on_expr} AS added_on",
        f"{int(in_sheet)}L AS sheet_appearances",
        f"{int(not in_sheet)}L AS update_appearances",
    )


def _aggregate_appearances(appearance_rows: DataFrame) -> DataFrame:
    return (
        appearance_rows.groupBy(*PARTICIPANT_KEY)
        .agg(
            expr("if(sum(sheet_appearances) = 0, min(added_on), NULL) AS added_on"),
            F.sum("sheet_appearances").alias("sheet_appearances"),
            F.sum("update_appearances").alias("update_appearances"),
        )
        .withColumn("participant_id", participant_id())
    )
