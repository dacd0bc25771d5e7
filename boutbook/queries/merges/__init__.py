"""Queries for merging new results into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boutbook.functions.numbers import replace_nan_with_null
from boutbook.operators.cleaning import clean_and_add_name_keys, clean_sheet
from boutbook.operators.registered import registered_persons
from boutbook.plans.master_bouts import write_master_bouts
from boutbook.queries.inputs import Inputs, with_app_names
from boutbook.schemas import SHEET_SCHEMA
from boutbook.sources.scratch import new_output_path
from boutbook.sources.tables import union_all, write_table


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bouts across the sheet, workbooks and app, resolving conflicts by vote."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_output_path(spark, "master_bouts")
    upload_dfs = (
        inputs.uploads(table).withColumn("upload_table", lit(table))
        for table in ("workbooks", "host_workbooks")
    )
    uploads = union_all(*upload_dfs)
    return write_master_bouts(
        inputs.supplemented(), uploads, inputs.app_model(), output_dir
    )


def find_registered_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match wrestlers in the sheet and its supplement to existing person records in the app."""
    inputs = Inputs(spark, data_dir)
    return registered_persons(clean_sheet(inputs.supplemented()), inputs.app_model())
