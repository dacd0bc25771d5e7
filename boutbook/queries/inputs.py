"""Read the standard tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from boutbook.operators.cleaning import (
    clean_and_add_name_keys,
    clean_sheet,
    normalize_sheet,
)
from boutbook.operators.corrections import prepare_sheet
from boutbook.schemas import MODEL_TABLES, Model
from boutbook.sources.tables import read_repartitioned

# App tables are stored under their model table names with this prefix.
APP_PREFIX = "app_"


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in ``data_dir`` and the results sheet at each preparation stage."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def uploads(self, table: str = "workbooks") -> DataFrame:
        """Read uploaded files from ``workbooks`` or another table with the same schema."""
        return read_repartitioned(self.spark, self.path(table))

    def raw(self) -> DataFrame:
        """Read the raw results sheet."""
        return read_repartitioned(self.spark, self.path("raw_matches"))

    def supplemented(self) -> DataFrame:
        """Return the union of the raw sheet and its supplement."""
        return self.raw().unionByName(self.table("sheet_supplement"))

    def normalized(self) -> DataFrame:
        """Return the sheet with normalized values, retaining all columns."""
        return normalize_sheet(self.raw())

    def cleaned(self) -> DataFrame:
        """Return the normalized sheet with ``weight`` added and extra columns dropped."""
        return clean_sheet(self.raw())

    def named(self) -> DataFrame:
        """Return the cleaned sheet with name keys, before corrections are applied."""
        return clean_and_add_name_keys(self.raw())

    def corrected(self) -> DataFrame:
        """Return the cleaned sheet with corrections applied and name keys added."""
        return prepare_sheet(self.raw(), self.table("corrections"))

    def app_model(self) -> Model:
        """Read the seven tables staged for the app."""
        return {
            name: self.spark.read.schema(table.schema).parquet(
                self.path(APP_PREFIX + name)
            )
            for name, table in MODEL_TABLES.items()
        }


def with_app_names(report: DataFrame) -> DataFrame:
    """Prefix a report's ``table_name`` values to match the stored app table names."""
    return report.withColumn("table_name", concat(lit(APP_PREFIX), "table_name"))
