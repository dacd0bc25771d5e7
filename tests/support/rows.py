"""Build small test tables from hand-written rows. All wrestlers and schools are fictional."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from boutbook.operators.cleaning import clean_and_add_name_keys
from boutbook.schemas import (
    BOOLEAN,
    CORRECTIONS_SCHEMA,
    INT,
    LONG,
    MODEL_TABLES,
    SHEET_SCHEMA,
    TEXT,
    TIMESTAMP,
    record,
)
from boutbook.sources.tables import create_local_dataframe

RAW_SHEET_SCHEMA = StructType([*SHEET_SCHEMA, *record(mat=INT, source_ref=TEXT)])
UPDATES_SCHEMA = StructType(
    [
        *record(
            update_id=LONG, entered_at=TIMESTAMP, received_at=TIMESTAMP, deleted=BOOLEAN
        ),
        *SHEET_SCHEMA,
    ]
)
UPLOADS_SCHEMA = record(
    workbook_id=LONG, file_name=TEXT, uploaded_at=TIMESTAMP, content=BinaryType()
)
ROUND_ORDERS_SCHEMA = record(
    round=TEXT, round_order=INT, bracket_side=TEXT, winner_place=INT, loser_place=INT
)
ROUNDS = [
    ("qf", 1, "championship", None, None),
    ("sf", 2, "championship", None, None),
    ("3rd place", 3, "consolation", 3, None),
    ("final", 4, "championship", 1, 2),
]
BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)


def bout(
    match_id, winner: str = "Ann Lee North", loser: str = "Bo Kim South", **cells
) -> dict:
    """Build a valid sheet row. ``winner`` and ``loser`` use the format "first last school"."""
    row = {"match_id": match_id, "sex": "W", "div": "D1", "year": 2000, "wt": "125"}
    row |= {"round": "QF", "type": "DEC", "w_score": 7.0, "l_score": 2.0}
    for side, wrestler in (("w", winner), ("l", loser)):
        row |= zip(
            (f"{side}_first", f"{side}_last", f"{side}_school"), wrestler.split(" ", 2)
        )
    return row | cells


def update(
    update_id: int, hour: float, row: dict, deleted: bool = False, delay: float = 0
) -> dict:
    """Build an update entered ``hour`` hours after midnight and received ``delay`` hours later."""
    entered_at = BASE_TIMESTAMP + timedelta(hours=hour)
    timestamps = {
        "entered_at": entered_at,
        "received_at": entered_at + timedelta(hours=delay),
    }
    return row | timestamps | {"update_id": update_id, "deleted": deleted}


def table(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_dataframe(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def create_raw_sheet(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, RAW_SHEET_SCHEMA, rows)


def create_cleaned_sheet(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_and_add_name_keys(create_raw_sheet(spark, *rows))


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, UPDATES_SCHEMA, rows)


def corrections(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a corrections DataFrame from (seq, match_id, column_name, value) tuples."""
    return create_local_dataframe(
        spark, [(seq, "by hand", *rest) for seq, *rest in rows], CORRECTIONS_SCHEMA
    )


def uploads(spark: SparkSession, content_by_id: dict[int, bytes]) -> DataFrame:
    rows = [
        (workbook_id, f"{workbook_id}.xlsx", BASE_TIMESTAMP, content)
        for workbook_id, content in content_by_id.items()
    ]
    return create_local_dataframe(spark, rows, UPLOADS_SCHEMA)


def round_orders(spark: SparkSession) -> DataFrame:
    return create_local_dataframe(spark, ROUNDS, ROUND_ORDERS_SCHEMA)


def app_model(
    spark: SparkSession, **rows_by_table: list[tuple]
) -> dict[str, DataFrame]:
    """Create the seven model tables from tuples.

    Omitted tables are empty, and omitted trailing columns are null.
    """
    return {
        name: create_local_dataframe(
            spark, rows_by_table.get(name, []), MODEL_TABLES[name].schema
        )
        for name in MODEL_TABLES
    }


def write_standard_tables(output_dir: Path, **rows_by_table) -> None:
    """Write every standard table from dicts or tuples. By default only ``round_orders`` has rows."""
    schemas = {
        **dict.fromkeys(("raw_matches", "sheet_supplement"), RAW_SHEET_SCHEMA),
        **dict.fromkeys(("workbooks", "host_workbooks"), UPLOADS_SCHEMA),
        **{
            "corrections": CORRECTIONS_SCHEMA,
            "match_updates": UPDATES_SCHEMA,
            "round_orders": ROUND_ORDERS_SCHEMA,
        },
        **{f"app_{name}": MODEL_TABLES[name].schema for name in MODEL_TABLES},
    }
    for name, rows in (
        dict.fromkeys(schemas, ()) | {"round_orders": ROUNDS} | rows_by_table
    ).items():
        schema = to_arrow_schema(schemas[name])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
