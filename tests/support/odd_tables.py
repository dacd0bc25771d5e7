"""Generate small, seeded versions of the standard tables in which most rows are edge cases.

All names and values are synthetic. They are sampled from small pools to cover combinations of
nulls, ties, duplicates, conflicts and orphaned foreign keys. Unique numeric keys are negative,
so the rows can be appended to the standard tables without collisions.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from boutbook.operators.corrections import CORRECTABLE_COLUMNS
from boutbook.schemas import CORRECTIONS_SCHEMA, MODEL_TABLES, SHEET_SCHEMA
from tests.support.rows import (
    RAW_SHEET_SCHEMA,
    ROUND_ORDERS_SCHEMA,
    ROUNDS,
    UPDATES_SCHEMA,
    UPLOADS_SCHEMA,
)
from tests.support.workbooks import build_workbook

NAN = float("nan")
START = datetime(2025, 3, 1, 22, tzinfo=UTC)

FIRST_NAMES = [
    "Annabel",
    " annabel\t",
    "Ann",
    "ann|b",
    "Bo",
    "\N{NO-BREAK SPACE}",
    "Йон",
    None,
]
LAST_NAMES = [
    *(
        "St. Johnstone-Smith",
        "st johnstone-smith",
        "ST JOHNSTONE-SMYTH",
        "st johnstone-smiths",
    ),
    *("Lee", "le\N{WRESTLERS}", "b|lee", "lee\N{ZERO WIDTH SPACE}", "", None),
]
SCHOOLS = ["North State"] * 12
SCHOOLS += ["north stat", "north state u", "South\n", "École", 'a,"b"\r\n\\', " ", None]
SEEDS = [1.0, 1.0, 2.0, 3.0, 0.0, 2.5, -1.0, 3e9, NAN, None, None]
SCORES = [0.0, 2.0, 7.0, 15.0, 1.5, -1.0, 3e9, NAN, None]
CLOCK_VALUES = [0.0, 0.0, 2.0, 59.0, 60.0, 1.5, -1.0, NAN, None]
APP_ROW_COUNTS = {
    "person": 30,
    "role": 36,
    "school": 10,
    "tournament": 8,
    "participant": 60,
    "match": 70,
}


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, empty: bool = False
) -> None:
    """Write every standard table. If ``empty`` is true, write the schemas with no rows."""
    generator = _TableGenerator(seed)
    tables = {
        "raw_matches": (RAW_SHEET_SCHEMA, generator.raw_matches()),
        "workbooks": (UPLOADS_SCHEMA, generator.uploads()),
        "corrections": (CORRECTIONS_SCHEMA, generator.corrections()),
        "match_updates": (UPDATES_SCHEMA, generator.updates()),
        "round_orders": (
            ROUND_ORDERS_SCHEMA,
            [dict(zip(ROUND_ORDERS_SCHEMA.names, row)) for row in ROUNDS],
        ),
        **{
            f"app_{name}": (MODEL_TABLES[name].schema, generator.app_table(name))
            for name in MODEL_TABLES
        },
        "sheet_supplement": (RAW_SHEET_SCHEMA, generator.raw_matches()),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist([] if empty else rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")


class _TableGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.roster = [self.stranger() for _ in range(30)]

    def stranger(self) -> dict:
        ids = [
            float(self.randrange(40)),
            float(self.randrange(40)),
            1.5,
            40_000_000.0,
            NAN,
            None,
        ]
        value_pools = {
            "first": FIRST_NAMES,
            "last": LAST_NAMES,
            "school": SCHOOLS,
            "seed": SEEDS,
            "wrestler_id": ids,
        }
        return {field: self.choice(pool) for field, pool in value_pools.items()}

    def sheet_row(self) -> dict:
        row = {
            "match_id": self.choice([None, 7, *[self.randrange(-20, 1500)] * 14]),
            "sex": self.choice(["M"] * 6 + [" m", "W", "", None]),
            "div": self.choice(["D1"] * 8 + ["d2", None]),
            "year": self.choice([2017, 2018, 2018, 2019, 2019, 2021, 199, None]),
            "wt": self.choice(["125"] * 5 + ["HWT ", "99", "", None]),
            "round": self.choice(
                ["QF", "QF", "sf", "Final ", "3rd Place", "pigtail", "", None]
            ),
            "type": self.choice(
                ["DEC", "FALL", " fall", "Maj", "TECH", "DQ", "pin", "", None]
            ),
            "min": self.choice(CLOCK_VALUES),
            "sec": self.choice(CLOCK_VALUES),
            "notes": self.choice(
                [None, None, "", " ", "NA", 'said "no",\r\nleft \\', "#x\r"]
            ),
            "mat": self.choice([1, 2, None]),
        }
        for side in "wl":
            overrides = {
                field: value
                for field, value in self.stranger().items()
                if self.random() < 0.12
            }
            wrestler = (
                self.choice(self.roster) | overrides | {"score": self.choice(SCORES)}
            )
            row |= {f"{side}_{field}": value for field, value in wrestler.items()}
        return row

    def raw_matches(self) -> list[dict]:
        rows = [self.sheet_row() for _ in range(600)]
        duplicate_overrides = [
            {},
            {"mat": 9},
            {"div": "d1\t"},
            {"ot": "SV"},
            {"match_id": 2000},
        ]
        return self.shuffled(
            rows
            + [self.choice(rows) | self.choice(duplicate_overrides) for _ in range(90)]
        )

    def uploads(self) -> list[dict]:
        def build_random_workbook(columns: list[str], num_rows: int) -> bytes:
            rows = [self.sheet_row() for _ in range(num_rows)]
            headers = [column.replace("_", " ").title() for column in columns]
            return build_workbook(
                [headers, *([row.get(column) for column in columns] for row in rows)]
            )

        valid_workbooks = [
            build_random_workbook(self.shuffled(SHEET_SCHEMA.names), num_rows)
            for num_rows in (25, 40, 0)
        ]
        invalid_workbooks = [
            build_random_workbook(["year"], 3),
            build_random_workbook(["wt", "year", "year"], 2),
            valid_workbooks[0][:500],
            b"",
        ]
        return [
            {
                "workbook_id": n,
                "file_name": "x.xlsx",
                "uploaded_at": self.moment(),
                "content": content,
            }
            for n, content in enumerate(
                self.shuffled(
                    [*valid_workbooks, *invalid_workbooks, valid_workbooks[0], b""]
                ),
                -9,
            )
        ]

    def corrections(self) -> list[dict]:
        values = [None, "", "1", "2.0", "-0.5", "1e3", " 3", "4\n", "2,5"]
        values += [" Lee ", "bo", "North State"]
        return [
            {
                "seq": seq,
                "rule_name": self.choice(["surname", "seed", "nickname"]),
                "match_id": self.choice([7, self.randrange(40), self.randrange(1500)]),
                "column_name": self.choice([*CORRECTABLE_COLUMNS, "W_SEED", "wt"]),
                "value": self.choice(values),
            }
            for seq in self.sample(range(-900, 0), 400)
        ]

    def updates(self) -> list[dict]:
        rows = []
        for update_id in self.sample(range(-1000, 0), 150):
            deleted = self.random() < 0.25
            entered_at = self.moment()
            delay = timedelta(
                seconds=self.choice([-0.5, 5.7, 3600, 3600.000001, 400_000])
            )
            rows.append(
                ({} if deleted and self.random() < 0.7 else self.sheet_row())
                | {
                    "update_id": update_id,
                    "entered_at": entered_at,
                    "received_at": entered_at + delay,
                }
                | {
                    "deleted": deleted,
                    "match_id": self.choice([7, *[self.randrange(90)] * 5]),
                }
            )
        return self.shuffled(rows + self.sample(rows, 20))

    def app_table(self, table_name: str) -> list[dict]:
        if table_name == "participant_match":
            rows = [self.app_row(table_name) for _ in range(170)]
        else:
            primary_keys = (
                f"{table_name}-{n}" for n in range(APP_ROW_COUNTS[table_name])
            )
            rows = [
                self.app_row(table_name) | {f"{table_name}_id": key}
                for key in primary_keys
            ]
        return self.shuffled(rows + self.sample(rows, len(rows) // 6))

    def app_row(self, table_name: str) -> dict:
        value_pools = {
            "first_name": ["Ann", " ann", 'B"o\n', "", None],
            "last_name": ["Lee", "LEE\t", "Йон", None],
            "name": (
                SCHOOLS[10:]
                if table_name == "school"
                else ["M D1", " m d1", "D1", "", None]
            ),
            "role_type": ["wrestler", "coach", "Coach", None],
            "year": [2018, 2019, None],
            "weight_class": ["125", None],
            "round": ["QF", "Final", None],
            "is_winner": [True, True, False, False, None],
            "result_type": ["FALL", "fall", "DEC", "", None],
        }
        for numeric_column in (
            "seed",
            "round_order",
            "bracket_order",
            "score",
            "fall_time",
        ):
            value_pools[numeric_column] = [1, 2, 10, None]
        for foreign_key in MODEL_TABLES[table_name].foreign_keys:
            parent_id = f"{foreign_key.parent}-{self.randrange(APP_ROW_COUNTS[foreign_key.parent])}"
            value_pools[foreign_key.column] = [parent_id] * 12 + ["unknown", None]
        columns = MODEL_TABLES[table_name].schema.names
        return {
            column: self.choice(value_pools.get(column, [None])) for column in columns
        }

    def moment(self) -> datetime:
        return START + timedelta(minutes=30 * self.randrange(12))

    def shuffled(self, items: list) -> list:
        return self.sample(items, len(items))
