"""Schemas and keys for the results sheet, the relational model and the bracket document."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Column prefixes of a match's winner and loser.
SIDES = ("w", "l")

TOURNAMENT_KEY = ("sex", "div", "year")
BRACKET_KEY = (*TOURNAMENT_KEY, "weight")
PARTICIPANT_KEY = ("name", "school", "weight", "year")
# A participant has one variant per observed combination of seed and wrestler id.
VARIANT_KEY = (*PARTICIPANT_KEY, "seed", "wrestler_id")

SHEET_SCHEMA = record(
    match_id=LONG,
    sex=TEXT,
    div=TEXT,
    year=INT,
    w_wrestler_id=DOUBLE,
    l_wrestler_id=DOUBLE,
    w_first=TEXT,
    w_last=TEXT,
    w_school=TEXT,
    l_first=TEXT,
    l_last=TEXT,
    l_school=TEXT,
    wt=TEXT,
    round=TEXT,
    type=TEXT,
    w_score=DOUBLE,
    l_score=DOUBLE,
    min=DOUBLE,
    sec=DOUBLE,
    ot=TEXT,
    w_seed=DOUBLE,
    l_seed=DOUBLE,
    type_notes=TEXT,
    notes=TEXT,
)

# Columns that appear in only some files and are preserved when present.
OPTIONAL_COLUMNS_SCHEMA = record(
    w_name_key=TEXT,
    l_name_key=TEXT,
    w_wrestler_id_filled=DOUBLE,
    l_wrestler_id_filled=DOUBLE,
)

# Columns retained after cleaning: the sheet columns, with wt replaced by weight, plus any that
# an earlier run may have added.
KEPT_COLUMNS = frozenset(SHEET_SCHEMA.names) - {"wt"} | {
    "weight",
    "w_name",
    "l_name",
    *OPTIONAL_COLUMNS_SCHEMA.names,
}

CORRECTIONS_SCHEMA = record(
    seq=LONG, rule_name=TEXT, match_id=LONG, column_name=TEXT, value=TEXT
)

BRACKET_DOCUMENT_SCHEMA = record(
    id=TEXT,
    name=TEXT,
    nextMatchId=TEXT,
    startTime=TIMESTAMP,
    state=TEXT,
    participants=ArrayType(
        record(id=TEXT, name=TEXT, isWinner=BOOLEAN, resultText=TEXT, status=TEXT)
    ),
)


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of ``parent``.

    A dangling ``optional`` reference is set to null, since the row can be loaded without it.
    """

    column: str
    parent: str
    optional: bool = False

    @property
    def parent_key(self) -> str:
        return f"{self.parent}_id"


@dataclass(frozen=True)
class ModelTable:
    """The schema and key constraints of one table in the relational model."""

    schema: StructType
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()


# The app's seven tables, parents before children. Every id is a UUID; fall_time is in seconds.
MODEL_TABLES = {
    "person": ModelTable(
        record(person_id=TEXT, first_name=TEXT, last_name=TEXT), ("person_id",)
    ),
    "role": ModelTable(
        record(role_id=TEXT, person_id=TEXT, role_type=TEXT),
        ("role_id",),
        (ForeignKey("person_id", "person"),),
    ),
    "school": ModelTable(
        record(school_id=TEXT, name=TEXT, location=TEXT), ("school_id",)
    ),
    "tournament": ModelTable(
        record(tournament_id=TEXT, name=TEXT, year=INT, location=TEXT),
        ("tournament_id",),
    ),
    "participant": ModelTable(
        record(
            participant_id=TEXT,
            role_id=TEXT,
            school_id=TEXT,
            year=INT,
            weight_class=TEXT,
            seed=INT,
        ),
        ("participant_id",),
        (ForeignKey("role_id", "role"), ForeignKey("school_id", "school")),
    ),
    "match": ModelTable(
        record(
            match_id=TEXT,
            round=TEXT,
            round_order=INT,
            bracket_order=INT,
            tournament_id=TEXT,
        ),
        ("match_id",),
        (ForeignKey("tournament_id", "tournament"),),
    ),
    "participant_match": ModelTable(
        record(
            match_id=TEXT,
            participant_id=TEXT,
            is_winner=BOOLEAN,
            score=INT,
            result_type=TEXT,
            fall_time=INT,
            next_match_id=TEXT,
        ),
        ("match_id", "participant_id"),
        (
            ForeignKey("match_id", "match"),
            ForeignKey("participant_id", "participant"),
            ForeignKey("next_match_id", "match", optional=True),
        ),
    ),
}

# DataFrames of the relational model, keyed by their table names in MODEL_TABLES.
Model = dict[str, DataFrame]
