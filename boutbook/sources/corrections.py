"""Correction sources: a user-supplied table and the built-in archive corrections."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.schemas import CORRECTIONS_SCHEMA
from boutbook.sources.csv import read_csv
from boutbook.sources.tables import create_local_dataframe

# Fixes for known errors in the historical championship workbook, in the order they are applied:
# (rule name, match id, column name, corrected value). They are valid only for that workbook.
ARCHIVE_CORRECTIONS = (
    ("surname", 19904, "l_last", "st. john"),
    ("surname", 20458, "l_last", "st. john"),
    ("surname", 19904, "l_wrestler_id", "101375"),
    ("surname", 20458, "l_wrestler_id", "101375"),
    ("missing_id", 10470, "l_wrestler_id", "104486"),
    ("nickname", 19422, "l_first", "joey"),
    ("nickname", 19422, "l_wrestler_id", "56629"),
    ("short_name", 29277, "l_first", "chris"),
    ("short_name", 29277, "l_wrestler_id", "22331"),
    ("shared_id", 33, "l_wrestler_id", "1.5"),
    ("shared_id", 33, "w_wrestler_id", "49064"),
    ("shared_id", 3928, "l_wrestler_id", "39622"),
    ("shared_id", 7325, "l_wrestler_id", "12924"),
    ("shared_id", 10470, "w_wrestler_id", "140911"),
    ("shared_id", 20798, "w_wrestler_id", "53016"),
    ("shared_id", 20807, "w_wrestler_id", "53016"),
    ("shared_id", 18806, "l_wrestler_id", "37508"),
    ("shared_id", 25303, "w_wrestler_id", "94760"),
    ("shared_id", 25310, "w_wrestler_id", "94760"),
    ("shared_id", 18807, "l_wrestler_id", "97172"),
    ("shared_id", 10470, "w_wrestler_id", "40911"),
    ("seed", 24395, "l_seed", "0"),
    ("seed", 24395, "w_seed", "2"),
)

MIN_SEQ = -(2**63)


def archive_corrections(spark: SparkSession) -> DataFrame:
    """Return the archive corrections, sequenced so that any other correction takes precedence."""
    rows = [
        (seq, *correction)
        for seq, correction in enumerate(ARCHIVE_CORRECTIONS, MIN_SEQ)
    ]
    return create_local_dataframe(spark, rows, CORRECTIONS_SCHEMA)


def read_corrections(
    spark: SparkSession, path: str | None, *, with_archive: bool = False
) -> DataFrame:
    """Read corrections from ``path``, if given: CSV if it ends in ``.csv``, otherwise Parquet."""
    if path is None:
        corrections = create_local_dataframe(spark, [], CORRECTIONS_SCHEMA)
    elif path.endswith(".csv"):
        corrections = read_csv(spark, path, CORRECTIONS_SCHEMA)
    else:
        corrections = spark.read.parquet(path).select(*CORRECTIONS_SCHEMA.names)
    return (
        corrections.unionByName(archive_corrections(spark))
        if with_archive
        else corrections
    )
