"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    xxhash64,
)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate ``struct`` once and add the given fields as columns, replacing any existing ones."""
    temp_column = unique_column_name(df, "_result")
    fields = {name: col(temp_column)[name] for name in field_names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> list[Column]:
    """Return a ``doc_id, text_hash`` key that distinguishes documents with duplicate or null ids."""
    text_hash = xxhash64(text_or_empty())
    return [col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")]


def pick_by_hash(options: Column | Sequence[str], *salt: Column | str) -> Column:
    """Select an option deterministically by hashing the row's ``id`` with ``salt``."""
    if not isinstance(options, Column):
        options = split(lit("\0".join(options)), "\0")
    return options[pmod(xxhash64("id", *map(lit, salt)), size(options))]


def sample_training_rows(
    df: DataFrame, max_rows: int, label: Column | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``doc_id`` hash, with an equal quota for each label."""
    label = lit("") if label is None else label.cast("string")
    label_counts = (
        df.filter(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(max_rows + 1)
        .collect()
    )
    if len(label_counts) > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows is too small to hold every label"
        )
    if not label_counts:
        return df.limit(0)
    fractions = {
        name: max_rows / len(label_counts) / count for name, count in label_counts
    }
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        label
    ]
    uniform_hash = pmod(xxhash64(lit("sample"), "doc_id"), lit(2**52)) / 2**52
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash).limit(max_rows)
