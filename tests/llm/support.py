"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boutbook.schemas import INT, LONG, TEXT, record
from boutbook.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = record(doc_id=LONG, text=TEXT)
ITEMS_SCHEMA = record(item_id=LONG, text=TEXT)
LABELS_SCHEMA = record(doc_id=LONG, toxic=INT)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    *(
        "_result",
        "_goes",
        "_metadata",
        "place",
        "_slot",
        "_found",
        "text_hash",
        "row",
        "digest",
    ),
    *(
        "member",
        "set",
        "one",
        "content",
        "document",
        "toxic",
        "count",
        "Kept",
        "a.b",
        "start",
    ),
    *(
        "spans",
        "score",
        "shard",
        "slot",
        "n_words",
        "n_tokens",
        "contaminated",
        "length",
        "offset",
    ),
)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS``, using the column name as its value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def make_random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a text of random words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_fuzz_texts(fragments: list[str], count: int, max_fragments: int) -> list[str]:
    """Generate fuzz inputs by randomly concatenating fragments that target scanner edge cases."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]
