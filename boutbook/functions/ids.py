"""Deterministic IDs and fingerprints computed from row values.

An ID derived from a natural key is stable across task attempts, batches and runs, so foreign keys
can be computed directly without a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, when

from boutbook.functions.text import quoted

# Fixed characters of a name-based UUID by position: hyphens, version digit and variant digit.
UUID_SEPARATORS = {9: "-", 14: "-5", 19: "-8", 24: "-"}


def stable_uuid(entity_type: str, columns: Sequence[str]) -> Column:
    """Build a UUID from 120 bits of the SHA-1 of the entity type and key ``columns``.

    The key is hashed as a JSON array so nulls, empty strings and separators stay unambiguous.
    """
    key_sql = ", ".join(f"string({quoted(name)})" for name in columns)
    # Overlay the separators so the hash is evaluated once; use binary to avoid a character scan.
    uuid_sql = (
        f"substr(binary(sha1(to_json(array('{entity_type}', {key_sql})))), 1, 36)"
    )
    for position, separator in UUID_SEPARATORS.items():
        uuid_sql = f"overlay({uuid_sql} PLACING binary('{separator}') FROM {position})"
    return expr(f"string({uuid_sql})")


def row_hash(columns: Sequence[str], salt: int = 0) -> Column:
    """Return a 64-bit hash of the columns, for distinguishing the few rows that share a key.

    Spark's hash functions skip nulls, so each value is hashed with a null indicator.
    """
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return expr(f"xxhash64({salt}, {hash_args})")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash that can replace the columns in a full-table shuffle."""
    return struct(row_hash(columns, 1).alias("high"), row_hash(columns, 2).alias("low"))


def complete_fingerprint(columns: Sequence[str]) -> Column:
    """Return the :func:`fingerprint` of the columns, or null if any of them is null."""
    all_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return when(expr(all_not_null), fingerprint(columns))
