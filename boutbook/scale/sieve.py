"""Bloom filter joins, for when few rows match and the lookup table is too large to broadcast.

A Bloom filter of the table's keys rules out non-matching rows map-side, so only possible matches
are shuffled. The subsequent join is exact. The filter's size is capped, so its false positive rate
rises beyond roughly ten million keys.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftright,
    xxhash64,
)

from boutbook.functions.text import quoted
from boutbook.scale.joins import JoinKeys, lookup
from boutbook.sources.tables import union_all

# Maximum filter size in 64-bit words (16 MB).
MAX_WORDS = 2**21
# This load factor keeps the false positive rate below 1%.
KEYS_PER_WORD = 4
# The low bits of a key's hash select a word; the six bits at each offset select a bit within it.
BIT_OFFSETS = (40, 46, 52)


def lookup_few(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti :func:`lookup`, shuffling only possible matches.

    Either side may be read twice, so materialize inputs that are expensive to compute.
    """
    might_match = build_bloom_predicate(rows, table, on)
    if might_match is None:
        return lookup(rows, table, on, how)
    joined_df = lookup(rows.filter(might_match), table, on, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_all(joined_df, rows.filter(~might_match))
    )


def selective_semi_join(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in ``table``, using :func:`lookup_few`."""
    return lookup_few(
        rows, table.select(*_to_key_mapping(on).values()).distinct(), on, "left_semi"
    )


def build_bloom_predicate(
    rows: DataFrame, table: DataFrame, *keys: JoinKeys
) -> Column | None:
    """Build a predicate that is true for every row matching ``table`` on any of the ``keys``.

    All keys must refer to the same columns of ``table``. Return None if Spark would broadcast the
    table anyway, or if ``rows`` is a stream, for which the filter would become stale.
    """
    predicates = build_bloom_predicates(rows, table, *keys)
    return reduce(or_, predicates) if predicates else None


def build_bloom_predicates(
    rows: DataFrame, table: DataFrame, *keys: JoinKeys
) -> list[Column]:
    """Build one predicate per key from a shared Bloom filter.

    Return an empty list in the cases where :func:`build_bloom_predicate` returns None.
    """
    if rows.isStreaming or fits_broadcast(table):
        return []
    key_mappings = [_to_key_mapping(on) for on in keys]
    right_keys, *left_key_lists = (
        list(map(quoted, names)) for names in (key_mappings[0].values(), *key_mappings)
    )
    # Equal values only produce the same hash if they have the same data type.
    common_schema = reduce(
        DataFrame.union, map(rows.select, left_key_lists), table.select(right_keys)
    ).schema

    def hash_columns(names: list[str]) -> Column:
        return xxhash64(
            *(
                col(name).cast(field.dataType)
                for name, field in zip(names, common_schema)
            )
        )

    words = _words(table.select(hash_columns(right_keys).alias("hash")))
    arrow_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    bloom_filter = rows.sparkSession.createDataFrame(arrow_table).scalar()

    def might_contain(key: Column) -> Column:
        word = get(bloom_filter, _word_index(key, len(words)))
        return reduce(and_, (bit_get(word, bit) == 1 for bit in _bits(key)))

    return [might_contain(hash_columns(names)) for names in left_key_lists]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _words(keys: DataFrame) -> np.ndarray:
    """Build a maximum-size Bloom filter on the cluster, then shrink it to the required size."""
    key_hash = col("hash")
    one = lit(1).cast("long")
    bit_masks = (call_function("shiftleft", one, bit) for bit in _bits(key_hash))
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
    nonzero_words = (
        keys.groupBy(_word_index(key_hash, MAX_WORDS)).agg(bit_or(mask)).toArrow()
    )
    indices, masks = (column.to_numpy() for column in nonzero_words.columns)
    num_words = 2 ** (len(indices) // KEYS_PER_WORD).bit_length()
    # Keys collide as the filter fills, so a dense filter has far more keys than nonzero words.
    words = np.zeros(MAX_WORDS if 2 * len(indices) > MAX_WORDS else num_words, np.int64)
    np.bitwise_or.at(words, indices % len(words), masks)
    return words


def _word_index(key: Column, size: int) -> Column:
    return key.bitwiseAND(size - 1).cast("int")


def _bits(key: Column) -> list[Column]:
    return [
        shiftright(key, offset).bitwiseAND(63).cast("int") for offset in BIT_OFFSETS
    ]


def _to_key_mapping(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}
