"""Assign documents to shards using a consistent hashing lookup table.

The table uses Maglev hashing (Eisenbud et al., 2016): slot counts per shard differ by at most one,
and adding or removing a shard moves few documents between the other shards.
"""

import math
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from boutbook.llm.rows import unique_column_name, text_or_empty
from boutbook.schemas import LONG, TEXT, record
from boutbook.sources.tables import create_local_dataframe

DEFAULT_SLOTS = 65_537
# Capped because the table is broadcast. This many slots balance 20,000 shards to within 1%.
MAX_SLOTS = 2_100_000


def generate_shard_names(count: int) -> list[str]:
    """Generate ``count`` shard names. Existing names stay the same when ``count`` increases."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Iterable[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return each slot's shard. Shards claim their next preferred free slot round-robin by name."""
    names = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(names) <= slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    shard_by_slot: dict[int, str] = {}
    preferences = {name: _iter_preferred_slots(name, slots) for name in names}
    for name in islice(cycle(names), slots):
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(slots)]


def _iter_preferred_slots(shard: str, slots: int) -> Iterator[int]:
    """Yield the shard's slot permutation. Any stride visits every slot, as ``slots`` is prime."""
    digest = sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8])
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def assign_shards(
    docs: DataFrame, shards: Iterable[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add each document's ``slot`` and ``shard`` using one hash and a broadcast join (no shuffle).

    The slot is derived from ``doc_id``, so large sources and groups of duplicate texts cause no
    skew, and duplicate rows are colocated. Rows with a null id use their full text as the key, with
    null text treated as empty. Empty input gives empty output. Existing ``slot`` and ``shard``
    columns are overwritten, and all other columns are preserved.
    """
    temp_columns = (
        unique_column_name(docs, "_slot"),
        unique_column_name(docs, "_shard"),
    )
    assignments = enumerate(build_lookup_table(shards, slots))
    lookup_table = create_local_dataframe(
        docs.sparkSession, assignments, record(slot=LONG, shard=TEXT)
    ).toDF(*temp_columns)
    slot, shard = map(col, temp_columns)
    shard_key = coalesce(col("doc_id").cast("string"), text_or_empty())
    sharded_docs = docs.join(
        broadcast(lookup_table), pmod(xxhash64(shard_key), lit(slots)) == slot, "left"
    )
    return sharded_docs.withColumns({"slot": slot, "shard": shard}).drop(*temp_columns)


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write documents to a new ``path`` as Parquet partitioned by ``shard``, and read them back.

    The rebalance hint splits large shards across tasks and files, and coalesces small ones.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
