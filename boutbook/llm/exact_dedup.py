"""Find exact duplicate documents using a sharded cuckoo filter index of content digests.

A text's content is the text with all ASCII whitespace removed, and is stored as a SHA-256 digest.
Null, empty and blank texts are therefore duplicates of each other. Filter hits are verified twice:
against the digests in the bucket, then against the contents that share the digest. Only the
contents of duplicates are shuffled for verification, once per task that reads them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from boutbook.llm.cuckoo import CuckooFilter, DigestEntry, IndexShard
from boutbook.llm.rows import document_key, text_or_empty
from boutbook.llm.stored_rows import StoredRows
from boutbook.scale.joins import with_key_exists_flag, semi_join, lookup
from boutbook.schemas import BINARY, LONG, record
from boutbook.session import get_shuffle_partitions
from boutbook.sources.files import Journal
from boutbook.sources.scratch import materialize, materialize_numbered
from boutbook.sources.tables import create_local_dataframe, union_all

ENTRY_SCHEMA = record(
    digest=BINARY, copies=LONG, chars=LONG, doc_id=LONG, text_hash=LONG, row=LONG
)
# Each shard is stored as one row per entry, plus one row that holds the filter's slots.
INDEX_SCHEMA = StructType([*record(shard=LONG, slots=BINARY), *ENTRY_SCHEMA])
ARROW_ENTRY = to_arrow_schema(ENTRY_SCHEMA)
ARROW_STORED = to_arrow_schema(INDEX_SCHEMA)
DIGESTS_PER_SHARD = 100_000


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of the content digests currently in a corpus. Updates return a new index."""

    stored: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_digests: int) -> "DigestIndex":
        """Create an empty index whose shards each fit in one task at the expected size."""
        n_shards = max(
            math.ceil(expected_digests / DIGESTS_PER_SHARD),
            2 * get_shuffle_partitions(spark),
        )
        return cls(create_local_dataframe(spark, [], INDEX_SCHEMA), n_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        n_shards = Journal(spark, f"{path}/settings").latest()["shards"]
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/shards"), n_shards)

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.stored.write.parquet(f"{path}/shards")
        Journal(self.stored.sparkSession, f"{path}/settings").append(
            {"shards": self.shards}
        )

    def entries(self) -> DataFrame:
        """Return each indexed ``digest``, its number of ``copies`` and the ``doc_id`` to keep."""
        return self.stored.where("digest IS NOT NULL").select(*ENTRY_SCHEMA.names)

    def insert(self, digests: DataFrame) -> "DigestIndex":
        """Return a new index with the rows from :func:`compute_content_digests` added."""
        return self._changed(digests, IndexShard.insert)

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Return a new index without these digests, regardless of their duplicate counts."""
        return self._changed(digests, IndexShard.delete)

    def flag_live(self, digests: DataFrame) -> DataFrame:
        """Add a ``live`` membership flag. Only cuckoo filter hits are joined to the entries."""
        filters = self.stored.where("slots IS NOT NULL").select("shard", "slots")
        probes = digests.select("digest").distinct().withColumn("shard", self._shard())
        hits = (
            union_all(filters, probes)
            .groupBy("shard")
            .applyInArrow(_hits, record(digest=BINARY))
        )
        return with_key_exists_flag(
            digests, semi_join(self.entries(), hits, ["digest"]), ["digest"], "live"
        )

    def _shard(self) -> Column:
        return pmod(xxhash64("digest"), lit(self.shards))

    def _changed(
        self, digests: DataFrame, operation: Callable[[IndexShard, DigestEntry], None]
    ) -> "DigestIndex":
        def update_shard(rows: pa.Table) -> pa.Table:
            cuckoo_filter = _load_cuckoo_filter(rows) or CuckooFilter.with_room(
                len(rows)
            )
            shard = IndexShard(
                cuckoo_filter, _entries(rows.filter(pc.field("new").is_null()))
            )
            for entry in _entries(rows.filter(pc.field("new"))):
                operation(shard, entry)
            shard_key = {"shard": rows["shard"][0].as_py()}
            records = [
                {"slots": bytes(shard.members)},
                *map(DigestEntry._asdict, shard),
            ]
            return pa.Table.from_pylist(
                [shard_key | fields for fields in records], ARROW_STORED
            )

        updates = digests.select(*ENTRY_SCHEMA.names).mapInArrow(
            _combine_local_duplicates, ENTRY_SCHEMA
        )
        updates = updates.withColumns({"shard": self._shard(), "new": lit(True)})
        shards = union_all(self.stored, updates).groupBy("shard")
        return DigestIndex(
            materialize(shards.applyInArrow(update_shard, INDEX_SCHEMA)), self.shards
        )


def _entries(rows: pa.Table | pa.RecordBatch) -> Iterator[DigestEntry]:
    rows = rows.filter(rows["digest"].is_valid())
    return map(DigestEntry, *(rows[name].to_pylist() for name in DigestEntry._fields))


def _load_cuckoo_filter(rows: pa.Table) -> CuckooFilter | None:
    return next(map(CuckooFilter, rows["slots"].drop_null().to_pylist()), None)


def _combine_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates within each task before the shuffle, so hot keys do not skew a shard."""
    entries = (entry for batch in batches for entry in _entries(batch))
    while chunk := list(islice(entries, DIGESTS_PER_SHARD)):
        shard = IndexShard(CuckooFilter.with_room(len(chunk)))
        for entry in chunk:
            shard.insert(entry)
        yield pa.RecordBatch.from_pylist(
            list(map(DigestEntry._asdict, shard)), ARROW_ENTRY
        )


def _hits(rows: pa.Table) -> pa.Table:
    cuckoo_filter = _load_cuckoo_filter(rows) or ()
    hits = [
        digest
        for digest in rows["digest"].drop_null().to_pylist()
        if digest in cuckoo_filter
    ]
    return pa.table({"digest": pa.array(hits, pa.binary())})


def _content() -> Column:
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", "")


def _digest() -> Column:
    return unhex(sha2(_content(), 256))


def compute_content_digests(docs: DataFrame) -> DataFrame:
    """Materialize one narrow digest row per document, in the format the index expects."""
    stored = StoredRows.of(docs.select("doc_id", "text"))
    digests = stored.rows.select(
        _digest().alias("digest"),
        lit(1).cast("long").alias("copies"),
        length(text_or_empty()).cast("long").alias("chars"),
        *document_key(),
        stored.place,
    )
    return materialize_numbered(digests, "row")


def mark_exact_duplicates(docs: DataFrame, verify: bool = True) -> DataFrame:
    """Return one row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Exactly one row is kept per duplicate group: the longest text, with ties broken by the smallest
    ``doc_id`` (nulls last). Identical rows count as duplicates, null text is treated as empty, and
    texts are never truncated. Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    A digest collision raises ``ValueError``; disable ``verify`` to skip this check and save a scan.
    """
    return _compute_duplicate_flags(
        StoredRows.of(docs.select("doc_id", "text")), verify
    ).drop("place")


def drop_exact_copies(docs: DataFrame, verify: bool = True) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all of their columns."""
    stored = StoredRows.of(docs)
    return stored.without(_compute_duplicate_flags(stored, verify).where("NOT kept"))


def _verify_contents(docs: StoredRows, digests: DataFrame, index: DigestIndex) -> None:
    """Raise ``ValueError`` if documents that share a digest have different contents."""
    hits = semi_join(digests, index.entries().where("copies > 1"), ["digest"])
    duplicates = docs.texts_of(hits, "digest")
    content_counts = (
        duplicates.select("digest", _content()).distinct().groupBy("digest").count()
    )
    if collision := content_counts.where("count > 1").first():
        raise ValueError(f"different contents have the digest {collision.digest.hex()}")


def _compute_duplicate_flags(docs: StoredRows, verify: bool) -> DataFrame:
    digests = compute_content_digests(docs.rows)
    index = DigestIndex.empty(digests.sparkSession, digests.count()).insert(digests)
    if verify:
        _verify_contents(docs, digests, index)
    canonical_docs = index.entries().selectExpr(
        "digest", "struct(doc_id, text_hash, row, copies) keeper"
    )
    return lookup(digests, canonical_docs, ["digest"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "keeper.copies AS group_size",
        "row = keeper.row AS kept",
        "digest",
        "place",
    )
