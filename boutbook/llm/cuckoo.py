"""A task's in-memory shard of the digest index, with a cuckoo filter to prefilter lookups.

The filter (Fan et al., 2014) stores a 16-bit fingerprint of each digest in one of two buckets. It
has no false negatives and a false positive rate of about 1 in 10,000.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from random import Random
from typing import NamedTuple

BUCKET_SLOTS = 4
MAX_EVICTIONS = 500
EMPTY_SLOT = 0


class CuckooFilter:
    """An approximate set of SHA-256 digests that supports deletion and has rare false positives."""

    def __init__(self, slots: bytes) -> None:
        self._slots = array("H", slots)
        self._mask = len(self._slots) // BUCKET_SLOTS - 1
        self._random = Random(0)

    @classmethod
    def with_room(cls, num_digests: int) -> "CuckooFilter":
        """Create an empty filter with more than ``num_digests`` slots."""
        num_buckets = 1 << (num_digests // BUCKET_SLOTS).bit_length()
        return cls(bytes(2 * BUCKET_SLOTS * num_buckets))

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._place(digest)
        return self._find(fingerprint, fingerprint, bucket) is not None

    @property
    def capacity(self) -> int:
        return len(self._slots)

    def add(self, digest: bytes) -> bool:
        """Add a digest. Return False on overflow, which drops a member and requires a larger filter."""
        fingerprint, bucket = self._place(digest)
        for _ in range(MAX_EVICTIONS):
            if (free_slot := self._find(EMPTY_SLOT, fingerprint, bucket)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = bucket * BUCKET_SLOTS + self._random.randrange(BUCKET_SLOTS)
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other(fingerprint, bucket)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest that is known to have been added."""
        fingerprint, bucket = self._place(digest)
        self._slots[self._find(fingerprint, fingerprint, bucket)] = EMPTY_SLOT

    def _place(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2]) or 1, int.from_bytes(digest[2:8]) & self._mask

    def _other(self, fingerprint: int, bucket: int) -> int:
        return (bucket ^ fingerprint * 0x9E3779B1 >> 8) & self._mask

    def _find(self, value: int, fingerprint: int, bucket: int) -> int | None:
        """Return a slot holding ``value`` in either of the fingerprint's two buckets, or None."""
        for start in (
            bucket * BUCKET_SLOTS,
            self._other(fingerprint, bucket) * BUCKET_SLOTS,
        ):
            if value in (slots := self._slots[start : start + BUCKET_SLOTS]):
                return start + slots.index(value)
        return None


class DigestEntry(NamedTuple):
    """A content digest, its row count and the canonical row retained by deduplication."""

    digest: bytes
    copies: int
    chars: int
    doc_id: int | None
    text_hash: int
    row: int

    def precedence(self) -> tuple:
        return -self.chars, self.doc_id is None, self.doc_id, self.text_hash, self.row


class IndexShard:
    """Entries bucketed by digest. A bucket is searched only after a hit in the filter."""

    def __init__(
        self, cuckoo_filter: CuckooFilter, entries: Iterable[DigestEntry] = ()
    ) -> None:
        self.members = cuckoo_filter
        self._buckets: dict[bytes, list[DigestEntry]] = defaultdict(list)
        for entry in entries:
            self._bucket(entry.digest).append(entry)

    def __iter__(self) -> Iterator[DigestEntry]:
        return chain.from_iterable(self._buckets.values())

    def insert(self, entry: DigestEntry) -> None:
        """Upsert an entry. If its digest exists, sum the copy counts and keep the canonical row."""
        bucket = self._bucket(entry.digest)
        if (index := self._verified_hit(entry.digest)) is not None:
            canonical = min(bucket[index], entry, key=DigestEntry.precedence)
            bucket[index] = canonical._replace(
                copies=bucket[index].copies + entry.copies
            )
            return
        bucket.append(entry)
        all_added = self.members.add(entry.digest)
        while not all_added:
            self.members = CuckooFilter.with_room(self.members.capacity)
            all_added = all(self.members.add(stored.digest) for stored in self)

    def delete(self, entry: DigestEntry) -> None:
        """Delete the entry's digest. A false positive removes nothing, so other entries are safe."""
        if (index := self._verified_hit(entry.digest)) is not None:
            del self._bucket(entry.digest)[index]
            self.members.remove(entry.digest)

    def _bucket(self, digest: bytes) -> list[DigestEntry]:
        return self._buckets[digest[-2:]]

    def _verified_hit(self, digest: bytes) -> int | None:
        if digest in self.members:
            for index, stored in enumerate(self._bucket(digest)):
                if stored.digest == digest:
                    return index
        return None
