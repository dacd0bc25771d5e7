import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from boutbook.llm import exact_dedup, stored_rows
from boutbook.llm.cuckoo import CuckooFilter, DigestEntry, IndexShard
from boutbook.llm.exact_dedup import (
    DigestIndex,
    compute_content_digests,
    drop_exact_copies,
    mark_exact_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    documents,
    collect_in_id_order,
    make_fuzz_texts,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples


def make_entry(doc_id: int) -> DigestEntry:
    return DigestEntry(sha256(str(doc_id).encode()).digest(), 1, 0, doc_id, 0, 0)


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 40)), max_size=200))
def test_shard_tracks_counts_across_inserts_and_deletes(operations):
    shard = IndexShard(CuckooFilter.with_room(0))
    expected = {}
    for is_insert, doc_id in operations:
        if is_insert:
            shard.insert(make_entry(doc_id))
            expected[doc_id] = expected.get(doc_id, 0) + 1
        else:
            shard.delete(make_entry(doc_id))
            expected.pop(doc_id, None)
    assert {entry.doc_id: entry.copies for entry in shard} == expected
    assert {n for n in range(41) if make_entry(n).digest in shard.members} == set(
        expected
    )


def test_filter_resizes_on_overflow_with_no_false_negatives_and_few_false_positives():
    shard = IndexShard(CuckooFilter.with_room(0))
    for doc_id in range(7_000):
        shard.insert(make_entry(doc_id))
    cuckoo_filter = CuckooFilter(bytes(shard.members))
    assert cuckoo_filter.capacity == 8_192
    assert all(make_entry(doc_id).digest in cuckoo_filter for doc_id in range(7_000))
    assert (
        sum(
            make_entry(doc_id).digest in cuckoo_filter
            for doc_id in range(7_000, 27_000)
        )
        < 10
    )


def test_false_positive_is_not_deduplicated_or_deleted():
    entry = make_entry(1)
    colliding_entry = entry._replace(
        digest=entry.digest[:15] + b"\0\0" + entry.digest[17:], doc_id=2
    )
    shard = IndexShard(CuckooFilter.with_room(8))
    shard.insert(entry)
    assert colliding_entry.digest in shard.members
    shard.delete(colliding_entry)
    shard.insert(colliding_entry)
    assert list(shard) == [entry, colliding_entry]
    shard.delete(entry)
    assert colliding_entry.digest in shard.members


def test_map_side_combine_emits_one_row_per_digest():
    batch = pa.RecordBatch.from_pylist(
        [make_entry(1)._asdict()] * 500, exact_dedup.ARROW_ENTRY
    )
    (combined,) = exact_dedup._combine_local_duplicates(iter([batch, batch]))
    assert combined["copies"].to_pylist() == [1_000]


def test_mark_exact_duplicates_matches_brute_force(spark):
    texts = [
        None,
        "",
        *make_fuzz_texts(["a", "B", "é", " ", "\n", "\x0b", "\xa0"], 3_000, 7),
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (
            row[1],
            min(rows)[1],
            len(rows),
            row == min(rows),
            sha256(content.encode()).digest(),
        )
        for content, rows in groups.items()
        for row in rows
    ]
    assert collect_sorted_tuples(mark_exact_duplicates(corpus(spark, texts))) == sorted(
        expected
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    long_text = "x" * 10**6
    texts = [
        "ab",
        "a b",
        "a\x0bb",
        "a\xa0b",
        "AB",
        None,
        "",
        " \r\n",
        long_text + "1",
        long_text + "2",
    ]
    marked_df = mark_exact_duplicates(corpus(spark, texts).repartition(3))
    assert collect_in_id_order(marked_df, "keep_id") == [1, 1, 1, 3, 4, 7, 7, 7, 8, 9]
    assert collect_in_id_order(marked_df, "group_size") == [
        3,
        3,
        3,
        1,
        1,
        3,
        3,
        3,
        1,
        1,
    ]
    assert marked_df.filter("kept <> (doc_id = keep_id)").count() == 0


def test_digest_collision_raises(spark, monkeypatch):
    # Hash only the first character to force a collision, since none is known for SHA-256.
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: expr("unhex(sha2(left(text, 1), 256))")
    )
    with pytest.raises(ValueError, match=sha256(b"c").hexdigest()):
        mark_exact_duplicates(corpus(spark, ["ab", "a b", "cd", "ce"]))


def test_reloaded_index_supports_inserts_and_deletes(spark, tmp_path):
    def make_digests(*texts):
        return compute_content_digests(corpus(spark, texts))

    DigestIndex.empty(spark, 0).insert(make_digests("a", "b", "c")).save(
        f"{tmp_path}/index"
    )
    index = DigestIndex.load(spark, f"{tmp_path}/index")
    index = index.insert(make_digests("a ", *map(str, range(500)))).delete(
        make_digests("b", "never seen")
    )
    live_flags = collect_in_id_order(
        index.flag_live(make_digests("a", "b", "c", "499", "new")), "live"
    )
    assert live_flags == [True, False, True, True, False]
    assert collect_sorted_tuples(index.entries().groupBy("copies").count()) == [
        (1, 501),
        (2, 1),
    ]


@pytest.mark.parametrize("tasks_read_marks", [True, False])
def test_deduplicates_rows_with_duplicate_or_null_ids(
    spark, monkeypatch, tasks_read_marks
):
    monkeypatch.setattr(stored_rows, "arrow_reaches", lambda folder: tasks_read_marks)
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
    ]
    deduped_df = drop_exact_copies(
        with_conflicting_columns(documents(spark, *rows, (3, None), (4, "")))
    )
    assert collect_sorted_tuples(deduped_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(1, "a"), (1, "b"), (3, None), rows[-1]]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_copies(corpus(spark, [])).count() == 0
