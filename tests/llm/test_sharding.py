from collections import Counter
from hashlib import sha256

import pytest
import xxhash
from pyspark.errors import AnalysisException

from boutbook.llm import queries
from boutbook.llm.sharding import (
    assign_shards,
    build_lookup_table,
    generate_shard_names,
    write_shards,
)
from tests.llm.support import corpus, documents, with_conflicting_columns
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(generate_shard_names(100))
    assert set(Counter(lookup_table).values()) == {655, 656}
    assert build_lookup_table(reversed(generate_shard_names(100) * 2)) == lookup_table


def test_adding_shard_moves_few_slots_between_existing_shards():
    before = build_lookup_table(generate_shard_names(50))
    after = build_lookup_table(generate_shard_names(51))
    extra_moves = sum(old != new != "shard-00050" for old, new in zip(before, after))
    assert extra_moves < 0.01 * len(before)


@pytest.mark.parametrize("shards, slots", [(2, 100), (0, 7), (8, 7), (2, 2**31 - 1)])
def test_lookup_table_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(generate_shard_names(shards), slots)


def test_shard_assignments_match_reference_implementation(spark):
    shard_names = generate_shard_names(7)
    num_slots = 101
    preference_lists = []
    lookup_table = [None] * num_slots
    for name in shard_names:
        digest = sha256(name.encode()).hexdigest()
        offset, stride = (
            int(digest[:16], 16),
            int(digest[16:32], 16) % (num_slots - 1) + 1,
        )
        preference_lists.append(
            [(offset + i * stride) % num_slots for i in range(num_slots)]
        )
        assert sorted(preference_lists[-1]) == list(range(num_slots))
    for i in range(num_slots):
        free_slots = [
            slot for slot in preference_lists[i % 7] if lookup_table[slot] is None
        ]
        lookup_table[free_slots[0]] = shard_names[i % 7]

    assignments = assign_shards(
        corpus(spark, ["text"] * 300), shard_names, num_slots
    ).collect()
    for row in assignments:
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(str(row.doc_id).encode(), seed=42), signed=True
        )
        assert (row.slot, row.shard) == (
            key_hash % num_slots,
            lookup_table[key_hash % num_slots],
        )
    assert len(assignments) == 300


def test_assign_shards_distributes_evenly_by_slot_without_shuffle(spark):
    sharded_df = assign_shards(
        corpus(spark, ["all alike"] * 4_000), generate_shard_names(4), slots=101
    )
    lookup_table = build_lookup_table(generate_shard_names(4), 101)
    rows = sharded_df.collect()
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert all(
        880 < size < 1_120 for size in Counter(row.shard for row in rows).values()
    )
    assert "hashpartitioning" not in get_physical_plan(sharded_df)


def test_write_shards_preserves_all_rows_and_does_not_overwrite(spark, tmp_path):
    sharded_df = assign_shards(
        corpus(spark, [None, "", "x" * 10**6, *"abcdefg"]), ["1", "2"], slots=7
    )
    assert_same_rows(write_shards(sharded_df, f"{tmp_path}/out"), sharded_df)
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        "shard=1",
        "shard=2",
    ]
    with pytest.raises(AnalysisException):
        write_shards(sharded_df, f"{tmp_path}/out")


def test_assign_shards_handles_duplicate_and_null_ids(spark):
    rows = [(1, "a"), (1, "b"), *((None, str(i)) for i in range(50)), (None, None)]
    docs = with_conflicting_columns(documents(spark, *rows))
    sharded_df = assign_shards(docs, generate_shard_names(3), slots=101)
    assert sharded_df.columns == docs.columns
    assignments = collect_sorted_tuples(sharded_df, "doc_id", "shard")
    assert len(assignments) == len(rows) and assignments[0] == assignments[1]
    assert {shard for _, shard in assignments[2:]} == set(generate_shard_names(3))


def test_shard_placements_query_lists_each_written_document(spark, folder_of):
    placements_df = queries.shard_placements(spark, folder_of(["é", None]))
    assert collect_sorted_tuples(placements_df, "doc_id", "n_bytes") == [(0, 2), (1, 0)]
