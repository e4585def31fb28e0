"""Test that the slot table is balanced and stable, and that documents are written to their assigned shards."""

from collections import Counter

import pytest

from tests.llm.corpus import make_edge_case_rows, documents
from tests.support import assert_rows, collect_rows
from tillscope.llm import queries
from tillscope.llm.sharding import (
    assign_shards,
    build_slot_table,
    plan_rebalance,
    write_shards,
)


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (10, 1009), (64, 65_537)])
def test_slot_table_is_balanced_and_independent_of_shard_order(shards, size):
    slot_table = build_slot_table(range(shards), size)
    assert set(slot_table) == set(range(shards))
    assert set(Counter(slot_table).values()) <= {size // shards, size // shards + 1}
    assert slot_table == build_slot_table(range(shards)[::-1], size)


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = build_slot_table(range(50))
    after = build_slot_table([shard for shard in range(50) if shard != 17])
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [([1], 1000), ([], 7), ([1, 1], 7), (range(8), 7), ([1], 2**31 - 1)]
)
def test_build_slot_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(shards, size)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    stored_df = write_shards(docs_df, str(tmp_path / "shards"), [3, 5, 8], 101)
    slot_table = build_slot_table([3, 5, 8], 101)
    assert_rows(
        stored_df.drop("slot", "shard"),
        docs_df.dropna(subset="doc_id").drop("slot", "shard"),
    )
    assert all(
        slot_table[slot] == shard
        for slot, shard in collect_rows(stored_df, "slot", "shard")
    )
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} <= {
        "shard=3",
        "shard=5",
        "shard=8",
    }


def test_new_shard_gets_even_share_and_assignment_avoids_shuffle(spark):
    assigned_df = assign_shards(spark.range(10_000).toDF("doc_id"), range(9))
    moves = Counter(
        shard
        for shard, in collect_rows(plan_rebalance(assigned_df, range(10)), "to_shard")
    )
    assert 900 < moves[9] < 1_100 and moves.total() - moves[9] < 100
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "RDD" not in plan
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), [1], 7).collect()
        == []
    )


def test_shard_placement_query_assigns_every_document(
    spark, sample_folder, sample_rows
):
    result_df = queries.shard_placement(spark, sample_folder)
    assert_rows(
        result_df.select("doc_id", "n_bytes"),
        [(doc_id, len(text.encode())) for doc_id, text in sample_rows],
    )
