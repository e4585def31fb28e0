"""Test the extendible hash index against a brute-force group-by on text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    normalize_rows,
    make_edge_case_rows,
    documents,
    generate_prose,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows
from tillscope.llm import queries, queries_sql
from tillscope.llm.exact_dedup import HashIndex, drop_exact_duplicates


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        ids_by_text[text].append(doc_id)
    for doc_ids in ids_by_text.values():
        for rank, doc_id in enumerate(sorted(doc_ids, reverse=True)):
            yield doc_id, max(doc_ids), len(doc_ids), rank == 0


def four_keys(text):
    return F.shiftleft(F.xxhash64(text), 62)


@pytest.mark.parametrize("key_of", [F.xxhash64, four_keys])
def test_groups_are_exact_with_hash_collisions_and_skew(spark, tmp_path, key_of):
    near_duplicates = [
        (50, "One"),
        (51, "one "),
        (52, "é"),
        (53, "e\N{COMBINING ACUTE ACCENT}"),
    ]
    rows = (
        make_edge_case_rows()
        + near_duplicates
        + [(100 + n, generate_prose(20, n % 90 if n % 3 else 0)) for n in range(300)]
    )
    index = HashIndex.build(
        documents(spark, rows), str(tmp_path / "index"), 4_000, key_of
    )
    assert_rows(index.groups().drop("document"), brute_force(rows))
    assert (index.entries.agg(F.max("chain")).first()[0] > 1) == (key_of is four_keys)


def test_oversized_buckets_split_and_duplicates_use_overflow_pages(spark, tmp_path):
    rows = [(n, f"{n if n % 3 else 0:036d}") for n in range(450)]
    index = HashIndex.build(
        documents(spark, rows), str(tmp_path / "index"), bucket_bytes=2_000
    )
    slots = collect_rows(index.directory, "slot", "bucket")
    global_depth = len(slots).bit_length() - 1
    assert sorted(slot for slot, _ in slots) == list(range(1 << global_depth))
    assert all(
        (slot | 1 << global_depth) >> (global_depth + 1 - bucket.bit_length()) == bucket
        for slot, bucket in slots
    )
    assert len({bucket.bit_length() for _, bucket in slots}) > 1
    assert (
        max(
            num_keys
            for _, num_keys in collect_rows(
                index.entries.groupBy("bucket").agg(F.count_distinct("key"))
            )
        )
        <= 20
    )
    assert (
        max(
            size
            for *_, size in collect_rows(
                index.entries.groupBy("bucket", "page").count()
            )
        )
        < 75
    )


def test_reopened_index_finds_duplicates_in_new_batch(spark, tmp_path):
    HashIndex.build(
        documents(spark, [(1, "a"), (2, "a"), (3, None)]),
        str(tmp_path / "index"),
        key_of=four_keys,
    )
    new_batch_df = documents(
        spark, [(7, "a"), (8, "")] + [(n, f"new {n}") for n in range(10, 30)]
    )
    actual_df = HashIndex.open(spark, str(tmp_path / "index"), four_keys).lookup(
        new_batch_df
    )
    assert_rows(actual_df, [(7, 2), (8, 3)] + [(n, None) for n in range(10, 30)])


def test_deduplication_preserves_schema_and_values(spark):
    rows = [(1, "", "a"), (2, None, "b"), (3, "x", "c"), (4, "x", "d"), (4, "x", "d")]
    actual_df = drop_exact_duplicates(documents(spark, rows))
    expected_df = documents(spark, [rows[1], rows[3]])
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_df)


def test_handles_empty_input(spark, tmp_path):
    index = HashIndex.build(documents(spark, []), str(tmp_path / "index"))
    assert index.groups().collect() == index.survivors().collect() == []


def test_query_matches_reference_sql(spark, sample_folder):
    actual_df = queries.exact_duplicate_groups(spark, sample_folder)
    assert_matches_sql(actual_df, queries_sql.EXACT_DUPLICATE_GROUPS, sample_folder)
