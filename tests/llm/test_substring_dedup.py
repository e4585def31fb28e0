"""Test substring deduplication against a brute-force reference, along with its hashing and sketch components."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    normalize_rows,
    make_edge_case_rows,
    documents,
    generate_prose,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows
from tillscope.llm import count_min, queries, queries_sql
from tillscope.llm.substring_dedup import remove_duplicate_substrings
from tillscope.llm.words import Words


def brute_force(rows, window_size):
    tokenized_docs = [
        (doc_id, split_words(text)) for doc_id, text in normalize_rows(rows)
    ]
    first_seen = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - window_size + 1):
            first_seen.setdefault(tuple(words[start : start + window_size]), doc_id)
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            i
            for i in range(len(words) - window_size + 1)
            if first_seen[tuple(words[i : i + window_size])] < doc_id
        ]
        removed = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text, [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab \n\x00é", max_size=40), min_size=1, max_size=8),
    st.integers(1, 3),
)
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(texts))
    tokenized_docs = [split_words(text) for text in texts]
    windows = [
        tuple(doc[start : start + width])
        for doc in tokenized_docs
        for start in range(len(doc) - width + 1)
    ]
    hashes = words.window_hashes(width).tolist()
    assert words.joined().to_pylist() == [" ".join(doc) for doc in tokenized_docs]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 2**32, 500, np.uint32)
    parts = [
        np.concatenate(
            [rng.integers(0, 2**32, 20_000, np.uint32), rng.choice(shared, 300)]
        )
        for _ in range(3)
    ]
    sketches = [np.unique(part, return_counts=True) for part in parts]
    restored = [
        count_min.from_bytes(count_min.serialize_sketch(keys, counts), len(keys))
        for keys, counts in sketches
    ]
    keys, counts = map(np.concatenate, zip(*restored))
    exact_counts = Counter(np.concatenate(parts).tolist())
    is_duplicate = np.array([exact_counts[key] > 1 for key in keys.tolist()])
    is_flagged = count_min.merge_and_estimate(keys, counts) > 1
    assert is_flagged[is_duplicate].all()
    assert 0 < is_flagged[~is_duplicate].mean() < 0.02


def test_removes_only_full_window_matches_from_later_documents(spark):
    passage = [f"w{i}" for i in range(50)]
    rows = [
        (1, " ".join(passage * 2)),
        (2, "before\t" + "\n ".join(passage) + " after"),
        (3, " ".join(["other", *passage[1:]])),
        (4, " ".join(passage).upper()),
    ]
    actual = {
        row[0]: row[1:]
        for row in collect_rows(remove_duplicate_substrings(documents(spark, rows)))
    }
    assert actual[2] == (52, 50, "before after", [{"start": 1, "end": 51}])
    assert [actual[doc_id][1] for doc_id in (1, 3, 4)] == [0, 0, 0]


def test_edge_cases_and_skewed_passage_match_brute_force_across_blocks_and_shards(
    spark,
):
    hot_passage = generate_prose(64, 10)
    rows = make_edge_case_rows() + [
        (
            100 + n,
            f"{generate_prose(n % 70, n + 100)} {hot_passage * (n % 3 == 0)} {generate_prose(55, n % 40)}",
        )
        for n in range(200)
    ]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows), block_bytes=20_000),
        brute_force(rows, 50),
    )


def test_texts_are_shuffled_once(spark, sample_folder):
    result_df = queries.repeated_passages(spark, sample_folder)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        queries.repeated_passages(spark, str(data_dir)),
        queries_sql.REPEATED_PASSAGES,
        data_dir,
    )
